"""Metrics over summed pay equal those over the joined lines, also where keys repeat or are missing."""

from datetime import date

import pytest

from tests.conftest import raw_tables
from wagelake.operators import enrich, metrics, typed

AS_OF = date(2025, 7, 31)


@pytest.fixture(scope="module")
def tables(spark):
    # Made up for the test: id 1 has two employee lines, two employee lines have no id, HR has two department lines.
    raw = raw_tables(
        spark,
        employees=[("1", "A", "A", "Clerk", "2025-01-31", "HR"), ("1", "A", "A", "Clerk", "2024-07-31", "IT"),
                   ("2", "B", "B", "Lead", None, "HR"), (None, "C", "C", "Lead", "2023-07-31", "IT"),
                   (None, "D", "D", "Clerk", "2023-07-31", None)],
        departments=[("HR", "North", "M"), ("HR", "South", "M"), ("IT", "North", "N")],
        salaries=[("1", "2025", "1", "100"), ("1", "2025", "1", "200"), ("1", "2025", "2", None), ("2", "2025", "1", "50.5"),
                  (None, "2025", "13", "10"), (None, "2025", "3", "20"), ("9", "2025", "1", "7"), ("2", "2025", "4", "1e35")])
    return typed.typed_salaries(raw["salaries"]), typed.typed_employees(raw["employees"]), typed.typed_departments(raw["departments"])


def test_repeated_and_missing_keys_multiply_lines(tables):
    rows = enrich.silver_salaries(*tables, AS_OF)
    # id 1: three lines x (two HR lines + one IT line); id 2: two x two; no id: two x (IT + no department); id 9: one.
    assert rows.count() == 9 + 4 + 4 + 1
    assert enrich.silver_pay(*tables, AS_OF).agg({"lines": "sum"}).first()[0] == 18


@pytest.mark.parametrize("monthly", [False, True])
def test_means_by_hand(tables, monthly):
    pay = enrich.silver_pay(*tables, AS_OF, monthly)
    it = {r["department"]: r["avg_gross_salary"] for r in metrics.avg_salary_by_department(pay).collect()}["IT"]
    assert it == (100 + 200 + 10 + 20) / 4
    tenure = {r["department"]: r["tenure_in_months"] for r in metrics.avg_tenure_by_department(pay).collect()}
    assert tenure == {"HR": 6.0, "IT": (3 * 12 + 2 * 24) / 5}


@pytest.mark.parametrize("metric", [
    metrics.avg_salary_by_department, metrics.avg_salary_by_position, metrics.headcount_with_total,
    metrics.monthly_salary_trend, metrics.salary_by_department_month, metrics.location_payroll_totals,
    metrics.running_payroll_by_department])
def test_same_as_over_lines(tables, metric):
    def rows(df):
        return sorted(map(str, df.collect()))
    assert rows(metric(enrich.silver_pay(*tables, AS_OF))) == rows(metric(enrich.silver_salaries(*tables, AS_OF)))
