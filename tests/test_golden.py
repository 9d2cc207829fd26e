"""The clean sample reproduces the published reports and derived values."""

from datetime import date

import pytest

from tests.conftest import raw_tables
from tests.fixtures import DEPARTMENTS, EMPLOYEES, SALARIES, SUMMARY_REPORT
from wagelake.operators import enrich, metrics, typed
from wagelake.plans import jobs
from wagelake.sources import sinks

AS_OF = date(2025, 7, 31)


@pytest.fixture(scope="module")
def clean(spark):
    return raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES)


@pytest.fixture(scope="module")
def silver(clean):
    return enrich.silver_salaries(typed.typed_salaries(clean["salaries"]), typed.typed_employees(clean["employees"]),
                                  typed.typed_departments(clean["departments"]), AS_OF).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_all_tables_pass(spark, clean):
    verdicts, findings = jobs.validate(clean, AS_OF)
    assert all(v["passed"] for v in verdicts.values()), findings


def test_silver_shape(silver):
    rows = silver.collect()
    assert len(rows) == 16 and len(silver.columns) == 13
    assert all(v is not None for r in rows for v in r)


def test_tenure_and_date_text(clean):
    people = enrich.silver_employees(typed.typed_employees(clean["employees"]), AS_OF)
    assert as_dict(people, "employee_id", "tenure_in_months") == {1001: 66, 1002: 72, 1003: 52, 1004: 80}
    assert as_dict(people, "employee_id", "start_date") == {
        1001: "15-01-2020", 1002: "01-07-2019", 1003: "10-03-2021", 1004: "20-11-2018"}


def test_metrics(silver):
    assert as_dict(metrics.avg_salary_by_department(silver), "department", "avg_gross_salary") == {
        "Analytics": 1612.5, "Engineering": 2137.5, "Finance": 2287.5, "HR": 1987.5}
    assert as_dict(metrics.headcount_by_location(silver), "location", "num_employees") == {"Beograd": 2, "Novi Sad": 2}
    assert as_dict(metrics.avg_tenure_by_department(silver), "department", "tenure_in_months") == {
        "Analytics": 66.0, "Engineering": 72.0, "Finance": 80.0, "HR": 52.0}
    trend = sorted((r["date"].month, r["avg_gross_salary"]) for r in metrics.monthly_salary_trend(silver).collect())
    assert trend == [(1, 1650.0), (2, 1700.0), (3, 1737.5), (4, 2937.5)]


def test_rankings(silver):
    top = [(r["rank"], r["position"], r["avg_gross_salary"]) for r in metrics.top_paid_positions(silver).collect()]
    assert sorted(top) == [(1, "Finance Lead", 2287.5), (2, "Backend Dev", 2137.5), (3, "HR Manager", 1987.5)]
    ranked = sorted(metrics.departments_by_salary(silver).collect())
    assert [r["department"] for r in ranked] == ["Finance", "Engineering", "HR", "Analytics"]
    locations = sorted(metrics.locations_by_headcount(silver).collect())
    assert [r["location"] for r in locations] == ["Beograd", "Novi Sad"]
    assert [tuple(r) for r in metrics.longest_tenure_department(silver).collect()] == [("Finance", 80.0)]


def test_totals(silver):
    totals = {r["is_total"]: r for r in metrics.avg_salary_with_total(silver).collect() if r["is_total"]}
    assert totals[True]["avg_gross_salary"] == 2006.25
    assert [r["num_employees"] for r in metrics.headcount_with_total(silver).collect() if r["is_total"]] == [4]
    top = sorted((r["is_total"], r["department"], r["tenure_in_months"])
                 for r in metrics.top_tenure_with_total(silver).collect())
    assert top == [(False, "Finance", 80.0), (True, None, 80.0)]


def test_report_written_as_one_file(spark, silver, tmp_path):
    jobs.gold_summary_report(silver, str(tmp_path))
    path = sinks.layer_path(str(tmp_path), "gold", "summary_report.csv")
    assert sinks.read_text_report(spark, path) == SUMMARY_REPORT
    report = tmp_path / "gold" / "summary_report.csv"
    assert report.is_file()
    raw = report.read_bytes()
    assert not raw.startswith(b"\xef\xbb\xbf") and b"\r" not in raw
    assert raw.decode("utf-8").split("\n")[:-1] == SUMMARY_REPORT
    jobs.gold_summary_report(silver, str(tmp_path))
    assert report.read_bytes() == raw
    assert sorted(p.name for p in (tmp_path / "gold").iterdir() if not p.name.startswith(".")) == [
        "summary_report.csv"]
