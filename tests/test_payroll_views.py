"""Payroll views equal their plain-SQL statements, and the bridge adds up."""

import math
import os
import re
from datetime import datetime

import duckdb
import pytest

from wagelake.operators import payroll_views as views
from wagelake.plans import queries as q

PAIRS = {
    "silver_point_in_time": (q.silver_point_in_time, views.POINT_IN_TIME_PAY_SQL),
    "payroll_cube": (q.payroll_cube, views.PAYROLL_CUBE_SQL),
    "manager_span": (q.manager_span, views.MANAGER_SPAN_SQL),
    "salary_cost_forecast": (q.salary_cost_forecast, views.SALARY_COST_FORECAST_SQL),
    "hire_cohort_retention": (q.hire_cohort_retention, views.HIRE_COHORT_RETENTION_SQL),
}


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, str(x)) for x in r if not isinstance(x, float)))


def same(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) if isinstance(a, float) and b is not None else a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    found = [p for p in (os.path.join(data_dir, request.param), os.path.join(data_dir, "..", request.param)) if os.path.isdir(p)]
    if not found:
        pytest.skip(f"no {request.param} tables")
    return found[0]


@pytest.mark.parametrize("name", PAIRS)
def test_view_equals_sql(spark, folder, name):
    query, sql = PAIRS[name]
    con = duckdb.connect()
    for t in ("departments", "employees", "salaries", "ingest_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got, expected = ordered(query(spark, folder).collect()), ordered(con.execute(sql).fetchall())
    assert len(got) == len(expected) > 0
    assert [(a, b) for a, b in zip(got, expected) if not all(map(same, a, b))] == []


def test_bridge_explains_every_change(spark):
    rows = spark.createDataFrame([
        (1, 2024, 12, 100.0, "A"), (1, 2025, 1, 110.0, "A"),  # a raise over the turn of the year
        (2, 2024, 12, 50.0, "A"), (2, 2025, 1, 60.0, "B"),    # a transfer
        (3, 2024, 12, 30.0, "A"),                             # a leaver
        (4, 2025, 1, 20.0, "B"), (5, 2025, 1, None, "B"),
    ], "employee_id bigint, year int, month int, amount double, department string")
    got = {(r[0], r[1].isoformat()): tuple(r[2:]) for r in views.payroll_month_bridge(rows).collect()}
    assert got == {("A", "2024-12-01"): (0, 180, 0, 0, 0, 0, 180), ("A", "2025-01-01"): (180, 0, 30, 0, 50, 10, 110),
                   ("B", "2025-01-01"): (0, 20, 0, 60, 0, 0, 80)}


def test_bridge_sorts_each_employee_month_once(spark):
    rows = spark.createDataFrame([
        (1, 2024, 1, 10.0, "A"), (1, 2024, 3, 12.0, "A"),                            # away for a month
        (2, 2024, 1, 5.0, "A"), (2, 2024, 1, 7.0, "A"), (2, 2024, 2, 7.0, "B"),      # of a repeated month the larger row counts
        (None, 2024, 1, 1.0, "A"), (None, 2024, 2, 2.0, "A"), (3, 2024, 2, 9.0, None), (3, 2024, 3, 2e18, ""),
    ], "employee_id bigint, year int, month int, amount double, department string")
    bridge = views.payroll_month_bridge(rows)
    got = {(r[0], r[1].month): tuple(r[2:]) for r in bridge.collect()}
    assert got == {("A", 1): (0, 18, 0, 0, 0, 0, 18), ("A", 2): (18, 0, 10, 0, 7, 1, 2), ("A", 3): (2, 12, 2, 0, 0, 0, 12),
                   ("B", 2): (0, 0, 0, 7, 0, 0, 7), ("B", 3): (7, 0, 7, 0, 0, 0, 0), ("", 3): (0, 2e18, 0, 0, 0, 0, 2e18)}
    assert views.payroll_month_bridge(rows.limit(0)).collect() == []
    above, below = re.split(r"Aggregate \[employee_id", bridge._jdf.queryExecution().optimizedPlan().toString())
    assert "Generate" in above and "Generate" not in below


def test_months_meet_employee_versions_unsorted(spark):
    pay = spark.createDataFrame([(1, 2024, 1, 10.0), (1, 2024, 5, 11.0), (2, 2024, 1, 5.0)], "employee_id bigint, year int, month int, amount double")
    history = spark.createDataFrame(
        [(1, v, "F", "L", "P", None, d, datetime(2024, m, 9)) for v, d, m in ((1, "A", 2), (2, "B", 4))],
        "employee_id bigint, version int, first_name string, last_name string, position string, start_date date, department string, valid_from timestamp")
    places = spark.createDataFrame([("A", "X", None)], "department string, location string, manager string")
    found = views.point_in_time_pay(pay, history, places)
    assert {(r.employee_id, r.month, r.department, r.location) for r in found.collect()} == {(1, 1, "A", "X"), (1, 5, "B", None), (2, 1, None, None)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
