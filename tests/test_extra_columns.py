"""Salary files with more columns than declared."""

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tests.conftest import raw_tables
from tests.fixtures import DEPARTMENTS, EMPLOYEES, SALARIES
from wagelake.operators import enrich, quality, typed
from wagelake.plans import jobs
from wagelake.sources import landing, sinks

# Extra columns made up for the test; several names clash with columns that silver has of its own.
EXTRA = {"net_amount": "1250.75", "Location": " 7 ", "extra_text": "-0.5", "tenure_in_months": "abc", "a.b `c` (EUR)": "NA",
         "cast_failed": "inf", "year_text": "12"}
KEPT = {"net_amount": 1250, "Location_delivered": 7, "extra_text_delivered": 0, "tenure_in_months_delivered": None, "a.b `c` (EUR)": None,
        "cast_failed_delivered": None, "year_text_delivered": 12}


@pytest.fixture()
def delivered(spark):
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, [*SALARIES, (None, None, None, None)])
    rows = [(*r, *EXTRA.values()) for r in raw["salaries"].collect()]
    schema = StructType([*raw["salaries"].schema, *(StructField(name, StringType()) for name in EXTRA)])
    return raw, raw | {"salaries": spark.createDataFrame(rows, schema)}


def test_silver_keeps_extra_columns_as_whole_numbers(spark, delivered, tmp_path):
    plain, extra = delivered
    jobs.bronze_ingest(spark, extra, str(tmp_path))
    silver = jobs.silver_enrich({t: jobs._TYPED[t](extra[t]) for t in landing.TABLES}, str(tmp_path))
    assert silver.columns == enrich.SILVER_SALARY_COLUMNS[:5] + list(KEPT) + enrich.SILVER_SALARY_COLUMNS[5:]
    typed_plain = [typed.typed_salaries(plain["salaries"]), typed.typed_employees(plain["employees"]), typed.typed_departments(plain["departments"])]
    expected = sorted(map(tuple, enrich.silver_salaries(*typed_plain).collect()))
    assert sorted(map(tuple, silver.select(*enrich.SILVER_SALARY_COLUMNS).collect())) == expected and len(expected) == 16
    assert {tuple(r[len(expected[0]) - 8: -8]) for r in silver.collect()} == {tuple(KEPT.values())}

    findings = {(r["rule"], r["column_name"]): (r["severity"], r["violations"])
                for r in sinks.read_table(spark, f"{tmp_path}/bronze/findings").collect() if r["table_name"] == "salaries"}
    assert findings == {("cast_failure", "tenure_in_months_delivered"): ("error", 16), ("cast_failure", "cast_failed_delivered"): ("error", 16),
                        ("missing_values", "a.b `c` (EUR)"): ("error", 16), ("empty_column", "a.b `c` (EUR)"): ("warning", 16)}


def test_quarantine_keeps_extra_columns(spark, delivered, tmp_path):
    jobs.quarantine_salaries(spark, delivered[1], str(tmp_path))
    rows = sinks.read_table(spark, f"{tmp_path}/bronze/salaries").collect()
    assert len(rows) == 16 and {tuple(r[c] for c in KEPT) for r in rows} == {tuple(KEPT.values())}


def test_without_extra_columns_nothing_is_added(spark):
    raw = raw_tables(spark, salaries=SALARIES)["salaries"]
    assert typed.carried(typed.typed_salaries(raw)) == [] and "extra_text" not in typed.salary_lines(raw).columns
    assert {r["column_name"] for r in quality.row_checks(typed.salary_lines(raw), "salaries").collect()} == {"", "file_id", *landing.TEXT_COLUMNS["salaries"]}
