"""Rows that once stopped a job or were lost: long chains, huge amounts, early listings, compressed files."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import raw_tables
from wagelake.functions.numbers import amount_text, exact_mean, exact_total
from wagelake.operators import deliveries
from wagelake.plans import jobs, upserts
from wagelake.sources import sinks


def test_amount_text_rounds_once_at_any_size(spark):
    values = [1612.1249999999998, 1234567.005, -0.005, 1e30, 0.0, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double").select("i", amount_text("x").alias("t")).collect()
    assert [r.t for r in sorted(rows)] == ["1,612.12", "1,234,567.01", "-0.01", "1" + ",000" * 10 + ".00", "0.00", None]


def test_huge_amounts_stop_no_sum(spark):
    table = spark.createDataFrame([("a", 1e33), ("a", 2.0), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, x double")
    rows = {r.k: (r.total, r.mean) for r in table.groupBy("k").agg(exact_total("x").alias("total"), exact_mean("x").alias("mean")).collect()}
    assert rows == {"a": (1e33, 5e32), "b": (0.3, 0.15), "c": (None, None)}


def test_late_lines_with_an_absurd_year(spark):
    lines = spark.createDataFrame([(1, 999999999, 5, 1.0, 7), (2, 2020, 1, 1.0, 7)], "employee_id long, year int, month int, gross_salary double, file_id long")
    files = spark.createDataFrame([(7, "2020-03", datetime(2020, 4, 2))], "file_id long, period string, received_at timestamp")
    assert [(r.employee_id, r.months_late) for r in deliveries.late_salary_lines(lines, files).collect()] == [(2, 2)]


def test_file_listed_before_its_lines_is_merged_later(spark, tmp_path):
    files = spark.createDataFrame([(1, "salaries", datetime(2020, 2, 1)), (2, "salaries", datetime(2020, 3, 1))], "file_id long, target string, received_at timestamp")
    lines = spark.createDataFrame([(5, 2020, 1, 10.0, 1), (5, 2020, 1, 20.0, 2)], "employee_id long, year int, month int, gross_salary double, file_id long")
    amounts = lambda table: [r.amount for r in upserts.update_monthly_pay(spark, table, files, str(tmp_path)).collect()]
    assert amounts(lines.where("file_id = 1")) == [10.0]
    assert amounts(lines.where("file_id = 1")) == [10.0] and upserts.committed_versions(spark, str(tmp_path)) == [1]
    assert amounts(lines) == [20.0]


def test_staging_works_from_a_second_session(spark, tmp_path):
    raw = raw_tables(spark, [("1", "Ana", "K", "clerk", "2020-01-01", "Sales")], [("Sales", "Niš", "Iva P.")], [("1", "2020", "2", "10")])
    for _ in range(2):
        out = jobs.staging_table_load(spark, raw, str(tmp_path), schema="stg_again")
        assert all(r.loaded for r in out.collect())
        assert spark.table("stg_again.salaries").agg(F.sum("gross_salary")).first()[0] == 10.0
        location = spark.sql("DESCRIBE EXTENDED stg_again.salaries").where("col_name = 'Location'").first()["data_type"]
        assert str(tmp_path) in location
        spark.sql("DROP TABLE stg_again.salaries")  # as in a session whose catalog knows nothing of it


def test_failed_staging_load_leaves_the_table_readable(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.replace_catalog_table(spark.range(3), "stg_whole", "t", path)
    with pytest.raises(Exception):  # a load made to fail for the test
        sinks.replace_catalog_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id")),
                                    "stg_whole", "t", path)
    assert spark.table("stg_whole.t").count() == 3
    sinks.replace_catalog_table(spark.range(7), "stg_whole", "t", path)
    assert spark.table("stg_whole.t").count() == 7
    sinks.replace_catalog_table(spark.range(2).withColumn("more", F.lit("x")), "stg_whole", "t", path)
    assert [r["more"] for r in spark.table("stg_whole.t").collect()] == ["x", "x"]
