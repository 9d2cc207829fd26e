"""The command line runs the lake from CSV files."""

import csv

import pytest

from tests.fixtures import DEPARTMENTS, EMPLOYEES, SALARIES, SUMMARY_REPORT
from wagelake.__main__ import main
from wagelake.sources import sinks
from wagelake.sources.landing import TEXT_COLUMNS


@pytest.mark.parametrize("options", [[], ["--single-line"]])
def test_csv_files_give_the_report(spark, tmp_path, options):
    for table, rows in (("departments", DEPARTMENTS), ("employees", EMPLOYEES), ("salaries", SALARIES)):
        with open(tmp_path / f"{table}.csv", "w", newline="", encoding="utf-8") as out:
            csv.writer(out).writerows([TEXT_COLUMNS[table], *rows])
    with open(tmp_path / "salaries.csv", "a", encoding="utf-8") as out:
        out.write("1001,2025\n")  # cut short for the test
    lake = str(tmp_path / "lake")
    assert main(["--landing", str(tmp_path), "--format", "csv", "--lake", lake, *options]) == 0
    assert sinks.read_text_report(spark, f"{lake}/gold/summary_report.csv") == SUMMARY_REPORT
    assert [r["raw_line"].strip() for r in spark.read.parquet(f"{lake}/quarantine/malformed/salaries").collect()] == ["1001,2025"]
