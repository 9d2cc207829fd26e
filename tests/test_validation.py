"""Findings on dirty deliveries and the edge cases of each rule."""

from datetime import date

import pytest

from tests.conftest import raw_tables
from tests.fixtures import DEPARTMENTS, EMPLOYEES, SALARIES
from wagelake.operators import quality, typed
from wagelake.plans import jobs
from wagelake.sources import sinks

AS_OF = date(2025, 7, 31)


def findings_of(spark, **tables):
    raw = raw_tables(spark, tables.get("employees", EMPLOYEES), tables.get("departments", DEPARTMENTS),
                     tables.get("salaries", SALARIES))
    lines = {"departments": typed.department_lines(raw["departments"]),
             "employees": typed.employee_lines(raw["employees"]),
             "salaries": typed.salary_lines(raw["salaries"])}
    rows = quality.all_findings(lines["departments"], lines["employees"], lines["salaries"], AS_OF).collect()
    return {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in rows}


def test_dirty_employees(spark):
    dirty = [
        ("1001", "Milica", "111", "Data Analyst", "1/15/2029", "Analytics"),
        ("1002", "Đorđe", "Novak", "Backend Dev", "7/1/2019", "Engineering"),
        ("1003", "Ana", "Lukić", "HR Manager", "3/10/2021", "HR"),
        ("1004", "Petar", "Šarić", "Finance Lead", "11/20/2018", "Finance"),
    ]
    found = findings_of(spark, employees=dirty)
    assert {k: v for k, v in found.items() if k[0] == "employees"} == {
        ("employees", "future_start_date", "start_date"): 1}


def test_dirty_departments(spark):
    dirty = [("Analytics", "7a7a", "Jelena P."), (None, "Beograd", "Marko J."), ("HR", "Novi Sad", "Ivana S."),
             ("Finance", "Beograd", "Nikola R.")]
    found = findings_of(spark, departments=dirty)
    assert {k: v for k, v in found.items() if k[0] == "departments"} == {
        ("departments", "missing_values", "department"): 1}


def test_dirty_salaries(spark):
    dirty = list(SALARIES)
    dirty[1] = ("222", "2023", "2", "1250")
    dirty[2] = ("1001", "2030", "3", "-1600")
    dirty[4] = ("1002", "2023", "22", "1800")
    dirty[8] = ("4444", "2023", "1", "1600")
    found = findings_of(spark, salaries=dirty)
    assert {k: v for k, v in found.items() if k[0] == "salaries"} == {
        ("salaries", "orphan_rows", "employee_id"): 2, ("salaries", "orphan_keys", "employee_id"): 2,
        ("salaries", "future_year", "year"): 1, ("salaries", "negative_salary", "gross_salary"): 1,
        ("salaries", "month_range", "month"): 1}


def test_blank_lines_dropped_and_tokens_are_null(spark):
    rows = list(DEPARTMENTS) + [(None, None, None), ("", "NA", "null")]
    raw = raw_tables(spark, departments=rows)["departments"]
    assert typed.typed_departments(raw).count() == 4
    found = findings_of(spark, departments=list(DEPARTMENTS) + [("Legal", "NaN", "Ana K.")])
    assert found == {("departments", "missing_values", "location"): 1}


def test_all_null_column_and_empty_table(spark):
    rows = [(d, loc, None) for d, loc, _ in DEPARTMENTS]
    found = findings_of(spark, departments=rows)
    assert found[("departments", "missing_values", "manager")] == 4
    assert found[("departments", "empty_column", "manager")] == 4
    raw = raw_tables(spark, departments=[])["departments"]
    empty = quality.empty_columns(typed.department_lines(raw), "departments").collect()
    assert sorted(r["column_name"] for r in empty) == ["department", "file_id", "location", "manager"]
    assert quality.row_findings(typed.department_lines(raw), "departments").count() == 0


def test_boundaries_pass(spark):
    employees = list(EMPLOYEES) + [("1005", "Ema", "Kis", "Intern", "2025-07-31", "HR")]
    salaries = list(SALARIES) + [("1005", "2025", "12", "0"), ("1005", "2025", "1", "0.0")]
    found = findings_of(spark, employees=employees, salaries=salaries)
    assert found == {}


def test_cast_failures_and_unparsed_dates(spark):
    employees = list(EMPLOYEES) + [("x1", "Ema", "Kis", "Intern", "junk", "HR"),
                                   ("1001.9", "Ema", "Kis", "Intern", "2021-02-30", "HR")]
    salaries = list(SALARIES) + [("1001.0", "2023", "01", "abc"), ("1002", "2023", "1", "1 250,00")]
    found = findings_of(spark, employees=employees, salaries=salaries)
    assert found[("employees", "cast_failure", "employee_id")] == 1
    assert found[("employees", "unparsed_date", "start_date")] == 2
    assert found[("salaries", "cast_failure", "gross_salary")] == 2
    assert ("salaries", "cast_failure", "employee_id") not in found
    assert ("salaries", "orphan_rows", "employee_id") not in found


def test_null_ids_match_each_other(spark):
    employees = list(EMPLOYEES) + [(None, "Ema", "Kis", "Intern", "2020-01-01", "HR")]
    salaries = list(SALARIES) + [(None, "2023", "1", "100")]
    found = findings_of(spark, employees=employees, salaries=salaries)
    assert ("salaries", "orphan_rows", "employee_id") not in found
    found = findings_of(spark, salaries=salaries)
    assert found[("salaries", "orphan_rows", "employee_id")] == 1


def test_quarantine_first_rule_wins(spark):
    salaries = [("1001", "2023", "1", "100"), ("1001", None, "1", "100"), ("x", "2023", "1", "100"),
                ("1001", "2031", "13", "-5"), ("1001", "2031", "1", "-5"), ("1001", "2023", "1", "-5"),
                ("9", "2023", "1", "5"), ("1001", "2023", "1", "0")]
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, salaries)
    out = quality.salary_row_quarantine(typed.salary_lines(raw["salaries"]), typed.typed_employees(raw["employees"]),
                                        AS_OF).collect()
    got = sorted((str(r["employee_id"]), str(r["year"]), str(r["month"]), str(r["gross_salary"]), str(r["reason"]))
                 for r in out)
    expected = sorted([("1001", "2023", "1", "100.0", "None"), ("1001", "None", "1", "100.0", "missing_value"),
                       ("None", "2023", "1", "100.0", "cast_failure"), ("1001", "2031", "13", "-5.0", "month_range"),
                       ("1001", "2031", "1", "-5.0", "future_year"), ("1001", "2023", "1", "-5.0", "negative_salary"),
                       ("9", "2023", "1", "5.0", "orphan"), ("1001", "2023", "1", "0.0", "None")])
    assert got == expected


def test_gated_bronze_write(spark, tmp_path):
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES)
    result = {r["table_name"]: r for r in jobs.bronze_ingest(spark, raw, str(tmp_path), AS_OF).collect()}
    assert all(r["passed"] for r in result.values()) and result["salaries"]["rows"] == 16
    first = sinks.read_table(spark, str(tmp_path / "bronze" / "salaries")).count()
    bad = raw_tables(spark, EMPLOYEES, DEPARTMENTS, list(SALARIES) + [("1001", "2023", "1", "-1")])
    again = {r["table_name"]: r for r in jobs.bronze_ingest(spark, bad, str(tmp_path), AS_OF).collect()}
    assert not again["salaries"]["passed"] and again["salaries"]["errors"] == 1
    assert sinks.read_table(spark, str(tmp_path / "bronze" / "salaries")).count() == first


@pytest.mark.parametrize("mode,expected", [
    ("extract", [("bronze_ingest", "done")]),
    ("transform", [("silver_enrich", "done")]),
    ("report", [("silver_enrich", "done"), ("gold_summary_report", "done")]),
    ("full", [("bronze_ingest", "done"), ("silver_enrich", "done"), ("gold_summary_report", "done"),
              ("dashboard_datasets", "done")]),
])
def test_lake_run_modes(spark, tmp_path, mode, expected):
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES)
    out = sorted(jobs.lake_run(spark, raw, str(tmp_path), mode, AS_OF).collect())
    assert [(r["job"], r["status"]) for r in out] == expected


def test_lake_run_stops_on_invalid(spark, tmp_path):
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, list(SALARIES) + [("1001", "2023", "0", "1")])
    out = sorted(jobs.lake_run(spark, raw, str(tmp_path), "full", AS_OF).collect())
    assert [r["status"] for r in out] == ["failed", "skipped", "skipped", "skipped"]
    out = sorted(jobs.lake_run(spark, raw, str(tmp_path), "full", AS_OF, on_invalid="continue").collect())
    assert [r["status"] for r in out] == ["failed", "done", "done", "done"]
    with pytest.raises(ValueError):
        jobs.lake_run(spark, raw, str(tmp_path), "sql", AS_OF)


def test_staging_tables_replace_only_passing(spark, tmp_path):
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES)
    out = {r["table_name"]: r for r in jobs.staging_table_load(spark, raw, str(tmp_path), AS_OF, schema="stg_test").collect()}
    assert all(r["loaded"] for r in out.values())
    assert spark.table("stg_test.salaries").count() == 16
    bad = raw_tables(spark, EMPLOYEES, DEPARTMENTS, list(SALARIES)[:3] + [("1001", "2023", "1", "-1")])
    out = {r["table_name"]: r for r in jobs.staging_table_load(spark, bad, str(tmp_path), AS_OF, schema="stg_test").collect()}
    assert not out["salaries"]["loaded"] and out["salaries"]["rows"] == 0
    assert spark.table("stg_test.salaries").count() == 16


def test_quarantine_job_writes_each_line_once(spark, tmp_path):
    salaries = list(SALARIES) + [("1001", "2023", "13", "5"), ("x", "2023", "1", "5"), ("1001", "2023", "1", "5")]
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, salaries)
    out = jobs.quarantine_salaries(spark, raw, str(tmp_path), AS_OF).collect()
    assert len(out) == len(salaries)
    valid = sinks.read_table(spark, str(tmp_path / "bronze" / "salaries")).count()
    rejected = sinks.read_table(spark, str(tmp_path / "quarantine" / "salaries"))
    assert valid == 17 and rejected.count() == 2
    assert sorted(r["month_text"] for r in rejected.collect()) == ["1", "13"]
    assert set(rejected.columns) >= {"employee_id_text", "gross_salary_text", "reason"}


def test_command_line_runs_a_mode(spark, tmp_path, capsys):
    from wagelake.__main__ import main

    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES)
    landing = tmp_path / "landing"
    for name, df in raw.items():
        df.write.parquet(str(landing / f"{name}.parquet"))
    code = main(["--landing", str(landing), "--lake", str(tmp_path / "lake"), "--mode", "report"])
    assert code == 0
    assert capsys.readouterr().out.split("\n")[:2] == ["1 silver_enrich done", "2 gold_summary_report done"]
    assert (tmp_path / "lake" / "gold" / "summary_report.csv").is_file()


def test_reference_key_conditions(spark):
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES)
    salaries, employees = typed.typed_salaries(raw["salaries"]), typed.typed_employees(raw["employees"])
    assert quality.reference_key_check(salaries, employees) == []
    assert quality.reference_key_check(salaries, None) == ["no_parent"]
    assert quality.reference_key_check(salaries.drop("employee_id"), employees.drop("employee_id")) == [
        "child_lacks_key", "parent_lacks_key"]
    assert quality.reference_key_check(salaries, employees.withColumnRenamed("employee_id", "Employee_ID")) == [
        "parent_lacks_key"]
    rows = quality.reference_key_findings(spark, salaries, None).collect()
    assert [(r["table_name"], r["condition"]) for r in rows] == [("salaries", "no_parent")]


def test_missing_columns_are_findings(spark):
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES)
    raw["departments"] = raw["departments"].drop("manager")
    raw["salaries"] = raw["salaries"].withColumnRenamed("employee_id", "Employee_ID")
    verdicts, findings = jobs.validate(raw, AS_OF)
    assert {(f["table_name"], f["rule"], f["column_name"], f["severity"]) for f in findings} == {
        ("departments", "missing_column", "manager", "warning"), ("salaries", "missing_column", "employee_id", "warning"),
        ("salaries", "child_lacks_key", "employee_id", "error")}
    assert verdicts["departments"]["passed"] and not verdicts["salaries"]["passed"]
