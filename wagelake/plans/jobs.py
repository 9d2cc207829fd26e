"""Lake jobs: bronze ingest, silver enrichment, gold reports, dashboard, staging and the runner.

Each job writes its own outputs under a lake root and returns a small
DataFrame describing what it did.  The only values brought to the driver
are validation findings (a few rows per table) and row counts.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import DEFAULT_AS_OF
from wagelake.operators import enrich, metrics, quality, reports, typed
from wagelake.plans.run_journal import RunJournal, delivered_files
from wagelake.sources import landing, sinks
from wagelake.sources.landing import TABLES
from wagelake.session import checkpoint_dir

log = logging.getLogger(__name__)

MODES = ("extract", "transform", "report", "full")

_LINES = {"departments": typed.department_lines, "employees": typed.employee_lines,
          "salaries": typed.salary_lines}
_TYPED = {"departments": typed.typed_departments, "employees": typed.typed_employees,
          "salaries": typed.typed_salaries}


def validate(raw: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF) -> tuple[dict[str, dict], list]:
    """Per table: rows, errors, warnings, passed; plus the collected findings.

    One job counts the lines and every rule of the three tables; only its
    few result rows reach the driver.
    """
    lines = {t: _LINES[t](raw[t]) for t in TABLES}
    checks = quality.all_checks(lines["departments"], lines["employees"], lines["salaries"], as_of,
                                {t: landing.absent_columns(raw[t], t) for t in TABLES}).collect()
    rows = {c["table_name"]: c["violations"] for c in checks if c["rule"] == quality.LINE_COUNT}
    findings = [c for c in checks if c["rule"] != quality.LINE_COUNT and c["violations"] > 0]
    verdicts = {}
    for t in TABLES:
        errors = sum(1 for f in findings if f["table_name"] == t and f["severity"] == quality.ERROR)
        warnings = sum(1 for f in findings if f["table_name"] == t and f["severity"] == quality.WARNING)
        verdicts[t] = {"rows": rows.get(t, 0), "errors": errors, "warnings": warnings, "passed": errors == 0}
    return verdicts, findings


def bronze_ingest(spark: SparkSession, raw: dict[str, DataFrame], lake_root: str,
                  as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Validate each delivered table and write the passing ones, typed, to bronze/<table>.

    A failing table leaves its previous bronze copy untouched.  All findings
    replace the table bronze/findings.
    """
    verdicts, findings = validate(raw, as_of)
    sinks.write_table(spark.createDataFrame([tuple(f[c] for c in quality.FINDING_COLUMNS) for f in findings], quality.FINDING_SCHEMA),
                      sinks.layer_path(lake_root, "bronze", "findings"))
    for t in TABLES:
        if verdicts[t]["passed"]:
            sinks.write_table(_TYPED[t](raw[t]), sinks.layer_path(lake_root, "bronze", t))
    rows = [(t, verdicts[t]["rows"], verdicts[t]["errors"], verdicts[t]["passed"]) for t in TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint, errors bigint, passed boolean")


TYPED_SALARY_COLUMNS = ["employee_id", "year", "month", "gross_salary", "file_id"]


def quarantine_salaries(spark: SparkSession, raw: dict[str, DataFrame], lake_root: str,
                        as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Split salary lines: valid ones, typed, replace bronze/salaries; rejected ones, with
    their delivered text and the first rule they break, replace quarantine/salaries.

    The judged lines are stored once and then split, so every line lands in
    exactly one table.  bronze/salaries has the columns that bronze_ingest
    gives it; a lake uses either that job, which takes whole tables, or this
    one, which takes single lines.  Returns every line
    once (typed columns, file_id, reason) as read back from the two tables.
    """
    judged = _materialised(quality.salary_row_quarantine(
        typed.salary_lines(raw["salaries"]), typed.typed_employees(raw["employees"]), as_of, keep_text=True))
    valid_path = sinks.layer_path(lake_root, "bronze", "salaries")
    rejected_path = sinks.layer_path(lake_root, "quarantine", "salaries")
    extra = [c for c in judged.columns if c not in TYPED_SALARY_COLUMNS + quality.QUARANTINE_TEXT_COLUMNS + ["extra_text", "reason"]]
    sinks.write_table(judged.filter(F.col("reason").isNull()).select(*TYPED_SALARY_COLUMNS, F.lit(False).alias("cast_failed"),
                                                                     *map(landing.quoted, extra)), valid_path)
    sinks.write_table(judged.filter(F.col("reason").isNotNull()), rejected_path)
    valid = sinks.read_table(spark, valid_path).select(*TYPED_SALARY_COLUMNS).withColumn("reason", F.lit(None).cast("string"))
    rejected = sinks.read_table(spark, rejected_path).select(*TYPED_SALARY_COLUMNS, "reason")
    return valid.unionByName(rejected)


def staging_table_load(spark: SparkSession, raw: dict[str, DataFrame], lake_root: str, as_of: date = DEFAULT_AS_OF,
                       schema: str = "stg") -> DataFrame:
    """Replace catalog tables stg.<table>, kept under the lake, with each delivered table that passes validation."""
    verdicts, _ = validate(raw, as_of)
    out = []
    for t in TABLES:
        passed = verdicts[t]["passed"]
        if passed:
            sinks.replace_catalog_table(_TYPED[t](raw[t]), schema, t, sinks.layer_path(lake_root, schema, t))
        out.append((t, passed, passed, verdicts[t]["rows"] if passed else 0))
    return spark.createDataFrame(out, "table_name string, passed boolean, loaded boolean, rows bigint")


def silver_enrich(typed_tables: dict[str, DataFrame], lake_root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Write silver/employees and silver/salaries from typed tables; return the written salaries."""
    spark = typed_tables["salaries"].sparkSession
    employees_path = sinks.layer_path(lake_root, "silver", "employees")
    salaries_path = sinks.layer_path(lake_root, "silver", "salaries")
    sinks.write_table(enrich.silver_employees(typed_tables["employees"], as_of), employees_path)
    silver = enrich.silver_salaries(typed_tables["salaries"], typed_tables["employees"],
                                    typed_tables["departments"], as_of)
    sinks.write_table(silver, salaries_path)
    return sinks.read_table(spark, salaries_path)


def _materialised(df: DataFrame) -> DataFrame:
    """Store a result that several steps read, so that none of them computes it again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def gold_summary_report(silver: DataFrame, lake_root: str) -> DataFrame:
    """Write gold/summary_report.csv; return its (line_no, line) rows."""
    lines = _materialised(reports.summary_report_lines(_materialised(metrics.pay_rows(silver))))
    sinks.write_text_report(lines, sinks.layer_path(lake_root, "gold", "summary_report.csv"))
    return lines


def gold_totals_report(silver: DataFrame, lake_root: str) -> DataFrame:
    """Write gold/summary_report_based_on_datamodel.csv; return its (line_no, line) rows."""
    lines = _materialised(reports.totals_report_lines(_materialised(metrics.pay_rows(silver))))
    sinks.write_text_report(lines, sinks.layer_path(lake_root, "gold", "summary_report_based_on_datamodel.csv"))
    return lines


def dashboard_datasets(silver: DataFrame, lake_root: str) -> DataFrame:
    """Write each dashboard series to gold/dashboard/<series>; return all series rows.

    The silver rows are read once, for the sums by employee and month that all series come from.
    """
    silver = _materialised(metrics.pay_rows(silver, monthly=True))
    sums = _materialised(enrich.summed_further(silver, *metrics.PAY_KEYS))
    series = _materialised(metrics.dashboard_series(silver, sums))
    for name in ("departments_by_salary", "locations_by_headcount", "monthly_trend", "top_positions"):
        sinks.write_table(series.filter(F.col("series") == name), sinks.layer_path(lake_root, "gold", "dashboard", name))
    return series


def typed_from_raw(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: _TYPED[t](raw[t]) for t in TABLES}


_WRITES = {"bronze_ingest": [f"bronze/{t}" for t in TABLES], "silver_enrich": ["silver/salaries"]}


def lake_run(spark: SparkSession, raw: dict[str, DataFrame], lake_root: str, mode: str = "full",
             as_of: date = DEFAULT_AS_OF, on_invalid: str = "stop", resume: bool = False) -> DataFrame:
    """Run one mode of the lake and report (step, job, status) for every job considered.

    extract: bronze_ingest.  transform: silver_enrich on the delivered
    tables.  report: silver_enrich then gold_summary_report.  full: all
    four jobs, silver reading bronze; when a table fails and on_invalid is
    'stop' the later jobs are skipped, else they run on the typed delivered
    tables.  Silver is built once per run and every job uses one as_of.

    With resume, finished jobs are entered in a journal, and a run that
    follows a stopped one on the same files and options leaves them out
    (status 'kept').  The delivered tables must be read from files then.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {', '.join(MODES)}")
    if on_invalid not in ("stop", "continue"):
        raise ValueError(f"on_invalid must be 'stop' or 'continue', not {on_invalid!r}")
    steps: list[tuple[str, str]] = []
    planned = {"extract": ["bronze_ingest"], "transform": ["silver_enrich"],
               "report": ["silver_enrich", "gold_summary_report"],
               "full": ["bronze_ingest", "silver_enrich", "gold_summary_report", "dashboard_datasets"]}[mode]
    journal = RunJournal(spark, lake_root, mode, str(as_of), on_invalid, delivered_files(raw)) if resume else None

    def kept(job: str) -> bool:
        return journal is not None and journal.finished(job) is not None

    def done(job: str) -> None:
        steps.append((job, "done"))
        if journal is not None:
            journal.enter(job, _WRITES.get(job, []))

    current = planned[0]
    try:
        silver = None
        if kept("bronze_ingest"):
            steps.append(("bronze_ingest", "kept"))
            tables = {t: journal.read("bronze_ingest", f"bronze/{t}") for t in TABLES}
        elif "bronze_ingest" in planned:
            current = "bronze_ingest"
            result = bronze_ingest(spark, raw, lake_root, as_of)
            ok = all(r["passed"] for r in result.collect())
            if ok:
                done(current)
            else:
                steps.append((current, "failed"))
            if not ok and on_invalid == "stop":
                steps.extend((job, "skipped") for job in planned[1:])
                planned = []
            tables = ({t: sinks.read_table(spark, sinks.layer_path(lake_root, "bronze", t)) for t in TABLES} if ok
                      else typed_from_raw(raw))
        else:
            tables = typed_from_raw(raw)
        for current in planned:
            if current != "bronze_ingest" and kept(current):
                if current == "silver_enrich":
                    silver = journal.read(current, "silver/salaries")
                steps.append((current, "kept"))
                continue
            if current == "silver_enrich":
                silver = silver_enrich(tables, lake_root, as_of)
            elif current == "gold_summary_report":
                gold_summary_report(silver, lake_root)
            elif current == "dashboard_datasets":
                dashboard_datasets(silver, lake_root)
            else:
                continue
            done(current)
        if journal is not None and planned:
            journal.close()
    except Exception:
        log.exception("lake job %s failed", current)
        # A job that raised is reported as failed and the jobs after it are skipped.
        steps.append((current, "failed"))
        considered = {job for job, _ in steps}
        steps.extend((job, "skipped") for job in planned if job not in considered)
    rows = [(i + 1, job, status) for i, (job, status) in enumerate(steps)]
    return spark.createDataFrame(rows, "step int, job string, status string")
