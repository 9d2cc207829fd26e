"""One function per lake query, each taking (spark, landing_dir).

`landing_dir` is the folder holding the delivered tables as Parquet
(departments, employees, salaries, ingest_files).  Each function reads what
it needs and returns a DataFrame.  Query functions return lazy plans; job
functions (bronze, quarantine, silver, reports, dashboard, staging, runner,
upserts, the model) first run their job, writing under the lake root, and
return what it produced.
"""

from __future__ import annotations

import hashlib
import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import DEFAULT_AS_OF
from wagelake.functions.calendar import day_month_year, period_date, tenure_in_months
from wagelake.functions.casts import amount_from_text
from wagelake.functions.numbers import amount_text
from wagelake.functions.text import all_null, null_if_missing
from wagelake.operators import (anomalies, bands, deliveries, enrich, estimate, headcounts, metrics,
                                payroll_views, quality, sketches, typed)
from wagelake.plans import file_verdicts as verdicts
from wagelake.plans import jobs, upserts
from wagelake.session import lake_root
from wagelake.sources import landing, sinks
from wagelake.sources.landing import TABLES


class Lake:
    """Typed views of one landing folder, built lazily."""

    def __init__(self, spark: SparkSession, landing_dir: str, as_of: date = DEFAULT_AS_OF):
        self.spark = spark
        self.landing_dir = landing_dir
        self.as_of = as_of

    def raw(self, table: str) -> DataFrame:
        return landing.read_lines(self.spark, self.landing_dir, table)

    def ingest_files(self) -> DataFrame:
        return landing.read_ingest_files(self.spark, self.landing_dir)

    def department_lines(self) -> DataFrame:
        return typed.department_lines(self.raw("departments"))

    def employee_lines(self) -> DataFrame:
        return typed.employee_lines(self.raw("employees"))

    def salary_lines(self) -> DataFrame:
        return typed.salary_lines(self.raw("salaries"))

    def typed_departments(self) -> DataFrame:
        return typed.typed_departments(self.raw("departments"))

    def typed_employees(self) -> DataFrame:
        return typed.typed_employees(self.raw("employees"))

    def typed_salaries(self) -> DataFrame:
        return typed.typed_salaries(self.raw("salaries"))

    def silver(self) -> DataFrame:
        return enrich.silver_salaries(self.typed_salaries(), self.typed_employees(),
                                      self.typed_departments(), self.as_of)

    def pay(self, monthly: bool = False) -> DataFrame:
        """The silver rows with each employee's lines summed, by month if asked."""
        return enrich.silver_pay(self.typed_salaries(), self.typed_employees(), self.typed_departments(),
                                 self.as_of, monthly)


# --- gold metrics over silver rows -------------------------------------------

def avg_salary_by_department(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean gross monthly salary per department."""
    return metrics.avg_salary_by_department(Lake(spark, landing_dir).pay())


def avg_salary_by_position(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean gross monthly salary per position title."""
    return metrics.avg_salary_by_position(Lake(spark, landing_dir).pay())


def headcount_by_location(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct paid employees per location."""
    return metrics.headcount_by_location(Lake(spark, landing_dir).pay())


def avg_tenure_by_department(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean tenure per department, weighted by salary lines."""
    return metrics.avg_tenure_by_department(Lake(spark, landing_dir).pay())


def monthly_salary_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean gross salary per pay month."""
    return metrics.monthly_salary_trend(Lake(spark, landing_dir).pay(monthly=True))


def departments_by_salary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Departments ranked by mean salary, highest first."""
    return metrics.departments_by_salary(Lake(spark, landing_dir).pay())


def locations_by_headcount(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Locations ranked by paid headcount, lowest first."""
    return metrics.locations_by_headcount(Lake(spark, landing_dir).pay())


def top_paid_positions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The three best-paid positions."""
    return metrics.top_paid_positions(Lake(spark, landing_dir).pay())


def longest_tenure_department(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The department with the longest mean tenure."""
    return metrics.longest_tenure_department(Lake(spark, landing_dir).pay())


def avg_salary_with_total(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean salary per department plus a grand total."""
    return metrics.avg_salary_with_total(Lake(spark, landing_dir).pay())


def headcount_with_total(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Paid headcount per location plus the overall distinct total."""
    return metrics.headcount_with_total(Lake(spark, landing_dir).pay())


def top_tenure_with_total(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Longest-tenure department plus a total over that department."""
    return metrics.top_tenure_with_total(Lake(spark, landing_dir).pay())


def salary_by_department_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Payroll per department and month."""
    return metrics.salary_by_department_month(Lake(spark, landing_dir).pay(monthly=True))


def running_payroll_by_department(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cumulative monthly payroll per department."""
    return metrics.running_payroll_by_department(Lake(spark, landing_dir).pay(monthly=True))


def location_payroll_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Yearly payroll per location."""
    return metrics.location_payroll_totals(Lake(spark, landing_dir).pay(monthly=True))


def position_pay_rank(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Positions ranked by mean pay within each department."""
    return metrics.position_pay_rank(Lake(spark, landing_dir).pay())


# --- typing -------------------------------------------------------------------

def typed_departments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department lines typed for bronze."""
    return Lake(spark, landing_dir).typed_departments()


def typed_employees(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employee lines typed for bronze, with cast-failure flags."""
    return Lake(spark, landing_dir).typed_employees()


def typed_salaries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Salary lines typed for bronze, with a cast-failure flag."""
    return Lake(spark, landing_dir).typed_salaries()


def silver_employees(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The silver employee table."""
    lake = Lake(spark, landing_dir)
    return enrich.silver_employees(lake.typed_employees(), lake.as_of)


def start_date_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Start dates as dd-MM-yyyy text beside the delivered text."""
    lines = Lake(spark, landing_dir).employee_lines()
    return lines.select("employee_id", F.col("start_date_text").alias("start_raw"),
                        day_month_year("start_date").alias("start_text"))


def tenure_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whole months of tenure of every employee line at the as-of date."""
    lake = Lake(spark, landing_dir)
    return lake.typed_employees().select("employee_id", "start_date", "file_id",
                                         tenure_in_months("start_date", lake.as_of).alias("tenure_in_months"))


def period_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First day of the pay month of every salary line (null when not a real month)."""
    return Lake(spark, landing_dir).typed_salaries().select(
        "employee_id", "year", "month", "file_id", period_date("year", "month").alias("period_date"))


def amount_text_query(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every distinct amount written for reports (1,612.50)."""
    amounts = Lake(spark, landing_dir).typed_salaries().select("gross_salary").filter(
        F.col("gross_salary").isNotNull()).distinct()
    return amounts.select("gross_salary", amount_text("gross_salary").alias("amount_text"))


# --- validation -----------------------------------------------------------------

def _all_lines(lake: Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    return lake.department_lines(), lake.employee_lines(), lake.salary_lines()


def bronze_findings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every validation finding of the three delivered tables."""
    lake = Lake(spark, landing_dir)
    return quality.all_findings(*_all_lines(lake), lake.as_of, {t: landing.absent_columns(lake.raw(t), t) for t in TABLES})


def table_verdicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pass or fail per delivered table with error and warning counts."""
    return quality.table_verdicts(bronze_findings(spark, landing_dir), TABLES)


def empty_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Columns null in every remaining line of a table."""
    lake = Lake(spark, landing_dir)
    d, e, s = _all_lines(lake)
    return (quality.empty_columns(d, "departments").unionByName(quality.empty_columns(e, "employees"))
            .unionByName(quality.empty_columns(s, "salaries")))


def missing_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing values per column of each table."""
    lake = Lake(spark, landing_dir)
    d, e, s = _all_lines(lake)
    return (quality.missing_values(d, "departments").unionByName(quality.missing_values(e, "employees"))
            .unionByName(quality.missing_values(s, "salaries")))


def blank_line_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines and blank lines of each delivered table."""
    return quality.blank_line_counts(landing.read_all(spark, landing_dir))


def cast_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Text that fails its declared type, per table, column and text."""
    lake = Lake(spark, landing_dir)
    return quality.cast_failures(lake.employee_lines(), lake.salary_lines())


def unparsed_start_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Start dates present but in no accepted form."""
    return quality.unparsed_start_dates(Lake(spark, landing_dir).employee_lines())


def future_start_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employee lines starting after the as-of date."""
    lake = Lake(spark, landing_dir)
    return quality.future_start_dates(lake.employee_lines(), lake.as_of)


def negative_salaries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Salary lines with a negative amount."""
    return quality.negative_salaries(Lake(spark, landing_dir).salary_lines())


def month_out_of_range(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Salary lines whose month is outside 1..12."""
    return quality.month_out_of_range(Lake(spark, landing_dir).salary_lines())


def future_salary_years(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Salary lines dated after the as-of year."""
    lake = Lake(spark, landing_dir)
    return quality.future_salary_years(lake.salary_lines(), lake.as_of)


def reference_key_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Conditions that would stop the orphan checks (none on well-formed tables)."""
    salaries, employees = (spark.read.parquet(landing.landing_path(landing_dir, t)) for t in ("salaries", "employees"))
    return quality.reference_key_findings(spark, salaries, employees)


def orphan_salaries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Salary lines whose employee id is on no employee line."""
    lake = Lake(spark, landing_dir)
    return quality.orphan_salaries(lake.typed_salaries(), lake.typed_employees()).select(
        "employee_id", "year", "month", "gross_salary", "file_id")


def orphan_employee_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct unknown employee ids with their orphan line counts."""
    lake = Lake(spark, landing_dir)
    return quality.orphan_employee_ids(lake.typed_salaries(), lake.typed_employees())


def salary_row_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write valid salary lines to bronze and rejected ones to quarantine; return every line
    with the first rule it breaks (null when valid)."""
    return jobs.quarantine_salaries(spark, landing.read_all(spark, landing_dir), lake_root(spark))


# --- delivery history ---------------------------------------------------------------

def _pay_state(lake: Lake) -> DataFrame:
    return deliveries.pay_state(deliveries.monthly_amounts_by_file(lake.typed_salaries(), lake.ingest_files()))


def _state_root(spark: SparkSession, landing_dir: str, name: str) -> str:
    """State folder of an upserted table, one per landing folder."""
    source = hashlib.sha1(os.path.abspath(landing_dir).encode("utf-8")).hexdigest()[:16]
    return sinks.layer_path(lake_root(spark), "state", name, source)


def effective_monthly_pay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly pay per employee: salary files merged in arrival order into a keyed table."""
    lake = Lake(spark, landing_dir)
    return upserts.update_monthly_pay(spark, lake.typed_salaries(), lake.ingest_files(),
                                      _state_root(spark, landing_dir, "monthly_pay_sums"))


def correction_restatements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employee months whose latest delivered amount differs from the first."""
    return deliveries.correction_restatements(_pay_state(Lake(spark, landing_dir)))


def _employee_file_lines(lake: Lake) -> DataFrame:
    return deliveries.employee_file_lines(lake.typed_employees(), lake.ingest_files())


def employee_current(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current employee table: employee files merged in arrival order, each id from the latest file."""
    lake = Lake(spark, landing_dir)
    return upserts.update_employee_current(spark, lake.typed_employees(), lake.ingest_files(),
                                           _state_root(spark, landing_dir, "employee_current"))


def employee_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Versions of each employee with validity intervals."""
    return deliveries.employee_history(_employee_file_lines(Lake(spark, landing_dir)))


def resent_file_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per salary file, lines already delivered in an earlier file."""
    lake = Lake(spark, landing_dir)
    return deliveries.resent_file_lines(lake.raw("salaries"), lake.ingest_files())


def late_salary_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Salary lines delivered in a later period's file."""
    lake = Lake(spark, landing_dir)
    return deliveries.late_salary_lines(lake.typed_salaries(), lake.ingest_files())


def file_load_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One line per delivered file: lines, blank lines, salary total."""
    lake = Lake(spark, landing_dir)
    per_table = {}
    for table in TABLES:
        mapped = typed.with_missing_as_null(lake.raw(table), table).withColumn("blank", typed.is_blank(table))
        if table == "salaries":
            mapped = mapped.withColumn("gross_salary", amount_from_text("gross_salary"))
        per_table[table] = mapped.select("file_id", "blank", *(["gross_salary"] if table == "salaries" else []))
    return deliveries.file_load_summary(lake.ingest_files(), per_table)


def duplicate_salary_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Salary lines repeated verbatim within one file."""
    raw = Lake(spark, landing_dir).raw("salaries")
    kept = raw.filter(~all_null([null_if_missing(c) for c in landing.TEXT_COLUMNS["salaries"]]))
    return deliveries.duplicate_salary_lines(raw, kept)


def duplicate_employee_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employee ids on several lines, with distinct versions and files."""
    return deliveries.duplicate_employee_ids(Lake(spark, landing_dir).typed_employees())


# --- payroll with the facts of its own month ---------------------------------------------

def _monthly_pay(lake: Lake) -> DataFrame:
    return deliveries.effective_monthly_pay(_pay_state(lake))


def _current_employees(lake: Lake) -> DataFrame:
    return deliveries.employee_current(deliveries.employee_current_state(_employee_file_lines(lake)))


def _point_in_time(lake: Lake) -> DataFrame:
    return payroll_views.point_in_time_pay(_monthly_pay(lake), deliveries.employee_history(_employee_file_lines(lake)),
                                           lake.typed_departments())


def silver_point_in_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write and return each employee month with position, department and tenure as they stood then."""
    path = sinks.layer_path(lake_root(spark), "silver", "point_in_time_pay")
    sinks.write_table(_point_in_time(Lake(spark, landing_dir)), path)
    return sinks.read_table(spark, path)


def payroll_cube(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write and return payroll and headcount by location, department, position and year, with all totals."""
    lake = Lake(spark, landing_dir)
    path = sinks.layer_path(lake_root(spark), "gold", "payroll_cube")
    sinks.write_table(payroll_views.payroll_cube(payroll_views.until(_point_in_time(lake), lake.as_of)), path)
    return sinks.read_table(spark, path)


def payroll_month_bridge(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each department's payroll change by joiners, leavers, transfers and pay changes."""
    lake = Lake(spark, landing_dir)
    return payroll_views.payroll_month_bridge(payroll_views.until(_point_in_time(lake), lake.as_of))


def manager_span(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees and payroll of each department manager by month."""
    lake = Lake(spark, landing_dir)
    return payroll_views.manager_span(payroll_views.until(_point_in_time(lake), lake.as_of), lake.typed_departments())


def hire_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of each month's hires still on the payroll after every further month."""
    lake = Lake(spark, landing_dir)
    return payroll_views.hire_cohort_retention(payroll_views.until(_monthly_pay(lake), lake.as_of), _current_employees(lake))


def salary_cost_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Next month's payroll per department, from the line through its monthly totals."""
    lake = Lake(spark, landing_dir)
    return payroll_views.salary_cost_forecast(payroll_views.until(_monthly_pay(lake), lake.as_of), _current_employees(lake))


# --- people ------------------------------------------------------------------------------


# --- approximate, learned and scored ----------------------------------------------------

def approx_headcount_by_location(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch-based distinct paid employees per location."""
    return sketches.approx_headcount_by_location(Lake(spark, landing_dir).silver())


def approx_salary_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch-based 10th, 50th and 90th salary percentiles per department."""
    return sketches.approx_salary_quantiles(Lake(spark, landing_dir).silver())


def approx_distinct_employees_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch-based distinct employees per pay month."""
    return sketches.approx_distinct_employees_by_month(Lake(spark, landing_dir).typed_salaries())


def pay_band_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Positions grouped into four pay bands."""
    return bands.pay_band_clusters(metrics.avg_salary_by_position(Lake(spark, landing_dir).pay()), k=4)


def pay_band_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees whose pay moved out of their position's band from one year to the next."""
    lake = Lake(spark, landing_dir)
    return bands.pay_band_drift(payroll_views.until(_monthly_pay(lake), lake.as_of), _current_employees(lake),
                                pay_band_clusters(spark, landing_dir))


def salary_estimate_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit the expected-pay model, save it under the lake root and predict the held-out year."""
    lake = Lake(spark, landing_dir)
    model, train, held = estimate.fit_salary_model(lake.silver())
    models = sinks.layer_path(lake_root(spark), "models")
    model.write().overwrite().save(sinks.layer_path(models, "salary_estimate"))
    sinks.write_table(estimate.error_report(model, train, held), sinks.layer_path(models, "salary_estimate_errors"))
    return estimate.predictions(model, held)


def pay_anomaly_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How unusual each employee month's pay is against own history and peers."""
    lake = Lake(spark, landing_dir)
    return anomalies.pay_anomaly_scores(lake.typed_salaries(), lake.typed_employees())


# --- jobs ----------------------------------------------------------------------------------

def _typed_tables(lake: Lake) -> dict[str, DataFrame]:
    return {"departments": lake.typed_departments(), "employees": lake.typed_employees(),
            "salaries": lake.typed_salaries()}


def bronze_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validate and write passing tables to bronze under the lake root."""
    return jobs.bronze_ingest(spark, landing.read_all(spark, landing_dir), lake_root(spark))


def staging_table_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace catalog tables stg.<table> with each passing delivered table."""
    return jobs.staging_table_load(spark, landing.read_all(spark, landing_dir), lake_root(spark))


def silver_enrich(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write silver employees and salaries; return the silver salary rows."""
    lake = Lake(spark, landing_dir)
    return jobs.silver_enrich(_typed_tables(lake), lake_root(spark), lake.as_of)


def _taken_in(spark: SparkSession, landing_dir: str) -> str:
    """Count the files that have arrived since the last run; return where all counts are stored."""
    lake, root = Lake(spark, landing_dir), _state_root(spark, landing_dir, "file_checks")
    verdicts.take_in_files(spark, {t: lake.raw(t) for t in TABLES}, lake.ingest_files(), root, lake.as_of)
    return root


def findings_from_new_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All validation findings, brought up to date by reading only files that arrived since the last run."""
    return verdicts.current_findings(spark, _taken_in(spark, landing_dir))


def file_verdicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether each delivered file passes validation, with its lines, errors and warnings."""
    return verdicts.file_verdicts(spark, _taken_in(spark, landing_dir))


def headcount_levels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store mergeable headcounts in gold/headcount_parts; return exact ones by month, year, location and overall."""
    path = sinks.layer_path(lake_root(spark), "gold", "headcount_parts")
    sinks.write_table(headcounts.headcount_parts(Lake(spark, landing_dir).pay(monthly=True)), path)
    return headcounts.headcount_levels(sinks.read_table(spark, path))


def gold_summary_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the three-section summary report; return its lines."""
    return jobs.gold_summary_report(Lake(spark, landing_dir).pay(), lake_root(spark))


def gold_totals_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the totals report; return its lines."""
    return jobs.gold_totals_report(Lake(spark, landing_dir).pay(), lake_root(spark))


def dashboard_datasets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the four dashboard series; return their rows."""
    lake = Lake(spark, landing_dir)
    return jobs.dashboard_datasets(lake.pay(monthly=True), lake_root(spark))


def lake_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run the full lake and report each job's outcome."""
    return jobs.lake_run(spark, landing.read_all(spark, landing_dir), lake_root(spark), "full")
