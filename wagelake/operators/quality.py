"""Validation of delivered tables before they enter bronze.

All row rules of a table are compiled into one aggregation, so a table is
judged in a single pass whatever its size; the findings (a handful of rows
per table) are the only thing a caller ever collects.  Offending rows stay
available as lazy DataFrames.

Findings have the columns table_name, rule, column_name, severity,
violations.  A table passes when it has no finding of severity 'error'.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake import DEFAULT_AS_OF
from wagelake.operators.joins import keyed_join
from wagelake.operators.typed import (DEPARTMENT_LINES_SQL, EMPLOYEE_LINES_SQL, SALARY_LINES_SQL, carried, failed,
                                      token_null_sql)
from wagelake.sources.landing import TEXT_COLUMNS, quoted

FINDING_COLUMNS = ["table_name", "rule", "column_name", "severity", "violations"]
FINDING_SCHEMA = "table_name string, rule string, column_name string, severity string, violations bigint"
ERROR = "error"
WARNING = "warning"

# Raw text column beside each typed column in the *_lines views.
_TEXT_OF = {
    "employees": {"employee_id": "employee_id_text", "start_date": "start_date_text"},
    "salaries": {"employee_id": "employee_id_text", "year": "year_text", "month": "month_text",
                 "gross_salary": "gross_salary_text"},
}


def text_column(table: str, column: str) -> str:
    """Name of the delivered-text column for `column` in a *_lines view."""
    return _TEXT_OF.get(table, {}).get(column, column)


def _delivered(lines: DataFrame, table: str) -> dict[str, Column]:
    """The delivered value of every column of a *_lines view, extra salary columns last."""
    extra = carried(lines) if table == "salaries" else []
    return ({c: F.col(text_column(table, c)) for c in TEXT_COLUMNS[table] + ["file_id"]}
            | {c: F.col("extra_text")[i] for i, c in enumerate(extra)})


def _row_rules(lines: DataFrame, table: str, as_of: date) -> list[tuple[str, str, str, Column]]:
    """(rule, column, severity, condition) for every per-row rule of a table."""
    delivered = _delivered(lines, table)
    rules = [("missing_values", col, ERROR, value.isNull()) for col, value in delivered.items()]
    if table == "employees":
        rules += [
            ("cast_failure", "employee_id", ERROR, failed("employee_id_text", "employee_id")),
            ("unparsed_date", "start_date", WARNING, failed("start_date_text", "start_date")),
            ("future_start_date", "start_date", ERROR, F.col("start_date") > F.lit(as_of)),
        ]
    if table == "salaries":
        rules += [("cast_failure", c, ERROR, failed(text_column(table, c), c))
                  for c in ("employee_id", "year", "month", "gross_salary")]
        rules += [("cast_failure", c, ERROR, delivered[c].isNotNull() & quoted(c).isNull()) for c in carried(lines)]
        rules += [
            ("negative_salary", "gross_salary", ERROR, F.col("gross_salary") < 0),
            ("month_range", "month", ERROR, ~F.col("month").between(1, 12)),
            ("future_year", "year", ERROR, F.col("year") > F.lit(as_of.year)),
        ]
    return rules


LINE_COUNT = "line_count"


def row_checks(lines: DataFrame, table: str, as_of: date = DEFAULT_AS_OF, absent: Sequence[str] = ()) -> DataFrame:
    """Every rule's violation count plus the table's line count, from one aggregation.

    Rows have the finding columns; the line count comes as rule 'line_count'.
    Columns named in `absent` were not delivered: each is one finding, and
    their other rules are left out.
    """
    rules = [r for r in _row_rules(lines, table, as_of) if r[1] not in absent]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, col, _, cond) in enumerate(rules):
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_v{i}"))
    columns = {c: value for c, value in _delivered(lines, table).items() if c not in absent}
    for j, value in enumerate(columns.values()):
        aggs.append(F.count(value).alias(f"_n{j}"))
    counts = lines.agg(*aggs)

    def entry(rule, col, severity, value):
        return F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                        F.lit(severity).alias("severity"), value.alias("violations"))

    entries = [entry(LINE_COUNT, "", "", F.col("_rows"))]
    for i, (rule, col, severity, _) in enumerate(rules):
        entries.append(entry(rule, col, severity, F.col(f"_v{i}")))
    for j, col in enumerate(columns):
        empty = F.when(F.col(f"_n{j}") == 0, F.col("_rows")).otherwise(F.lit(0))
        entries.append(entry("empty_column", col, WARNING, empty))
    entries += [entry("missing_column", col, WARNING, F.lit(1).cast("bigint")) for col in absent]
    exploded = counts.select(F.explode(F.array(*entries)).alias("f"))
    return exploded.select(F.lit(table).alias("table_name"), "f.rule", "f.column_name", "f.severity",
                           F.col("f.violations").cast("bigint").alias("violations"))


VALUE_COUNT = "value_count"


def file_checks(lines: DataFrame, table: str, as_of: date = DEFAULT_AS_OF, absent: Sequence[str] = ()) -> DataFrame:
    """The counts behind row_checks for each delivered file, from one aggregation; merged_checks adds them up.

    Rows have file_id and the finding columns.  Lines come as rule
    'line_count', present values of each column as 'value_count'.
    """
    counts = [(LINE_COUNT, "", "", F.count(F.lit(1)))]
    counts += [(rule, col, severity, F.count_if(F.coalesce(cond, F.lit(False))))
               for rule, col, severity, cond in _row_rules(lines, table, as_of) if col not in absent]
    counts += [(VALUE_COUNT, col, "", F.count(value)) for col, value in _delivered(lines, table).items() if col not in absent]
    counts += [("missing_column", col, WARNING, F.max(F.lit(1)).cast("bigint")) for col in absent]
    by_file = lines.groupBy("file_id").agg(*[c[3].alias(f"_c{i}") for i, c in enumerate(counts)])
    entries = [F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.lit(severity).alias("severity"),
                        F.col(f"_c{i}").alias("violations")) for i, (rule, col, severity, _) in enumerate(counts)]
    return by_file.select("file_id", F.explode(F.array(*entries)).alias("f")).select(
        "file_id", F.lit(table).alias("table_name"), "f.*")


def merged_checks(counts: DataFrame, *keys: str) -> DataFrame:
    """row_checks of all files together, or of each group of `keys`, from the counts of file_checks."""
    total = F.when(F.col("rule") == "missing_column", F.max("violations")).otherwise(F.sum("violations"))
    merged = counts.groupBy(*keys, "table_name", "rule", "column_name", "severity").agg(total.alias("violations"))
    lines = F.max(F.when(F.col("rule") == LINE_COUNT, F.col("violations"))).over(Window.partitionBy(*keys, "table_name"))
    values = F.col("rule") == VALUE_COUNT
    return merged.withColumn("_lines", lines).select(
        *keys, "table_name", F.when(values, "empty_column").otherwise(F.col("rule")).alias("rule"), "column_name",
        F.when(values, WARNING).otherwise(F.col("severity")).alias("severity"),
        F.when(~values, F.col("violations")).when(F.col("violations") == 0, F.col("_lines")).otherwise(0).alias("violations"))


def violated(checks: DataFrame) -> DataFrame:
    return checks.filter((F.col("rule") != LINE_COUNT) & (F.col("violations") > 0))


def row_findings(lines: DataFrame, table: str, as_of: date = DEFAULT_AS_OF, absent: Sequence[str] = ()) -> DataFrame:
    """Findings of the per-row rules and the column warnings, in one aggregation."""
    return violated(row_checks(lines, table, as_of, absent))


def reference_key_check(salaries: DataFrame, parent: DataFrame | None,
                        key: str = "employee_id") -> list[str]:
    """Conditions that stop the orphan checks: no parent, or a side without the key column."""
    problems = []
    if parent is None:
        problems.append("no_parent")
    if key not in salaries.columns:
        problems.append("child_lacks_key")
    if parent is not None and key not in parent.columns:
        problems.append("parent_lacks_key")
    return problems


def reference_key_findings(spark, salaries: DataFrame, parent: DataFrame | None) -> DataFrame:
    """table_name, condition rows for reference_key_check (empty when all hold)."""
    rows = [("salaries", c) for c in reference_key_check(salaries, parent)]
    return spark.createDataFrame(rows, "table_name string, condition string")


def orphan_salaries(salaries: DataFrame, employees: DataFrame) -> DataFrame:
    """Salary lines whose typed employee_id equals no employees line's id (null matches null)."""
    ids = employees.select("employee_id").distinct()
    return keyed_join(salaries, ids, ["employee_id"], "left_anti")


def orphan_employee_ids(salaries: DataFrame, employees: DataFrame) -> DataFrame:
    """employee_id, lines: the distinct unknown ids (null as one value).

    Lines are counted per id first, so the join meets each id once.
    """
    known = employees.select(F.col("employee_id").alias("_id")).distinct()
    per_id = salaries.groupBy("employee_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_id.join(known, F.col("employee_id").eqNullSafe(F.col("_id")), "left_anti")


def orphan_totals(per_key: DataFrame) -> DataFrame:
    """orphan_rows and orphan_keys findings of the salaries table from the lines of each unknown id."""
    totals = per_key.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("keys"))
    entries = F.array(
        F.struct(F.lit("orphan_rows").alias("rule"), F.col("rows").cast("bigint").alias("violations")),
        F.struct(F.lit("orphan_keys").alias("rule"), F.col("keys").cast("bigint").alias("violations")),
    )
    return (totals.select(F.explode(entries).alias("f"))
            .select(F.lit("salaries").alias("table_name"), "f.rule", F.lit("employee_id").alias("column_name"),
                    F.lit(ERROR).alias("severity"), "f.violations")
            .filter(F.col("violations") > 0))


def all_checks(departments: DataFrame, employees: DataFrame, salaries: DataFrame, as_of: date = DEFAULT_AS_OF,
               absent: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Line counts (rule 'line_count') and all findings of the three tables, as one job; the *_lines views are the inputs.

    Each table is judged alone: salaries is checked against the employee
    lines whatever their own verdict.  absent names the columns that a table
    was delivered without.  Without employee_id on both sides, orphans cannot
    be found, which is an error of salaries.
    """
    absent = absent or {}
    out = (row_checks(departments, "departments", as_of, absent.get("departments", ()))
           .unionByName(row_checks(employees, "employees", as_of, absent.get("employees", ())))
           .unionByName(row_checks(salaries, "salaries", as_of, absent.get("salaries", ()))))
    lacking = [("salaries", rule, "employee_id", ERROR, 1) for table, rule in
               (("salaries", "child_lacks_key"), ("employees", "parent_lacks_key")) if "employee_id" in absent.get(table, ())]
    if lacking:
        return out.unionByName(salaries.sparkSession.createDataFrame(lacking, FINDING_SCHEMA))
    return out.unionByName(orphan_totals(orphan_employee_ids(salaries, employees)))


def all_findings(departments: DataFrame, employees: DataFrame, salaries: DataFrame, as_of: date = DEFAULT_AS_OF,
                 absent: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The findings among all_checks."""
    return violated(all_checks(departments, employees, salaries, as_of, absent))


def table_verdicts(findings: DataFrame, tables: list[str]) -> DataFrame:
    """table_name, passed, errors, warnings for every named table."""
    spark = findings.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    counts = findings.groupBy("table_name").agg(
        F.count_if(F.col("severity") == ERROR).alias("errors"),
        F.count_if(F.col("severity") == WARNING).alias("warnings"),
    )
    joined = names.join(counts, "table_name", "left")
    errors = F.coalesce(F.col("errors"), F.lit(0)).cast("bigint")
    return joined.select("table_name", (errors == 0).alias("passed"), errors.alias("errors"),
                         F.coalesce(F.col("warnings"), F.lit(0)).cast("bigint").alias("warnings"))


# --- offending rows -------------------------------------------------------------

def future_start_dates(employee_lines: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return employee_lines.filter(F.col("start_date") > F.lit(as_of)).select(
        "employee_id", F.col("start_date_text").alias("start_raw"), "start_date", "file_id")


def unparsed_start_dates(employee_lines: DataFrame) -> DataFrame:
    return employee_lines.filter(failed("start_date_text", "start_date")).select(
        F.col("employee_id_text").alias("employee_id"), F.col("start_date_text").alias("start_date"), "file_id")


def negative_salaries(salary_lines: DataFrame) -> DataFrame:
    return salary_lines.filter(F.col("gross_salary") < 0).select(
        "employee_id", "year", "month", "gross_salary", "file_id")


def month_out_of_range(salary_lines: DataFrame) -> DataFrame:
    return salary_lines.filter(~F.col("month").between(1, 12)).select(
        "employee_id", "year", "month", F.col("month_text").alias("month_raw"), "file_id")


def future_salary_years(salary_lines: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return salary_lines.filter(F.col("year") > F.lit(as_of.year)).select("employee_id", "year", "month", "file_id")


def cast_failures(employee_lines: DataFrame, salary_lines: DataFrame) -> DataFrame:
    """table_name, column_name, bad_text, failures for text that fails its type.

    Each table is read once: its checked columns become (column, text)
    pairs, and failing pairs are counted together.
    """
    parts = [("employees", employee_lines, ["employee_id"]),
             ("salaries", salary_lines, ["employee_id", "year", "month", "gross_salary"])]
    out = None
    for table, lines, cols in parts:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(text_column(table, c)).alias("bad_text"),
                                   failed(text_column(table, c), c).alias("bad")) for c in cols])
        bad = (lines.select(F.explode(pairs).alias("p")).filter("p.bad")
               .groupBy("p.column_name", "p.bad_text").agg(F.count(F.lit(1)).alias("failures"))
               .select(F.lit(table).alias("table_name"), "column_name", "bad_text", "failures"))
        out = bad if out is None else out.unionByName(bad)
    return out


QUARANTINE_TEXT_COLUMNS = ["employee_id_text", "year_text", "month_text", "gross_salary_text"]


def salary_row_quarantine(salary_lines: DataFrame, employees: DataFrame,
                          as_of: date = DEFAULT_AS_OF, keep_text: bool = False) -> DataFrame:
    """Every salary line once, with the first rule it breaks as `reason` (null if valid).

    Order of rules: missing_value, cast_failure, month_range, future_year,
    negative_salary, orphan.  With keep_text the delivered text of each
    field is kept as well, for the quarantine table.
    """
    ids = employees.select("employee_id").distinct().withColumn("_known", F.lit(True))
    marked = keyed_join(salary_lines, ids, ["employee_id"], "left", unique_right=True)
    any_missing = (F.col("employee_id_text").isNull() | F.col("year_text").isNull()
                   | F.col("month_text").isNull() | F.col("gross_salary_text").isNull())
    any_failed = (failed("employee_id_text", "employee_id") | failed("year_text", "year")
                  | failed("month_text", "month") | failed("gross_salary_text", "gross_salary"))
    reason = (F.when(any_missing, "missing_value")
              .when(any_failed, "cast_failure")
              .when(~F.col("month").between(1, 12), "month_range")
              .when(F.col("year") > F.lit(as_of.year), "future_year")
              .when(F.col("gross_salary") < 0, "negative_salary")
              .when(F.col("_known").isNull(), "orphan"))
    text = QUARANTINE_TEXT_COLUMNS if keep_text else []
    extra = [*map(quoted, carried(salary_lines)), *(["extra_text"] if keep_text else [])] if carried(salary_lines) else []
    return marked.select(*text, "employee_id", "year", "month", "gross_salary", "file_id", *extra, reason.alias("reason"))


def empty_columns(lines: DataFrame, table: str) -> DataFrame:
    """table_name, column_name, rows for each column null in every remaining line."""
    columns = TEXT_COLUMNS[table] + ["file_id"]
    counts = lines.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count(F.col(text_column(table, c))).alias(f"_n{j}") for j, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{j}").alias("n"))
                        for j, c in enumerate(columns)])
    return (counts.select("_rows", F.explode(entries).alias("e")).filter(F.col("e.n") == 0)
            .select(F.lit(table).alias("table_name"), "e.column_name", F.col("_rows").alias("rows")))


def missing_values(lines: DataFrame, table: str) -> DataFrame:
    """table_name, column_name, nulls for each column with a missing value."""
    columns = TEXT_COLUMNS[table] + ["file_id"]
    counts = lines.agg(*[F.count_if(F.col(text_column(table, c)).isNull()).alias(f"_m{j}")
                         for j, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{j}").alias("nulls"))
                        for j, c in enumerate(columns)])
    return (counts.select(F.explode(entries).alias("e")).filter(F.col("e.nulls") > 0)
            .select(F.lit(table).alias("table_name"), "e.column_name", F.col("e.nulls").cast("bigint").alias("nulls")))


def blank_line_counts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, lines, blank_lines, kept_lines per delivered table."""
    from wagelake.operators.typed import is_blank, with_missing_as_null

    out = None
    for table, raw in raw_tables.items():
        part = with_missing_as_null(raw, table).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(table)).alias("blank_lines"))
        part = part.select(F.lit(table).alias("table_name"), "lines", "blank_lines",
                           (F.col("lines") - F.col("blank_lines")).alias("kept_lines"))
        out = part if out is None else out.unionByName(part)
    return out


# --- the same checks as plain SQL (DuckDB dialect) over the delivered tables -----

_AS_OF_SQL = f"DATE '{DEFAULT_AS_OF.isoformat()}'"

LINES_CTES = (f"WITH department_lines AS ({DEPARTMENT_LINES_SQL}), employee_lines AS ({EMPLOYEE_LINES_SQL}), "
              f"salary_lines AS ({SALARY_LINES_SQL}) ")

_SQL_TEXT = {"employees": {"employee_id": "employee_id_text", "start_date": "start_date_text"},
             "salaries": {"employee_id": "employee_id_text", "year": "year_text", "month": "month_text",
                          "gross_salary": "gross_salary_text"}}
_SQL_TYPED = {"employees": {"employee_id": "employee_id_typed", "start_date": "start_date_typed"},
              "salaries": {"employee_id": "employee_id_typed", "year": "year_typed", "month": "month_typed",
                           "gross_salary": "gross_salary_typed"}}


def _text_sql(table: str, col: str) -> str:
    return _SQL_TEXT.get(table, {}).get(col, col)


def _failed_sql(table: str, col: str) -> str:
    return f"({_text_sql(table, col)} IS NOT NULL AND {_SQL_TYPED[table][col]} IS NULL)"


def _rules_sql(table: str) -> list[tuple[str, str, str, str]]:
    rules = [("missing_values", c, ERROR, f"{_text_sql(table, c)} IS NULL") for c in TEXT_COLUMNS[table] + ["file_id"]]
    if table == "employees":
        rules += [("cast_failure", "employee_id", ERROR, _failed_sql(table, "employee_id")),
                  ("unparsed_date", "start_date", WARNING, _failed_sql(table, "start_date")),
                  ("future_start_date", "start_date", ERROR, f"start_date_typed > {_AS_OF_SQL}")]
    if table == "salaries":
        rules += [("cast_failure", c, ERROR, _failed_sql(table, c)) for c in ("employee_id", "year", "month",
                                                                             "gross_salary")]
        rules += [("negative_salary", "gross_salary", ERROR, "gross_salary_typed < 0"),
                  ("month_range", "month", ERROR, "NOT (month_typed BETWEEN 1 AND 12)"),
                  ("future_year", "year", ERROR, f"year_typed > {DEFAULT_AS_OF.year}")]
    return rules


def _row_findings_sql(table: str) -> str:
    view = {"departments": "department_lines", "employees": "employee_lines", "salaries": "salary_lines"}[table]
    parts = []
    for rule, col, severity, cond in _rules_sql(table):
        parts.append(f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{col}' AS column_name, "
                     f"'{severity}' AS severity, CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS violations "
                     f"FROM {view}")
    for col in TEXT_COLUMNS[table] + ["file_id"]:
        parts.append(f"SELECT '{table}', 'empty_column', '{col}', '{WARNING}', "
                     f"CAST(CASE WHEN COUNT({_text_sql(table, col)}) = 0 THEN COUNT(*) ELSE 0 END AS BIGINT) "
                     f"FROM {view}")
    return " UNION ALL ".join(parts)


_ORPHANS_SQL = ("SELECT * FROM salary_lines s WHERE NOT EXISTS (SELECT 1 FROM employee_lines e "
                "WHERE e.employee_id_typed IS NOT DISTINCT FROM s.employee_id_typed)")

BRONZE_FINDINGS_SQL = LINES_CTES + (
    "SELECT * FROM (" + " UNION ALL ".join(_row_findings_sql(t) for t in ("departments", "employees", "salaries"))
    + f" UNION ALL SELECT 'salaries', 'orphan_rows', 'employee_id', '{ERROR}', CAST(COUNT(*) AS BIGINT) "
    f"FROM ({_ORPHANS_SQL}) UNION ALL SELECT 'salaries', 'orphan_keys', 'employee_id', '{ERROR}', "
    f"CAST(COUNT(DISTINCT COALESCE(CAST(employee_id_typed AS VARCHAR), '<null>')) AS BIGINT) FROM ({_ORPHANS_SQL})"
    ") WHERE violations > 0")

TABLE_VERDICTS_SQL = (
    "SELECT t.table_name, COALESCE(f.errors, 0) = 0 AS passed, CAST(COALESCE(f.errors, 0) AS BIGINT) AS errors, "
    "CAST(COALESCE(f.warnings, 0) AS BIGINT) AS warnings FROM (VALUES ('departments'), ('employees'), ('salaries')) "
    "t(table_name) LEFT JOIN (SELECT table_name, COUNT(*) FILTER (WHERE severity = 'error') AS errors, "
    f"COUNT(*) FILTER (WHERE severity = 'warning') AS warnings FROM ({BRONZE_FINDINGS_SQL}) GROUP BY table_name) f "
    "ON t.table_name = f.table_name")

ORPHAN_SALARIES_SQL = LINES_CTES + (
    "SELECT employee_id_typed AS employee_id, year_typed AS year, month_typed AS month, "
    f"gross_salary_typed AS gross_salary, file_id FROM ({_ORPHANS_SQL})")

ORPHAN_EMPLOYEE_IDS_SQL = (
    f"SELECT employee_id, CAST(COUNT(*) AS BIGINT) AS lines FROM ({ORPHAN_SALARIES_SQL}) GROUP BY employee_id")

FUTURE_START_DATES_SQL = LINES_CTES + (
    "SELECT employee_id_typed AS employee_id, start_date_text AS start_raw, start_date_typed AS start_date, file_id "
    f"FROM employee_lines WHERE start_date_typed > {_AS_OF_SQL}")

UNPARSED_START_DATES_SQL = LINES_CTES + (
    "SELECT employee_id_text AS employee_id, start_date_text AS start_date, file_id FROM employee_lines "
    "WHERE start_date_text IS NOT NULL AND start_date_typed IS NULL")

NEGATIVE_SALARIES_SQL = LINES_CTES + (
    "SELECT employee_id_typed AS employee_id, year_typed AS year, month_typed AS month, "
    "gross_salary_typed AS gross_salary, file_id FROM salary_lines WHERE gross_salary_typed < 0")

MONTH_OUT_OF_RANGE_SQL = LINES_CTES + (
    "SELECT employee_id_typed AS employee_id, year_typed AS year, month_typed AS month, month_text AS month_raw, "
    "file_id FROM salary_lines WHERE NOT (month_typed BETWEEN 1 AND 12)")

FUTURE_SALARY_YEARS_SQL = LINES_CTES + (
    "SELECT employee_id_typed AS employee_id, year_typed AS year, month_typed AS month, file_id FROM salary_lines "
    f"WHERE year_typed > {DEFAULT_AS_OF.year}")

CAST_FAILURES_SQL = LINES_CTES + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_text_sql(t, c)} AS bad_text, "
    f"CAST(COUNT(*) AS BIGINT) AS failures FROM {v} WHERE {_failed_sql(t, c)} GROUP BY {_text_sql(t, c)}"
    for t, v, c in [("employees", "employee_lines", "employee_id"), ("salaries", "salary_lines", "employee_id"),
                    ("salaries", "salary_lines", "year"), ("salaries", "salary_lines", "month"),
                    ("salaries", "salary_lines", "gross_salary")])


def _per_column_sql(kind: str) -> str:
    parts = []
    for t, v in [("departments", "department_lines"), ("employees", "employee_lines"), ("salaries", "salary_lines")]:
        for c in TEXT_COLUMNS[t] + ["file_id"]:
            if kind == "missing":
                parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                             f"CAST(COUNT(*) FILTER (WHERE {_text_sql(t, c)} IS NULL) AS BIGINT) AS n FROM {v}")
            else:
                parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS n, "
                             f"COUNT({_text_sql(t, c)}) AS present FROM {v}")
    return " UNION ALL ".join(parts)


MISSING_VALUES_SQL = LINES_CTES + (
    f"SELECT table_name, column_name, n AS nulls FROM ({_per_column_sql('missing')}) WHERE n > 0")

EMPTY_COLUMNS_SQL = LINES_CTES + (
    f"SELECT table_name, column_name, n AS rows FROM ({_per_column_sql('empty')}) WHERE present = 0")

SALARY_ROW_QUARANTINE_SQL = LINES_CTES + (
    "SELECT employee_id_typed AS employee_id, year_typed AS year, month_typed AS month, "
    "gross_salary_typed AS gross_salary, file_id, CASE "
    "WHEN employee_id_text IS NULL OR year_text IS NULL OR month_text IS NULL OR gross_salary_text IS NULL "
    "THEN 'missing_value' "
    f"WHEN {_failed_sql('salaries', 'employee_id')} OR {_failed_sql('salaries', 'year')} OR "
    f"{_failed_sql('salaries', 'month')} OR {_failed_sql('salaries', 'gross_salary')} THEN 'cast_failure' "
    "WHEN NOT (month_typed BETWEEN 1 AND 12) THEN 'month_range' "
    f"WHEN year_typed > {DEFAULT_AS_OF.year} THEN 'future_year' WHEN gross_salary_typed < 0 THEN 'negative_salary' "
    "WHEN NOT EXISTS (SELECT 1 FROM employee_lines e WHERE e.employee_id_typed IS NOT DISTINCT FROM "
    "s.employee_id_typed) THEN 'orphan' END AS reason FROM salary_lines s")


def _blank_counts_sql(table: str) -> str:
    blank = " AND ".join(f"{token_null_sql(c)} IS NULL" for c in TEXT_COLUMNS[table])
    return (f"SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS lines, "
            f"CAST(COUNT(*) FILTER (WHERE {blank}) AS BIGINT) AS blank_lines, "
            f"CAST(COUNT(*) FILTER (WHERE NOT ({blank})) AS BIGINT) AS kept_lines FROM {table}")


BLANK_LINE_COUNTS_SQL = " UNION ALL ".join(_blank_counts_sql(t) for t in ("departments", "employees", "salaries"))

START_DATE_TEXT_SQL = LINES_CTES + (
    "SELECT employee_id_typed AS employee_id, start_date_text AS start_raw, "
    "strftime(start_date_typed, '%d-%m-%Y') AS start_text FROM employee_lines")

_LINE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {v}"
    for t, v in [("departments", "department_lines"), ("employees", "employee_lines"), ("salaries", "salary_lines")])

BRONZE_INGEST_SQL = LINES_CTES + (
    f", verdicts AS ({TABLE_VERDICTS_SQL}), counts AS ({_LINE_COUNTS_SQL}) "
    "SELECT v.table_name, c.rows, v.errors, v.passed FROM verdicts v JOIN counts c ON v.table_name = c.table_name")

STAGING_TABLE_LOAD_SQL = (
    "SELECT table_name, passed, passed AS loaded, CASE WHEN passed THEN rows ELSE 0 END AS rows "
    f"FROM ({BRONZE_INGEST_SQL})")

LAKE_RUN_SQL = (
    f"WITH ok AS (SELECT bool_and(passed) AS ok FROM ({TABLE_VERDICTS_SQL})) "
    "SELECT CAST(step AS INTEGER) AS step, job, CASE WHEN step = 1 THEN CASE WHEN ok THEN 'done' ELSE 'failed' END "
    "WHEN ok THEN 'done' ELSE 'skipped' END AS status FROM (VALUES (1, 'bronze_ingest'), (2, 'silver_enrich'), "
    "(3, 'gold_summary_report'), (4, 'dashboard_datasets')) AS jobs(step, job), ok")

STREAMING_ORPHAN_MONITOR_SQL = LINES_CTES + (
    "SELECT o.employee_id_typed AS employee_id, CAST(COUNT(*) AS BIGINT) AS lines, "
    "CAST(COUNT(DISTINCT o.file_id) AS BIGINT) AS files, MIN(f.received_at) AS first_received_at "
    f"FROM ({_ORPHANS_SQL}) o LEFT JOIN ingest_files f ON o.file_id = f.file_id GROUP BY o.employee_id_typed")
