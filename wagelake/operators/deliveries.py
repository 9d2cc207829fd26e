"""Delivery history: which file a value came from and how files relate.

Files are ordered by arrival (received_at, then file_id).  Every "latest
file wins" rule below is a max over that order inside one aggregation, so
it is associative: merging a new batch of files into a saved result gives
the same table as recomputing from scratch, in any processing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.calendar import valid_period
from wagelake.functions.numbers import exact_total, parts_difference, parts_total, sum_parts
from wagelake.operators.enrich import TYPED_CTES
from wagelake.operators.typed import amount_sql, token_null_sql
from wagelake.sources.landing import TEXT_COLUMNS

_LINE_FIELDS = ["department", "position", "first_name", "last_name", "start_date"]


def _file_order(ingest_files: DataFrame) -> DataFrame:
    return ingest_files.select("file_id", "received_at")


def monthly_amounts_by_file(salaries: DataFrame, ingest_files: DataFrame) -> DataFrame:
    """employee_id, year, month, file_id, received_at, amount (a stored sum) per key and file.

    Typed salary lines with an id and a valid period; repeats inside a file
    add up.  Lines of files unknown to ingest_files are left out.  Rows are
    dealt by employee month, so that pay_state needs no further shuffle.
    """
    lines = salaries.filter(F.col("employee_id").isNotNull() & valid_period("year", "month")).select(
        "employee_id", "year", "month", "file_id", "gross_salary")
    per_file = lines.repartition("employee_id", "year", "month").groupBy("employee_id", "year", "month", "file_id").agg(
        sum_parts("gross_salary").alias("amount"))
    return per_file.join(_file_order(ingest_files), "file_id")


def merge_monthly_pay(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold newly delivered per-file amounts into a keyed pay state.

    Both inputs carry employee_id, year, month, last (struct of received_at,
    file_id, amount), first (same) and files.  A key's amount is replaced
    when a later file brings it.
    """
    both = state.unionByName(batch)
    return both.groupBy("employee_id", "year", "month").agg(
        F.max("last").alias("last"), F.min("first").alias("first"), F.sum("files").alias("files"))


def pay_state(amounts: DataFrame) -> DataFrame:
    """Keyed state from per-file amounts (see merge_monthly_pay)."""
    entry = F.struct("received_at", "file_id", "amount")
    return amounts.groupBy("employee_id", "year", "month").agg(
        F.max(entry).alias("last"), F.min(entry).alias("first"), F.count(F.lit(1)).alias("files"))


def effective_monthly_pay(state: DataFrame) -> DataFrame:
    """employee_id, year, month, amount, source_file_id, files from a pay state."""
    return state.select("employee_id", "year", "month",
                        parts_total("last.amount").alias("amount"),
                        F.col("last.file_id").alias("source_file_id"), "files")


def correction_restatements(state: DataFrame) -> DataFrame:
    """Keys held by two or more files whose last amount differs from the first."""
    changed = (F.col("files") >= 2) & ~F.col("first.amount").eqNullSafe(F.col("last.amount"))
    return state.filter(changed).select(
        "employee_id", "year", "month",
        F.col("first.file_id").alias("first_file_id"), F.col("last.file_id").alias("last_file_id"),
        parts_total("first.amount").alias("first_amount"),
        parts_total("last.amount").alias("last_amount"),
        parts_difference(F.col("last.amount"), F.col("first.amount")).alias("delta"))


def employee_file_lines(employees: DataFrame, ingest_files: DataFrame) -> DataFrame:
    """One line per (employee_id, file): the smallest by department, position,
    first_name, last_name, start_date (nulls first), with the file's arrival."""
    known = employees.filter(F.col("employee_id").isNotNull())
    picked = known.groupBy("employee_id", "file_id").agg(F.min(F.struct(*_LINE_FIELDS)).alias("line"))
    return picked.join(_file_order(ingest_files), "file_id")


def merge_employee_current(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold per-file employee lines into the current table: the latest file wins.

    Both sides have employee_id and `latest` (struct received_at, file_id, line).
    """
    return state.unionByName(batch).groupBy("employee_id").agg(F.max("latest").alias("latest"))


def employee_current_state(file_lines: DataFrame) -> DataFrame:
    return file_lines.groupBy("employee_id").agg(
        F.max(F.struct("received_at", "file_id", "line")).alias("latest"))


def employee_current(state: DataFrame) -> DataFrame:
    """One row per employee id from the latest file that mentions it."""
    return state.select(
        "employee_id", "latest.line.first_name", "latest.line.last_name", "latest.line.position",
        "latest.line.start_date", "latest.line.department", "latest.file_id", "latest.received_at")


def employee_history(file_lines: DataFrame) -> DataFrame:
    """Versions of each employee: a new one when the line differs from the previous file's.

    The window holds one employee's files (a few deliveries), not salary lines.
    """
    w = Window.partitionBy("employee_id").orderBy("received_at", "file_id")
    prev = F.lag("line").over(w)
    flagged = file_lines.withColumn("opens", prev.isNull() | ~F.col("line").eqNullSafe(prev))
    versions = (flagged.filter("opens")
                .withColumn("version", F.row_number().over(w).cast("int"))
                .withColumn("valid_to", F.lead("received_at").over(
                    Window.partitionBy("employee_id").orderBy("version"))))
    return versions.select(
        "employee_id", "version", "line.first_name", "line.last_name", "line.position",
        "line.start_date", "line.department", F.col("received_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def resent_file_lines(raw_salaries: DataFrame, ingest_files: DataFrame) -> DataFrame:
    """Per salary file: lines, and lines whose raw text already came in an earlier file.

    Lines are first counted per (text, file), so a line repeated a million
    times is one row; the window then spans the files holding one text.
    """
    fields = ["employee_id", "year", "month", "gross_salary"]
    files = ingest_files.filter(F.col("target") == "salaries")
    per_text = raw_salaries.groupBy(*fields, "file_id").agg(F.count(F.lit(1)).alias("n"))
    ordered = per_text.join(_file_order(files), "file_id")
    first = F.min(F.struct("received_at", "file_id")).over(Window.partitionBy(*fields))
    marked = ordered.withColumn("repeat", F.struct("received_at", "file_id") > first)
    per_file = marked.groupBy("file_id").agg(
        F.sum("n").alias("lines"), F.sum(F.when(F.col("repeat"), F.col("n")).otherwise(0)).alias("repeated_lines"))
    out = files.join(per_file, "file_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    repeated = F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("bigint")
    return out.select("file_id", "file_name", "received_at", lines.alias("lines"), repeated.alias("repeated_lines"),
                      F.when(lines > 0, repeated / lines).alias("share"))


def late_salary_lines(salaries: DataFrame, ingest_files: DataFrame) -> DataFrame:
    """Salary lines found in the file of a later pay period than their own."""
    files = ingest_files.select("file_id", F.col("period").alias("file_period"), "received_at")
    joined = salaries.join(files, "file_id")
    file_year = F.substring_index("file_period", "-", 1).try_cast("int")
    file_month = F.substring_index("file_period", "-", -1).try_cast("int")
    late = (file_year * 12 + file_month) - (F.col("year").cast("bigint") * 12 + F.col("month"))
    return (joined.filter(F.col("month").between(1, 12) & F.col("file_period").isNotNull())
            .filter(late > 0).withColumn("months_late", late.try_cast("int"))
            .select("employee_id", "year", "month", "gross_salary", "file_id", "file_period", "received_at",
                    "months_late"))


def file_load_summary(ingest_files: DataFrame, per_table: dict[str, DataFrame]) -> DataFrame:
    """One row per delivered file: lines, blank lines, and salary total.

    per_table maps a table name to its token-mapped lines with a boolean
    `blank` and, for salaries, the typed `gross_salary`.
    """
    stats = None
    for table, lines in per_table.items():
        total = (exact_total("gross_salary") if table == "salaries"
                 else F.lit(None).cast("double"))
        part = lines.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("blank").alias("blank_lines"), total.alias("gross_total"))
        part = part.withColumn("target", F.lit(table))
        stats = part if stats is None else stats.unionByName(part)
    out = ingest_files.join(stats, ["file_id", "target"], "left")
    return out.select("file_id", "target", "file_name", "period", "received_at",
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
                      "gross_total")


def duplicate_salary_lines(raw_salaries: DataFrame, non_blank: DataFrame) -> DataFrame:
    """Raw salary lines repeated verbatim inside one file (blank lines left out)."""
    fields = ["file_id", "employee_id", "year", "month", "gross_salary"]
    return (non_blank.select(*fields).groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def duplicate_employee_ids(employees: DataFrame) -> DataFrame:
    """Typed ids on two or more employee lines: lines, distinct versions, files."""
    version = F.struct("first_name", "last_name", "position", "start_date", "department")
    return (employees.filter(F.col("employee_id").isNotNull())
            .groupBy("employee_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.count_distinct(version).alias("versions"),
                                        F.count_distinct("file_id").alias("files"))
            .filter(F.col("lines") >= 2))


# --- the same results as plain SQL (DuckDB dialect) over the delivered tables ----

_PER_FILE_SQL = (
    "SELECT s.employee_id, s.year, s.month, s.file_id, f.received_at, "
    "SUM(CAST(s.gross_salary AS DECIMAL(38,6))) AS amount FROM typed_salaries s "
    "JOIN ingest_files f ON s.file_id = f.file_id WHERE s.employee_id IS NOT NULL "
    "AND s.year BETWEEN 1 AND 9999 AND s.month BETWEEN 1 AND 12 "
    "GROUP BY s.employee_id, s.year, s.month, s.file_id, f.received_at")

_RANKED_FILES_SQL = (
    f"SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id, year, month ORDER BY received_at DESC, file_id DESC) "
    "AS from_last, ROW_NUMBER() OVER (PARTITION BY employee_id, year, month ORDER BY received_at, file_id) "
    f"AS from_first, COUNT(*) OVER (PARTITION BY employee_id, year, month) AS files FROM ({_PER_FILE_SQL})")

EFFECTIVE_MONTHLY_PAY_SQL = TYPED_CTES + (
    "SELECT employee_id, year, month, CAST(amount AS DOUBLE) AS amount, file_id AS source_file_id, "
    f"CAST(files AS BIGINT) AS files FROM ({_RANKED_FILES_SQL}) WHERE from_last = 1")

CORRECTION_RESTATEMENTS_SQL = TYPED_CTES + (
    f", ranked AS ({_RANKED_FILES_SQL}) "
    "SELECT l.employee_id, l.year, l.month, f.file_id AS first_file_id, l.file_id AS last_file_id, "
    "CAST(f.amount AS DOUBLE) AS first_amount, CAST(l.amount AS DOUBLE) AS last_amount, "
    "CAST(l.amount - f.amount AS DOUBLE) AS delta FROM ranked l JOIN ranked f "
    "ON l.employee_id = f.employee_id AND l.year = f.year AND l.month = f.month "
    "WHERE l.from_last = 1 AND f.from_first = 1 AND l.files >= 2 AND l.amount IS DISTINCT FROM f.amount")

LATE_SALARY_LINES_SQL = TYPED_CTES + (
    "SELECT * FROM (SELECT s.employee_id, s.year, s.month, s.gross_salary, s.file_id, f.period AS file_period, "
    "f.received_at, CAST((TRY_CAST(split_part(f.period, '-', 1) AS INTEGER) * 12 "
    "+ TRY_CAST(split_part(f.period, '-', 2) AS INTEGER)) - (s.year * 12 + s.month) AS INTEGER) AS months_late "
    "FROM typed_salaries s JOIN ingest_files f ON s.file_id = f.file_id "
    "WHERE s.month BETWEEN 1 AND 12 AND f.period IS NOT NULL) WHERE months_late > 0")

DUPLICATE_EMPLOYEE_IDS_SQL = TYPED_CTES + (
    "SELECT employee_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT struct_pack(a := first_name, "
    "b := last_name, c := position, d := start_date, e := department)) AS BIGINT) AS versions, "
    "CAST(COUNT(DISTINCT file_id) AS BIGINT) AS files FROM typed_employees WHERE employee_id IS NOT NULL "
    "GROUP BY employee_id HAVING COUNT(*) >= 2")


def _blank_sql(table: str) -> str:
    return "(" + " AND ".join(f"{token_null_sql(c)} IS NULL" for c in TEXT_COLUMNS[table]) + ")"


DUPLICATE_SALARY_LINES_SQL = (
    "SELECT file_id, employee_id, year, month, gross_salary, CAST(COUNT(*) AS BIGINT) AS copies FROM salaries "
    f"WHERE NOT {_blank_sql('salaries')} GROUP BY file_id, employee_id, year, month, gross_salary "
    "HAVING COUNT(*) >= 2")

FILE_LOAD_SUMMARY_SQL = (
    "WITH stats AS ("
    f"SELECT 'departments' AS target, file_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE {_blank_sql('departments')}) "
    "AS blank_lines, CAST(NULL AS DOUBLE) AS gross_total FROM departments GROUP BY file_id UNION ALL "
    f"SELECT 'employees', file_id, COUNT(*), COUNT(*) FILTER (WHERE {_blank_sql('employees')}), NULL "
    "FROM employees GROUP BY file_id UNION ALL "
    f"SELECT 'salaries', file_id, COUNT(*), COUNT(*) FILTER (WHERE {_blank_sql('salaries')}), "
    f"CAST(SUM(CAST({amount_sql(token_null_sql('gross_salary'))} AS DECIMAL(38,6))) AS DOUBLE) "
    "FROM salaries GROUP BY file_id) "
    "SELECT f.file_id, f.target, f.file_name, f.period, f.received_at, CAST(COALESCE(s.lines, 0) AS BIGINT) AS lines, "
    "CAST(COALESCE(s.blank_lines, 0) AS BIGINT) AS blank_lines, s.gross_total FROM ingest_files f "
    "LEFT JOIN stats s ON f.file_id = s.file_id AND f.target = s.target")

RESENT_FILE_LINES_SQL = (
    "WITH files AS (SELECT file_id, file_name, received_at, ROW_NUMBER() OVER (ORDER BY received_at, file_id) AS r "
    "FROM ingest_files WHERE target = 'salaries'), "
    "per_text AS (SELECT s.employee_id, s.year, s.month, s.gross_salary, s.file_id, f.r, COUNT(*) AS n "
    "FROM salaries s JOIN files f ON s.file_id = f.file_id "
    "GROUP BY s.employee_id, s.year, s.month, s.gross_salary, s.file_id, f.r), "
    "marked AS (SELECT file_id, n, r > MIN(r) OVER (PARTITION BY employee_id, year, month, gross_salary) AS rep "
    "FROM per_text), "
    "per_file AS (SELECT file_id, SUM(n) AS lines, SUM(CASE WHEN rep THEN n ELSE 0 END) AS repeated FROM marked "
    "GROUP BY file_id) "
    "SELECT f.file_id, f.file_name, f.received_at, CAST(COALESCE(p.lines, 0) AS BIGINT) AS lines, "
    "CAST(COALESCE(p.repeated, 0) AS BIGINT) AS repeated_lines, "
    "CASE WHEN COALESCE(p.lines, 0) > 0 THEN CAST(p.repeated AS DOUBLE) / p.lines END AS share "
    "FROM files f LEFT JOIN per_file p ON f.file_id = p.file_id")

_LINE_ORDER_SQL = ("department NULLS FIRST, position NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, "
                   "start_date NULLS FIRST")
_EMPLOYEE_FILE_LINES_SQL = (
    ", picked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id, file_id ORDER BY "
    f"{_LINE_ORDER_SQL}) AS rn FROM typed_employees WHERE employee_id IS NOT NULL), "
    "per_file AS (SELECT p.employee_id, p.first_name, p.last_name, p.position, p.start_date, p.department, "
    "p.file_id, f.received_at FROM picked p JOIN ingest_files f ON p.file_id = f.file_id WHERE p.rn = 1) ")

EMPLOYEE_CURRENT_SQL = TYPED_CTES + _EMPLOYEE_FILE_LINES_SQL + (
    "SELECT employee_id, first_name, last_name, position, start_date, department, file_id, received_at FROM "
    "(SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY received_at DESC, file_id DESC) AS r "
    "FROM per_file) WHERE r = 1")

EMPLOYEE_HISTORY_SQL = TYPED_CTES + _EMPLOYEE_FILE_LINES_SQL + (
    ", flagged AS (SELECT *, struct_pack(a := first_name, b := last_name, c := position, d := start_date, "
    "e := department) AS line, LAG(struct_pack(a := first_name, b := last_name, c := position, d := start_date, "
    "e := department)) OVER (PARTITION BY employee_id ORDER BY received_at, file_id) AS prev FROM per_file), "
    "opened AS (SELECT * FROM flagged WHERE prev IS NULL OR prev IS DISTINCT FROM line) "
    "SELECT employee_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, first_name, last_name, position, "
    "start_date, department, received_at AS valid_from, LEAD(received_at) OVER w AS valid_to, "
    "LEAD(received_at) OVER w IS NULL AS is_current FROM opened "
    "WINDOW w AS (PARTITION BY employee_id ORDER BY received_at, file_id)")
