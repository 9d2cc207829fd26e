"""Validation kept current from stored counts of each delivered file.

A new file's lines are read once, counted under every rule, and not read
again: the findings of a whole table are the sums over its files.  Only
orphans depend on other files.  Of those, the unknown employee ids of each
salary file are stored, and drop out once employee lines bring their ids.

Each run stores one version: rows of file_checks for the files it took in,
the employee ids that they brought (rule 'known_id') and the paid ids
without an employee line (rule 'unknown_id', with their lines).  Spark
commits a version as a whole, so a run that stopped halfway is done again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import DEFAULT_AS_OF
from wagelake.operators import quality, typed
from wagelake.operators.joins import keyed_join
from wagelake.sources import landing, sinks
from wagelake.sources.landing import TABLES

COUNTS = f"file_id bigint, {quality.FINDING_SCHEMA}, employee_id bigint"
TAKEN, KNOWN, UNKNOWN = "file_taken_in", "known_id", "unknown_id"
_LINES = {"departments": typed.department_lines, "employees": typed.employee_lines, "salaries": typed.salary_lines}


def _stored(spark: SparkSession, root: str) -> DataFrame:
    versions = sinks.table_versions(spark, root)
    return spark.read.schema(COUNTS).parquet(*versions.values()) if versions else spark.createDataFrame([], COUNTS)


def _ids(stored: DataFrame, rule: str) -> DataFrame:
    return stored.where(F.col("rule") == rule).select("file_id", "employee_id", "violations")


def _id_rows(ids: DataFrame, table: str, rule: str) -> DataFrame:
    """Lines of each file and employee id, as stored rows."""
    counted = ids.groupBy("file_id", "employee_id").agg(F.count(F.lit(1)).alias("violations"))
    return counted.select("file_id", F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit("employee_id").alias("column_name"),
                          F.lit("").alias("severity"), "violations", "employee_id")


def take_in_files(spark: SparkSession, raw: dict[str, DataFrame], ingest_files: DataFrame, root: str, as_of: date = DEFAULT_AS_OF) -> int:
    """Count the lines of all listed files not yet taken in; return how many files those were.

    ingest_files must list a file only once its lines have landed.  Lines of
    files that it never lists are not judged.  as_of must be the same in all
    runs.
    """
    stored = _stored(spark, root)
    taken = stored.where(F.col("rule") == TAKEN)
    new = ingest_files.select("file_id", F.col("target").alias("table_name")).distinct().join(taken, ["file_id", "table_name"], "left_anti")
    span = {r["table_name"]: r for r in new.groupBy("table_name").agg(F.min("file_id").alias("low"), F.max("file_id").alias("high"),
                                                                      F.count(F.lit(1)).alias("files")).collect()}
    if not span:
        return 0
    lines, parts = {}, [new.select("file_id", "table_name", F.lit(TAKEN).alias("rule"), F.lit("").alias("column_name"), F.lit("").alias("severity"),
                                   F.lit(0).cast("bigint").alias("violations"), F.lit(None).cast("bigint").alias("employee_id"))]
    for t in TABLES:
        if t not in span:
            continue
        ids = new.where(F.col("table_name") == t).select("file_id")
        near = raw[t].where(F.col("file_id").between(span[t]["low"], span[t]["high"]))  # reaches the scan, unlike the join
        lines[t] = _LINES[t](keyed_join(near, ids, ["file_id"], "left_semi", null_safe=False, broadcast_right=True))
        counts = quality.file_checks(lines[t], t, as_of, landing.absent_columns(raw[t], t))
        parts.append(counts.withColumn("employee_id", F.lit(None).cast("bigint")))
    known = _ids(stored, KNOWN).select("employee_id")
    if "employees" in lines:
        parts.append(_id_rows(lines["employees"], "employees", KNOWN))
        known = known.unionAll(lines["employees"].select("employee_id"))
    if "salaries" in lines:
        # Counted first, so that the join meets each id once a file.
        known = known.select(F.col("employee_id").alias("_id")).distinct()
        parts.append(_id_rows(lines["salaries"], "salaries", UNKNOWN).join(known, F.col("employee_id").eqNullSafe(F.col("_id")), "left_anti"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    sinks.write_table(rows, root)
    return sum(s["files"] for s in span.values())


def _still_unknown(stored: DataFrame) -> DataFrame:
    """file_id, employee_id and lines of paid ids that no employee line has brought since."""
    known = _ids(stored, KNOWN).select("employee_id").distinct()
    return keyed_join(_ids(stored, UNKNOWN), known, ["employee_id"], "left_anti").withColumnRenamed("violations", "lines")


def _row_counts(stored: DataFrame) -> DataFrame:
    return stored.where(~F.col("rule").isin(TAKEN, KNOWN, UNKNOWN)).drop("employee_id")


def current_findings(spark: SparkSession, root: str) -> DataFrame:
    """All findings over every file taken in, as a validation of the whole tables would give them."""
    stored = _stored(spark, root)
    per_file = quality.violated(quality.merged_checks(_row_counts(stored)))
    orphans = _still_unknown(stored).groupBy("employee_id").agg(F.sum("lines").alias("lines"))
    return per_file.unionByName(quality.orphan_totals(orphans))


def file_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """table_name, file_id, rows, errors, warnings and passed for every file taken in.

    errors and warnings count findings; unknown employee ids are one error of
    their file for as long as they stay unknown.
    """
    stored = _stored(spark, root)
    checks = quality.merged_checks(_row_counts(stored), "file_id")
    orphans = _still_unknown(stored).select("file_id").distinct().select(
        "file_id", F.lit("salaries").alias("table_name"), F.lit("orphan_rows").alias("rule"), F.lit("employee_id").alias("column_name"),
        F.lit(quality.ERROR).alias("severity"), F.lit(1).cast("bigint").alias("violations"))
    taken = stored.where(F.col("rule") == TAKEN).select("file_id", "table_name", "rule", "column_name", "severity", "violations")
    broken = F.col("violations") > 0
    errors = F.count_if(broken & (F.col("severity") == quality.ERROR))
    return checks.unionByName(orphans).unionByName(taken).groupBy("table_name", "file_id").agg(
        F.coalesce(F.max(F.when(F.col("rule") == quality.LINE_COUNT, F.col("violations"))), F.lit(0)).alias("rows"), errors.alias("errors"),
        F.count_if(broken & (F.col("severity") == quality.WARNING)).alias("warnings"), (errors == 0).alias("passed"))
