"""Salary files processed as a stream.

Delivered salary files land in a folder, one `file_id=<n>` folder of
Parquet per delivered file, holding the all-text salary columns.  Each job reads that
folder with Structured Streaming, so progress lives in a checkpoint folder
and a restart resumes after the last committed micro-batch.

Writes are idempotent per micro-batch: a batch writes to its own
`batch_id=<n>` folder with overwrite, so a batch replayed after a crash
replaces its earlier output instead of adding to it.

Employee, department and file tables joined to the stream are static:
each run takes a snapshot of them when it starts (materialised once in the
checkpoint folder) instead of recomputing them in every micro-batch.

Running results are kept as additions: each batch appends what its lines add
to every key, and the current result is the sum.  No state stays in memory,
and lines are summed before they are joined to a static table, so that an id
holding a large share of the lines brings few rows to the join.  Counts of
distinct things (employees, files) are kept exact by rows per (key, employee)
or (key, file), which are counted when reading.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from wagelake import DEFAULT_AS_OF
from wagelake.functions.calendar import period_date
from wagelake.functions.numbers import SUM_PARTS_TYPE, added_parts, parts_mean, parts_total, sum_parts
from wagelake.operators import quality, typed
from wagelake.operators.joins import broadcast_fits
from wagelake.session import checkpoint_dir
from wagelake.sources.landing import TEXT_COLUMNS

SALARY_TEXT_SCHEMA = ", ".join(f"{c} string" for c in TEXT_COLUMNS["salaries"]) + ", file_id bigint"


BATCH_BYTES = 256 * 1024 * 1024  # of Parquet: work enough that a batch's fixed cost hardly counts


def read_salary_stream(spark: SparkSession, landing_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered salary lines as a stream, oldest file first, with the declared text schema.

    A batch takes files up to BATCH_BYTES, however many those are, or as many
    files as asked for.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(SALARY_TEXT_SCHEMA).option(*limit).parquet(landing_folder)


def _static(df: DataFrame) -> DataFrame:
    """Materialise a static join side once per stream start (in the checkpoint folder), so
    micro-batches read it instead of recomputing it from the delivered tables.

    A broadcast passes through the driver again in every batch, and both the
    table and the number of batches grow with the company.  So a table that is
    not small is joined by a shuffle.
    """
    checkpoint_dir(df.sparkSession)
    stored = df.checkpoint()
    return stored if broadcast_fits(stored) else stored.hint("merge")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by micro-batches under path (empty when none yet)."""
    try:
        return spark.read.schema(schema + ", batch_id bigint").parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch_id bigint")


# --- incremental ingest with quarantine -------------------------------------------

QUARANTINE_SCHEMA = "employee_id bigint, year int, month int, gross_salary double, file_id bigint, reason string"


def ingest_salary_files(spark: SparkSession, landing_folder: str, employees: DataFrame, out_root: str,
                        as_of: date = DEFAULT_AS_OF, files_per_batch: int | None = None) -> None:
    """Validate each streamed line; append valid lines to bronze, rejected ones to quarantine.

    out_root holds bronze_salaries/, quarantine_salaries/ and the checkpoint.
    Runs until every landed file is processed; call again to resume.
    """
    lines = typed.salary_lines(read_salary_stream(spark, landing_folder, files_per_batch))
    bronze = os.path.join(out_root, "bronze_salaries")
    quarantine = os.path.join(out_root, "quarantine_salaries")
    known = _static(employees.select("employee_id").distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = quality.salary_row_quarantine(batch, known, as_of).persist()
        _write_batch(judged.filter(F.col("reason").isNull()).drop("reason"), bronze, batch_id)
        _write_batch(judged.filter(F.col("reason").isNotNull()), quarantine, batch_id)
        judged.unpersist()

    query = (lines.writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(out_root, "_checkpoint"))
             .trigger(availableNow=True).start())
    _run(query)


def ingested_salaries(spark: SparkSession, out_root: str) -> DataFrame:
    """Every ingested line once: bronze lines (reason null) and quarantined lines."""
    valid = read_batches(spark, os.path.join(out_root, "bronze_salaries"),
                         "employee_id bigint, year int, month int, gross_salary double, file_id bigint")
    rejected = read_batches(spark, os.path.join(out_root, "quarantine_salaries"), QUARANTINE_SCHEMA)
    return (valid.drop("batch_id").withColumn("reason", F.lit(None).cast("string"))
            .unionByName(rejected.drop("batch_id")))


# --- running results kept as additions ----------------------------------------------

def _add_up(lines: DataFrame, additions: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str) -> None:
    """Write what each batch of lines adds to a result; the result is the sum over all batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(additions(batch), out_path, batch_id)

    _run(lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _monthly_pay(batch: DataFrame) -> DataFrame:
    """A batch's lines summed per employee and month: lines, total and n (amounts present)."""
    dated = batch.withColumn("date", period_date("year", "month")).filter(F.col("date").isNotNull())
    return dated.groupBy("employee_id", "date").agg(
        F.count(F.lit(1)).alias("lines"), sum_parts("gross_salary").alias("total"), F.count("gross_salary").alias("n"))


def track_monthly_trend(spark: SparkSession, landing_folder: str, employees: DataFrame, departments: DataFrame,
                        out_root: str, as_of: date = DEFAULT_AS_OF, files_per_batch: int | None = None) -> None:
    """Salary sums and counts that each batch adds per month, late lines to their own month.

    As in silver, a line counts once for every matching employee and
    department line.  Lines are summed per employee month before they are
    joined, so an id with many lines brings one row a month.
    """
    lines = typed.typed_salaries(read_salary_stream(spark, landing_folder, files_per_batch))
    people = _static(employees.select(F.col("employee_id").alias("_eid"), "department"))
    places = _static(departments.select(F.col("department").alias("_dep")))

    def additions(batch: DataFrame) -> DataFrame:
        known = _monthly_pay(batch).join(people, F.col("employee_id").eqNullSafe(F.col("_eid")), "left")
        placed = known.join(places, F.col("department").eqNullSafe(F.col("_dep")), "left")
        return placed.groupBy("date").agg(added_parts("total").alias("total"), F.sum("n").alias("n"))

    _add_up(lines, additions, os.path.join(out_root, "trend_additions"), os.path.join(out_root, "_checkpoint_trend_additions"))


def monthly_trend_table(spark: SparkSession, out_root: str) -> DataFrame:
    """date, avg_gross_salary from what the batches added."""
    added = read_batches(spark, os.path.join(out_root, "trend_additions"), f"date date, total {SUM_PARTS_TYPE}, n bigint")
    current = added.groupBy("date").agg(added_parts("total").alias("total"), F.sum("n").alias("n"))
    return current.select("date", parts_mean("total", F.col("n")).alias("avg_gross_salary"))


def track_department_pay(spark: SparkSession, landing_folder: str, employees: DataFrame, departments: DataFrame,
                         out_root: str, as_of: date = DEFAULT_AS_OF, files_per_batch: int | None = None) -> None:
    """Payroll that each batch adds per (department, month, employee).

    A batch's lines are summed per employee month before they are joined, so
    an id with many lines brings one row a month.
    """
    lines = typed.typed_salaries(read_salary_stream(spark, landing_folder, files_per_batch))
    people, places = _static(employees.select("employee_id", "department")), _static(departments.select("department"))

    def additions(batch: DataFrame) -> DataFrame:
        known = people.filter(F.col("department").isNotNull()).withColumnRenamed("employee_id", "_eid")
        placed = _monthly_pay(batch).join(known, F.col("employee_id").eqNullSafe(F.col("_eid"))).join(places, "department", "left")
        return placed.select("department", "date", "employee_id", "lines", "total", "n")

    _add_up(lines, additions, os.path.join(out_root, "department_pay_additions"),
            os.path.join(out_root, "_checkpoint_department_pay_additions"))


def department_pay_table(spark: SparkSession, out_root: str) -> DataFrame:
    """department, date, lines, employees, gross_total, avg_gross_salary from what the batches added."""
    added = read_batches(spark, os.path.join(out_root, "department_pay_additions"),
                         f"department string, date date, employee_id bigint, lines bigint, total {SUM_PARTS_TYPE}, n bigint")
    pay = added.groupBy("department", "date").agg(
        F.sum("lines").alias("lines"), added_parts("total").alias("total"), F.sum("n").alias("n"))
    return pay.join(_employees_by_month(added), ["department", "date"]).select(
        "department", "date", "lines", "employees", parts_total("total").alias("gross_total"),
        parts_mean("total", F.col("n")).alias("avg_gross_salary"))


def _employees_by_month(added: DataFrame) -> DataFrame:
    """department, date, employees: the distinct employees paid in each month; rows without an id count for none.

    Each employee year is one row that marks the months paid, so that no
    task has to hold a row for every employee month.
    """
    months = [str(m) for m in range(1, 13)]
    years = added.groupBy("department", "employee_id", F.year("date").alias("year")).agg(
        *[F.bool_or(F.month("date") == int(m)).alias(m) for m in months])
    counts = years.groupBy("department", "year").agg(
        *[F.count_if(F.col(m) & F.col("employee_id").isNotNull()).alias(m) for m in months])
    return counts.unpivot(["department", "year"], months, "month", "employees").select(
        "department", F.make_date("year", F.col("month").cast("int"), F.lit(1)).alias("date"), "employees")


def watch_orphans(spark: SparkSession, landing_folder: str, employees: DataFrame, ingest_files: DataFrame,
                  out_root: str, files_per_batch: int | None = None) -> None:
    """Orphan lines that each batch adds per (unknown employee id, file), with the file's arrival.

    Lines are counted before the ids are looked up, so an id with many lines
    brings one row a file.
    """
    lines = typed.typed_salaries(read_salary_stream(spark, landing_folder, files_per_batch))
    known = _static(employees.select(F.col("employee_id").alias("_eid")).distinct())
    arrivals = _static(ingest_files.select("file_id", "received_at"))

    def additions(batch: DataFrame) -> DataFrame:
        counted = batch.groupBy("employee_id", "file_id").agg(F.count(F.lit(1)).alias("lines"))
        orphans = counted.join(known, F.col("employee_id").eqNullSafe(F.col("_eid")), "left_anti")
        return orphans.join(arrivals, "file_id", "left").select("employee_id", "file_id", "lines", "received_at")

    _add_up(lines, additions, os.path.join(out_root, "orphan_additions"), os.path.join(out_root, "_checkpoint_orphan_additions"))


def orphan_monitor_table(spark: SparkSession, out_root: str) -> DataFrame:
    """employee_id, lines, files, first_received_at from what the batches added."""
    added = read_batches(spark, os.path.join(out_root, "orphan_additions"),
                         "employee_id bigint, file_id bigint, lines bigint, received_at timestamp")
    per_file = added.groupBy("employee_id", "file_id").agg(  # a file's lines can come in several batches
        F.sum("lines").alias("lines"), F.min("received_at").alias("received_at"))
    return per_file.groupBy("employee_id").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"),
        F.min("received_at").alias("first_received_at"))
