"""Keyed tables kept current by merging delivered files in arrival order.

State lives under a state root as versions `v=<n>/`, each holding `rows/`
(the merged keyed rows) and `files/` (the ids of every file merged so far).
A version counts once Spark has committed both parts (their _SUCCESS
markers).  Each run starts from the latest committed version, merges the
next unprocessed files (oldest first) and commits version n+1.  A run that
stops halfway leaves an uncommitted version, which the next run writes
again, so no file is merged twice or skipped and re-running changes
nothing.  The merge rules are associative, so the result equals a single
pass over all files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.operators import deliveries
from wagelake.session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, state_root: str) -> list[int]:
    """Version numbers under state_root whose rows and files are both committed."""
    fs, root, jvm = _fs(spark, state_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        base = os.path.join(state_root, name)
        if all(fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(base, part, "_SUCCESS")))
               for part in ("rows", "files")):
            found.append(int(name[2:]))
    return sorted(found)


def _landed(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed files that have lines; one whose lines have yet to land is merged once they do."""
    return files.select("file_id", "received_at").join(lines.select("file_id").distinct(), "file_id", "left_semi")


def _of_files(lines: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Lines of the batch's files only, so that a merge does not group the lines merged before."""
    return lines.join(batch_files.select("file_id"), "file_id", "left_semi")


def _advance(spark: SparkSession, state_root: str, target_files: DataFrame, files_per_run: int | None,
             fold) -> int | None:
    """Merge the next unprocessed files with `fold(previous_rows, batch_files)`; return the version."""
    versions = committed_versions(spark, state_root)
    current = versions[-1] if versions else None
    done = (spark.read.parquet(os.path.join(state_root, f"v={current}", "files")) if current is not None
            else spark.createDataFrame([], "file_id bigint"))
    todo = target_files.join(done, "file_id", "left_anti").orderBy("received_at", "file_id")
    if files_per_run is not None:
        todo = todo.limit(files_per_run)
    checkpoint_dir(spark)
    todo = todo.checkpoint()  # a short list of files, but finding those that have landed reads every line
    if todo.isEmpty():
        return current
    previous = (spark.read.parquet(os.path.join(state_root, f"v={current}", "rows")) if current is not None
                else None)
    nxt = (current or 0) + 1
    base = os.path.join(state_root, f"v={nxt}")
    fold(previous, todo).write.mode("overwrite").parquet(os.path.join(base, "rows"))
    done.unionByName(todo.select("file_id")).write.mode("overwrite").parquet(os.path.join(base, "files"))
    return nxt


def _run(spark: SparkSession, state_root: str, target_files: DataFrame, files_per_run: int | None, fold) -> str:
    while True:
        before = committed_versions(spark, state_root)
        version = _advance(spark, state_root, target_files, files_per_run, fold)
        if version is None:
            return ""
        if files_per_run is None or (before and version == before[-1]):
            return os.path.join(state_root, f"v={version}", "rows")


def update_monthly_pay(spark: SparkSession, salaries: DataFrame, ingest_files: DataFrame, state_root: str,
                       files_per_run: int | None = None) -> DataFrame:
    """Merge unprocessed salary files into the keyed monthly pay table; return the current table.

    files_per_run merges at most that many files per committed version.
    """
    files = _landed(ingest_files.filter(F.col("target") == "salaries"), salaries)

    def fold(previous, batch_files):
        batch = deliveries.pay_state(deliveries.monthly_amounts_by_file(_of_files(salaries, batch_files), batch_files))
        return batch if previous is None else deliveries.merge_monthly_pay(previous, batch)

    rows = _run(spark, state_root, files, files_per_run, fold)
    if not rows:
        return spark.createDataFrame([], "employee_id bigint, year int, month int, amount double, "
                                         "source_file_id bigint, files bigint")
    return deliveries.effective_monthly_pay(spark.read.parquet(rows))


def update_employee_current(spark: SparkSession, employees: DataFrame, ingest_files: DataFrame, state_root: str,
                            files_per_run: int | None = None) -> DataFrame:
    """Merge unprocessed employee files into the current employee table; return it."""
    files = _landed(ingest_files.filter(F.col("target") == "employees"), employees)

    def fold(previous, batch_files):
        batch = deliveries.employee_current_state(deliveries.employee_file_lines(_of_files(employees, batch_files), batch_files))
        return batch if previous is None else deliveries.merge_employee_current(previous, batch)

    rows = _run(spark, state_root, files, files_per_run, fold)
    if not rows:
        return spark.createDataFrame([], "employee_id bigint, first_name string, last_name string, "
                                         "position string, start_date date, department string, file_id bigint, "
                                         "received_at timestamp")
    return deliveries.employee_current(spark.read.parquet(rows))
