"""Writers for the lake layers.  Every write replaces its target and raises on failure.

A table is a folder of versions.  Each write fills a folder of its own, which
counts once Spark has marked it complete, so readers never see part of a
write and fall back to the last whole version when one fails.  Versions stay
until the lake's owner removes them; a table has one writer at a time.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def layer_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


def table_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of every complete version of a table by its number, from 1."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(root) if fs.exists(root) else []:
        named = re.fullmatch(r"version-(\d+)-\w+", status.getPath().getName())
        if named and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[int(named[1])] = os.path.join(path, named[0])
    return found


def write_table(df: DataFrame, path: str) -> int:
    """Make df the next version of the Parquet table at path; return its number."""
    number = max(table_versions(df.sparkSession, path), default=0) + 1
    df.write.parquet(os.path.join(path, f"version-{number}-{uuid.uuid4().hex}"))
    return number


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The latest complete version of a table, or the one asked for."""
    versions = table_versions(spark, path)
    if not versions or (version is not None and version not in versions):
        raise FileNotFoundError(f"{path} has no complete version{'' if version is None else f' {version}'}")
    return spark.read.parquet(versions[max(versions) if version is None else version])


def write_text_report(lines: DataFrame, path: str) -> None:
    """Replace a text report with one UTF-8 file of lines in line_no order, LF ends, no BOM.

    The lines (an aggregated report, so one partition holds them easily)
    are written as a single part into a staging folder this call creates
    beside the target; that part is then renamed over the target in one
    step with Hadoop's FileContext, and the staging folder is removed.
    """
    spark = lines.sparkSession
    staging = f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex}"
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.option("lineSep", "\n").text(staging))
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs_api = jvm.org.apache.hadoop.fs
    staging_path = fs_api.Path(staging)
    fs = staging_path.getFileSystem(hadoop_conf)
    parts = [st.getPath() for st in fs.listStatus(staging_path) if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = fs_api.Path(path)
    context = fs_api.FileContext.getFileContext(target.toUri(), hadoop_conf)
    options = spark.sparkContext._gateway.new_array(fs_api.Options.Rename, 1)
    options[0] = fs_api.Options.Rename.OVERWRITE
    context.rename(parts[0], target, options)
    fs.delete(staging_path, True)


def read_text_report(spark, path: str) -> list[str]:
    """The lines of a report written by write_text_report, in order."""
    return [r["value"] for r in spark.read.option("lineSep", "\n").text(path).collect()]


def replace_catalog_table(df: DataFrame, schema: str, name: str, path: str) -> None:
    """Point schema.name to a new complete version of the table at path.

    The rows are written first, so a failed load leaves the table as it was.
    A table whose columns have changed is dropped from the catalog and
    entered anew, which touches no file.
    """
    spark = df.sparkSession
    table = f"{schema}.{name}"
    version = write_table(df, path)
    folder = table_versions(spark, path)[version]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    if spark.catalog.tableExists(table):
        if [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in df.schema]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)
