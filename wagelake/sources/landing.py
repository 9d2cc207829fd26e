"""The landing zone: delivered lines of each table, kept as text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text columns of each delivered table, in delivery order.  Every table also
# carries file_id, the delivered file a line came from.
TEXT_COLUMNS = {
    "departments": ["department", "location", "manager"],
    "employees": ["employee_id", "first_name", "last_name", "position", "start_date", "department"],
    "salaries": ["employee_id", "year", "month", "gross_salary"],
}

TABLES = ["departments", "employees", "salaries"]

INGEST_FILE_COLUMNS = ["file_id", "target", "file_name", "period", "received_at"]


def landing_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def absent_columns(raw: DataFrame, table: str) -> list[str]:
    """Declared text columns that a delivered table lacks; names match exactly, case included."""
    return [c for c in TEXT_COLUMNS[table] if c not in raw.columns]


def quoted(name: str) -> Column:
    """A column by its exact name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def extra_columns(raw: DataFrame) -> list[str]:
    """Columns of a delivered salary table beyond the declared ones."""
    return [c for c in raw.columns if c not in TEXT_COLUMNS["salaries"] and c != "file_id"]


def read_lines(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All delivered lines of one table: its text columns, as far as delivered, and file_id."""
    df = spark.read.parquet(landing_path(root, table))
    return df.select(*[df[c] for c in TEXT_COLUMNS[table] if c in df.columns], "file_id")


def read_ingest_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered file: id, target table, name, pay period, arrival time."""
    return spark.read.parquet(landing_path(root, "ingest_files")).select(*INGEST_FILE_COLUMNS)


def read_all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three delivered tables by name; salaries keep any further column that one of their files has."""
    salaries = spark.read.option("mergeSchema", True).parquet(landing_path(root, "salaries"))
    return {t: salaries if t == "salaries" else read_lines(spark, root, t) for t in TABLES}
