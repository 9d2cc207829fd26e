"""A failed write leaves the last whole version of a table readable."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wagelake.sources import sinks


def test_failed_write_keeps_the_last_version(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        sinks.read_table(spark, path)
    assert sinks.write_table(spark.range(3), path) == 1
    failing = spark.range(0, 10, 1, 4).select(F.when(F.col("id") == 9, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        sinks.write_table(failing, path)
    assert sinks.read_table(spark, path).count() == 3
    assert sinks.write_table(spark.range(5), path) == 2
    assert sinks.read_table(spark, path).count() == 5
    assert sinks.read_table(spark, path, version=1).count() == 3
