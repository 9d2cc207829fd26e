"""Approximate aggregates for very large volumes.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles keep a small,
fixed-size state per group, merged across partitions, so no group's values
are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.calendar import period_date

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_headcount_by_location(silver: DataFrame) -> DataFrame:
    return (silver.filter(F.col("location").isNotNull()).groupBy("location")
            .agg(F.approx_count_distinct("employee_id", DISTINCT_RSD).alias("num_employees")))


def approx_distinct_employees_by_month(salaries: DataFrame) -> DataFrame:
    rows = salaries.withColumn("date", period_date("year", "month")).filter(F.col("date").isNotNull())
    return rows.groupBy("date").agg(F.approx_count_distinct("employee_id", DISTINCT_RSD).alias("employees"),
                                    F.count(F.lit(1)).alias("lines"))


def approx_salary_quantiles(silver: DataFrame) -> DataFrame:
    rows = silver.filter(F.col("department").isNotNull() & F.col("gross_salary").isNotNull())
    q = F.percentile_approx("gross_salary", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("department").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "department", "lines", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
