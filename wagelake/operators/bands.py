"""Pay bands: one-dimensional k-means over position mean salaries.

The points are aggregates (one per position), so each refinement round is
a small Spark job over them; only the k centres travel to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.numbers import exact_mean


def _assign(points: DataFrame, centres: list[float]) -> DataFrame:
    """Nearest centre per point; a tie goes to the lower centre."""
    x = F.col("avg_gross_salary")
    options = F.array(*[F.struct(F.abs(x - F.lit(c)).alias("d"), F.lit(c).alias("c")) for c in centres])
    return points.withColumn("centre", F.array_min(options)["c"])


def pay_band_clusters(position_means: DataFrame, k: int = 4) -> DataFrame:
    """position, avg_gross_salary, band (1.. by centre), centre.

    Start centres are the sorted points at positions floor((i + 0.5) * n / k);
    rounds repeat until the centres, and so the assignments, stop changing.
    """
    points = position_means.filter(F.col("avg_gross_salary").isNotNull()).select("position", "avg_gross_salary").cache()
    ranked = points.withColumn("_i", F.row_number().over(Window.orderBy("avg_gross_salary", "position")) - 1)
    n = points.count()
    if n == 0:
        return points.withColumn("band", F.lit(None).cast("int")).withColumn("centre", F.lit(None).cast("double"))
    seeds = sorted({math.floor((i + 0.5) * n / k) for i in range(k)})
    centres = sorted({r[0] for r in ranked.filter(F.col("_i").isin(seeds)).select("avg_gross_salary").collect()})
    while True:
        means = _assign(points, centres).groupBy("centre").agg(F.avg("avg_gross_salary").alias("m")).collect()
        updated = sorted(r["m"] for r in means)
        if updated == centres:
            break
        centres = updated
    bands = F.array(*[F.lit(c) for c in centres])
    out = _assign(points, centres).withColumn("band", F.array_position(bands, F.col("centre")).cast("int"))
    return out.select("position", "avg_gross_salary", "band", "centre")


def pay_band_drift(pay: DataFrame, current: DataFrame, bands: DataFrame) -> DataFrame:
    """Employees whose mean pay of a year left their position's band, having been in it the calendar year before.

    pay is the monthly pay table, current the current employees, bands the
    result of pay_band_clusters.  Pay lies in the band of the nearest centre.
    """
    centres = sorted(r[0] for r in bands.select("centre").distinct().collect())
    positions = bands.select(F.col("position").alias("_position"), F.col("band").alias("position_band"))
    people = current.select(F.col("employee_id").alias("_id"), "position").join(positions, F.col("position") == F.col("_position"))
    yearly = pay.where("amount IS NOT NULL").groupBy("employee_id", "year").agg(exact_mean("amount").alias("avg_gross_salary"))
    number = F.array_position(F.array(*[F.lit(c) for c in centres]).cast("array<double>"), F.col("centre")).cast("int")
    placed = _assign(yearly, centres).withColumn("pay_band", number) if centres else yearly.withColumn("pay_band", F.lit(None).cast("int"))
    before = F.lag(F.struct("year", F.col("avg_gross_salary").alias("pay"), "pay_band")).over(Window.partitionBy("employee_id").orderBy("year"))
    return (placed.withColumn("_before", before).where(F.col("_before.year") == F.col("year") - 1)
            .join(people, F.col("employee_id") == F.col("_id"))
            .where((F.col("_before.pay_band") == F.col("position_band")) & (F.col("pay_band") != F.col("position_band")))
            .select("employee_id", "year", "position", "position_band", F.col("_before.pay").alias("previous_pay"),
                    F.col("avg_gross_salary").alias("pay"), "pay_band"))
