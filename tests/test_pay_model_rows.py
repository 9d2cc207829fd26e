from pyspark.sql import functions as F

from wagelake.operators.estimate import FEATURES, grouped_rows


def test_equal_situations_are_fitted_as_one_row(spark):
    rows = spark.range(6000).select(
        F.lit("Guard").alias("position"), F.lit("Security").alias("department"), F.lit(0.0).alias("is_december"),
        (F.col("id") % 3).cast("double").alias("tenure"), F.lit(5).alias("month"), (F.col("id") % 2 + F.col("id") % 3).cast("double").alias("label"))
    got = {r.tenure: (r.label, r.weight) for r in grouped_rows(rows).select(*FEATURES, "label", "weight").collect()}
    assert got == {t: (t + 0.5, 2000.0) for t in (0.0, 1.0, 2.0)}
