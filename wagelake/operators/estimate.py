"""Expected monthly pay: a regression learned with Spark ML.

Log gross pay is modelled from position, department, pay month (December
pays a bonus) and tenure with gradient-boosted trees, because the effect of
tenure and department differs by position (an additive model of the same
features does no better than a position's mean).  Working in logs makes
the fit target relative errors.  Training and scoring are distributed:
each tree is grown from histograms aggregated across the cluster.

Rows with the same features are fitted as one, with their mean label and
their number as weight.  That changes squared errors only by a constant; split
points, which Spark picks from a sample, can differ a little from those of
the single rows.  The fit takes time by how many different situations there
are, not by the number of pay lines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.calendar import period_date
from wagelake.session import checkpoint_dir

# The pooled agency-staff id pays many small amounts and is not one person.
POOLED_ID = 999999
HOLDOUT_FROM = "2025-01-01"
FEATURES = ["position", "department", "is_december", "tenure", "month"]


def model_rows(silver: DataFrame) -> DataFrame:
    """Silver rows usable for learning: complete features, a valid period, positive pay."""
    rows = silver.withColumn("period", period_date("year", "month"))
    keep = (F.col("employee_id").isNotNull() & (F.col("employee_id") != POOLED_ID)
            & F.col("position").isNotNull() & F.col("department").isNotNull()
            & F.col("tenure_in_months").isNotNull() & F.col("period").isNotNull()
            & (F.col("gross_salary") > 0))
    return (rows.filter(keep)
            .withColumn("label", F.log("gross_salary"))
            .withColumn("is_december", (F.col("month") == 12).cast("double"))
            .withColumn("tenure", F.col("tenure_in_months").cast("double")))


def salary_pipeline(categories: int) -> Pipeline:
    """The model for columns of up to `categories` different values; trees need a bin for each."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in ("position", "department")]
    assembler = VectorAssembler(inputCols=["position_ix", "department_ix", "is_december", "tenure", "month"],
                                outputCol="features")
    trees = GBTRegressor(featuresCol="features", labelCol="label", weightCol="weight", maxDepth=6, maxIter=40, maxBins=max(128, categories + 1), seed=7)
    return Pipeline(stages=indexers + [assembler, trees])


def grouped_rows(train: DataFrame) -> DataFrame:
    """One row for each combination of features, with the mean label and the number of rows as weight."""
    return train.groupBy(*FEATURES).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))


def fit_salary_model(silver: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The fitted pipeline, training rows (before 2025) and held-out rows (periods in 2025)."""
    checkpoint_dir(silver.sparkSession)
    rows = model_rows(silver).select("employee_id", "year", "gross_salary", "period", "label", *FEATURES).checkpoint()
    train = rows.filter(F.col("period") < F.lit(HOLDOUT_FROM).cast("date"))
    held = rows.filter(F.year("period") == F.year(F.lit(HOLDOUT_FROM).cast("date")))
    groups = grouped_rows(train).checkpoint()
    most = groups.agg(F.greatest(F.count_distinct("position"), F.count_distinct("department"))).first()[0]
    return salary_pipeline(most).fit(groups), train, held


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """employee_id, year, month, gross_salary, prediction (in pay units)."""
    scored = model.transform(rows)
    return scored.select("employee_id", "year", "month", "gross_salary",
                         F.exp("prediction").alias("prediction"))


def relative_error_median(scored: DataFrame) -> DataFrame:
    """Median of |prediction - gross_salary| / gross_salary, from a quantile sketch."""
    err = F.abs(F.col("prediction") - F.col("gross_salary")) / F.col("gross_salary")
    return scored.agg(F.percentile_approx(err, 0.5, 10_000).alias("median_relative_error"))


def error_report(model: PipelineModel, train: DataFrame, held: DataFrame) -> DataFrame:
    """split, rows, median_relative_error for the training and held-out rows."""
    parts = []
    for split, rows in (("training", train), ("held_out", held)):
        scored = predictions(model, rows)
        err = F.abs(F.col("prediction") - F.col("gross_salary")) / F.col("gross_salary")
        parts.append(scored.agg(F.count(F.lit(1)).alias("rows"),
                                F.percentile_approx(err, 0.5, 10_000).alias("median_relative_error"))
                     .select(F.lit(split).alias("split"), "rows", "median_relative_error"))
    return parts[0].unionByName(parts[1])


def position_mean_baseline(train: DataFrame, held: DataFrame) -> DataFrame:
    """Held-out rows predicted by the training mean pay of their position (a yardstick)."""
    means = train.groupBy("position").agg(F.avg("gross_salary").alias("prediction"))
    return held.join(means, "position").select("employee_id", "year", "month", "gross_salary", "prediction")
