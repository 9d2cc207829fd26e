"""How often pay lines are dealt out anew, or worked out again, before a result is there."""

from datetime import datetime

from pyspark.sql import functions as F

from wagelake.operators import anomalies, bands, deliveries
from wagelake.plans import upserts

LINES = "employee_id bigint, year int, month int, gross_salary double, file_id bigint"


def _dealt_by(df, column):
    return df._jdf.queryExecution().executedPlan().toString().count(f"hashpartitioning({column}#")


def test_pay_state_deals_lines_out_once(spark):
    lines = spark.createDataFrame([(1, 2024, 1, 10.0, 1), (1, 2024, 1, 5.0, 1), (1, 2024, 1, 20.0, 2), (2, 2024, 13, 1.0, 1)], LINES)
    files = spark.createDataFrame([(1, datetime(2024, 2, 1)), (2, datetime(2024, 3, 1))], "file_id bigint, received_at timestamp")
    state = deliveries.pay_state(deliveries.monthly_amounts_by_file(lines, F.broadcast(files)))
    assert _dealt_by(state, "employee_id") == 1
    assert [tuple(r) for r in deliveries.effective_monthly_pay(state).collect()] == [(1, 2024, 1, 20.0, 2, 2)]


def test_anomaly_scores_deal_months_out_once(spark):
    lines = spark.createDataFrame([(e, 2024, m, 100.0 * e + m, 1) for e in (1, 2) for m in range(1, 6)] + [(1, 2024, 6, None, 1)], LINES)
    people = spark.createDataFrame([(1, "Clerk"), (2, None)], "employee_id bigint, position string")
    scores = anomalies.pay_anomaly_scores(lines, people)
    assert _dealt_by(scores, "employee_id") == 1
    rows = scores.collect()
    assert len(rows) == 10 and {(r["employee_id"], r["own_median"], r["peer_median"] is None) for r in rows} == {
        (1, 103.0, False), (2, 203.0, True)}


def test_pay_bands_work_out_the_means_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        seen.add(1)
        return x

    means = spark.createDataFrame([(f"p{i}", float(i)) for i in range(8)], "position string, m double")
    found = bands.pay_band_clusters(means.select("position", counted.asNondeterministic()("m").alias("avg_gross_salary")), k=2)
    assert found.count() == 8 and seen.value == 8


def test_merging_files_looks_for_landed_ones_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(x):
        seen.add(1)
        return x

    lines = spark.createDataFrame([(1, 2024, m, 10.0, 1) for m in range(1, 6)], LINES)
    files = spark.createDataFrame([(1, "salaries", datetime(2024, 2, 1))], "file_id bigint, target string, received_at timestamp")
    pay = upserts.update_monthly_pay(spark, lines.withColumn("file_id", counted.asNondeterministic()("file_id")), files, str(tmp_path / "pay"))
    assert pay.count() == 5 and seen.value == 10  # each line once to find the files and once to merge them
