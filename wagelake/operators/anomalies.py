"""Pay anomaly scores for employee months.

A month's total is compared with the employee's own history (median and
median absolute deviation of their monthly totals) and with peers in the
same position that month.  Both are robust z-scores; a month is only
unusual when it is unusual against both, so a December bonus paid to a
whole position is not flagged while a one-off tenfold payment is.
Peer medians come from quantile sketches, so no group of peers is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.numbers import parts_total
from wagelake.operators.joins import keyed_join
from wagelake.operators.people import monthly_totals
from wagelake.session import checkpoint_dir

ACCURACY = 10_000
FLAG_SCORE = 3.5
_SCALE = 1.4826  # MAD to standard deviation for normal data


def _robust_z(x, median, mad):
    spread = F.greatest(F.lit(_SCALE) * mad, F.abs(median) * 0.01, F.lit(1.0))
    return (x - median) / spread


def _with_peers(rows: DataFrame, peers: DataFrame, how: str) -> DataFrame:
    """Join figures of each position and month, which are broadcast if they are as few as usual."""
    return keyed_join(rows, peers, ["position", "period"], how, null_safe=False, broadcast_right=True)


def pay_anomaly_scores(salaries: DataFrame, employees: DataFrame) -> DataFrame:
    monthly = (monthly_totals(salaries, skip_null_amounts=True)
               .select("employee_id", "period", parts_total("total").alias("month_total")))
    position = (employees.filter(F.col("employee_id").isNotNull() & F.col("position").isNotNull())
                .groupBy("employee_id").agg(F.min("position").alias("position")))
    # The employee-month table feeds four statistics; it is checkpointed to
    # the cluster's checkpoint folder so each reads it back instead of
    # recomputing it from the delivered lines.
    checkpoint_dir(salaries.sparkSession)
    months = rows = monthly.join(position, "employee_id", "left").checkpoint()

    # One employee has few months, so a window holds them; peers can be many and are summed up in sketches.
    own = Window.partitionBy("employee_id")
    rows = rows.withColumn("own_median", F.percentile_approx("month_total", 0.5, ACCURACY).over(own))
    rows = rows.withColumn("own_mad", F.percentile_approx(F.abs(F.col("month_total") - F.col("own_median")), 0.5, ACCURACY).over(own))
    peers = (months.filter(F.col("position").isNotNull()).groupBy("position", "period")
             .agg(F.percentile_approx("month_total", 0.5, ACCURACY).alias("peer_median"))).checkpoint()
    peer_mad = (_with_peers(months, peers, "inner").groupBy("position", "period")
                .agg(F.percentile_approx(F.abs(F.col("month_total") - F.col("peer_median")), 0.5, ACCURACY)
                     .alias("peer_mad")))
    rows = _with_peers(rows, peers.join(peer_mad, ["position", "period"]).checkpoint(), "left")
    history_z = _robust_z(F.col("month_total"), F.col("own_median"), F.col("own_mad"))
    peer_z = _robust_z(F.col("month_total"), F.col("peer_median"), F.col("peer_mad"))
    scored = rows.withColumn("history_score", F.abs(history_z)).withColumn("peer_score", F.abs(peer_z))
    score = F.coalesce(F.least("history_score", "peer_score"), F.col("history_score"))
    return scored.select(
        "employee_id", "period", "position", "month_total", "own_median", "peer_median",
        "history_score", "peer_score", score.alias("score"), (score >= FLAG_SCORE).alias("flagged"))
