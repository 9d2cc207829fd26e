"""Equi-joins that stay balanced when one key holds a large share of the rows.

Payroll data has hot keys: a pooled agency id can carry a tenth of all
salary lines and one department a third of all people.  A plain shuffle
join sends every row of such a key to one task.  `keyed_join` therefore

1. broadcasts the right side only on request and only when a measured row
   count and text size show it is small (the bound is checked, never
   assumed); otherwise the planner's own size checks decide;
2. otherwise finds the keys that exceed a per-task row budget on either
   side, or whose matches exceed a hundred budgets.  Such a key's left rows
   are split into a pieces and its right rows into b; each left piece is
   copied b times and each right piece a times, so every pair of pieces
   meets once, in a task of its own;
3. leaves all other keys to an ordinary shuffle join, with adaptive
   execution still free to re-plan it.

Any split gives the same result, because each pair of rows is in exactly one
pair of pieces.  The list of hot keys needs no cap: there are at most
rows/budget keys over budget, and matches/(100 budgets) of the other kind.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.wagelake.join.hotKeyRows"
BROADCAST_ROWS_CONF = "spark.wagelake.join.broadcastMaxRows"
BROADCAST_BYTES_CONF = "spark.wagelake.join.broadcastMaxBytes"
DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
MATCHES_PER_ROW = 100  # a task may write this many times its budget of rows


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def broadcast_fits(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """Measure a join side: True when its rows and text bytes are under the limits."""
    max_rows = max_rows if max_rows is not None else _conf_int(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)
    max_bytes = max_bytes if max_bytes is not None else _conf_int(df, BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES)
    # 16 bytes per value for fixed-width columns, the UTF-8 length for text.
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if f.dataType.simpleString() == "string" else F.lit(16)
        for f in df.schema.fields
    ]
    row_bytes = reduce(lambda a, b: a + b, sizes, F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes")).first()
    rows, size = stats["rows"], stats["bytes"] or 0
    return rows <= max_rows and size <= max_bytes


def _pieces(left: float, right: float, budget: int) -> tuple[int, int]:
    """Pieces of a key's left and right rows, so that rows and matches of each pair stay within the budget."""
    tasks = math.ceil(left * right / (budget * MATCHES_PER_ROW))
    a = max(1, math.ceil(left / budget))
    if right:  # fewest copies when pieces of both sides have the same size
        a = max(a, min(tasks, math.ceil(math.sqrt(tasks * left / right))))
    return a, max(1, math.ceil(right / budget), math.ceil(tasks / a))


def hot_keys(left: DataFrame, right: DataFrame | None, keys: list[str], budget: int) -> list[tuple]:
    """Hot keys (null included), each with the pieces of its left and of its right rows.

    Counted on a Bernoulli sample of about 400 rows per budget, scaled back
    up: a key that holds `budget` rows shows about 400 times in the sample,
    so hot keys are found without a second full pass over the join sides.
    Without `right`, only left rows are counted and split.
    """
    fraction = min(1.0, 400.0 / budget)
    sides = [side.select(*keys, F.lit(i == 0).alias("_left")).sample(fraction=fraction, seed=17)
             for i, side in enumerate((left, right)) if side is not None]
    counts = reduce(DataFrame.unionAll, sides).groupBy(*keys).agg(
        (F.count_if("_left") / F.lit(fraction)).alias("_l"), (F.count_if(~F.col("_left")) / F.lit(fraction)).alias("_r"))
    rows = counts.where((F.greatest("_l", "_r") > budget) | (F.col("_l") * F.col("_r") > budget * MATCHES_PER_ROW)).collect()
    return [tuple(r[k] for k in keys) + _pieces(r["_l"], r["_r"], budget) for r in rows]


def _match(left: DataFrame, right: DataFrame, keys: list[str], rkeys: list[str], null_safe: bool) -> Column:
    parts = [left[k].eqNullSafe(right[r]) if null_safe else left[k] == right[r] for k, r in zip(keys, rkeys)]
    return reduce(lambda a, b: a & b, parts)


def keyed_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left",
               null_safe: bool = True, broadcast_right: bool | None = None, unique_right: bool = False) -> DataFrame:
    """Join on same-named key columns, keeping the left key columns only.

    how is 'inner', 'left', 'left_semi' or 'left_anti'.  With null_safe a
    null key matches a null key, as in a pandas merge.  unique_right says that
    no key repeats on the right side, which spares counting it.
    """
    rkeys = [f"_rk{i}" for i in range(len(keys))]
    payload = [c for c in right.columns if c not in keys]
    r = right.select(*[F.col(k).alias(rk) for k, rk in zip(keys, rkeys)], *payload)

    # With broadcast_right=None the planner decides: Spark broadcasts a side
    # whose estimated or measured size is under its thresholds.  With True,
    # the side is measured here and broadcast only if it fits.
    if broadcast_right and broadcast_fits(r):
        return left.join(F.broadcast(r), _match(left, r, keys, rkeys, null_safe), how).drop(*rkeys)

    budget = _conf_int(left, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)
    counted = None
    if how in ("inner", "left") and not unique_right:
        counted = right if null_safe else right.dropna(subset=keys)
    hot = hot_keys(left, counted, keys, budget)
    if not hot:
        return left.join(r, _match(left, r, keys, rkeys, null_safe), how).drop(*rkeys)

    key_types = {f.name: f.dataType.simpleString() for f in left.schema.fields}
    hks = [f"_hk{i}" for i in range(len(keys))]
    schema = ", ".join(f"{h} {key_types[k]}" for h, k in zip(hks, keys)) + ", _a int, _b int"
    hot_df = F.broadcast(left.sparkSession.createDataFrame(hot, schema))

    def own(df: DataFrame, pieces: str) -> Column:
        """A row's piece; equal rows of different partitions are spread as well."""
        row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.spark_partition_id())
        return F.coalesce(F.pmod(row, F.col(pieces)), F.lit(0)).cast("int")

    def every(pieces: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.coalesce(F.col(pieces), F.lit(1)) - 1))

    split_left = (left.join(hot_df, _match(left, hot_df, keys, hks, True), "left")
                  .withColumn("_i", own(left, "_a")).withColumn("_j", every("_b")).drop(*hks, "_a"))
    split_right = (r.join(hot_df, _match(r, hot_df, rkeys, hks, True), "left")
                   .withColumn("_rj", own(r, "_b")).withColumn("_ri", every("_a")).drop(*hks, "_a", "_b"))
    cond = (_match(split_left, split_right, keys, rkeys, null_safe)
            & (split_left["_i"] == split_right["_ri"]) & (split_left["_j"] == split_right["_rj"]))
    joined = split_left.join(split_right, cond, how)
    if how == "left":
        # Right rows are split only for keys that have some: a copy that met an empty piece has its matches elsewhere.
        joined = joined.where(F.col("_b").isNull() | (F.col("_b") == 1) | F.col("_ri").isNotNull())
    return joined.drop(*rkeys, "_i", "_j", "_b", "_ri", "_rj")
