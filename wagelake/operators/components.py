"""Connected components of a graph given as an edge table.

Edges are rewired in alternating rounds until every node points straight at
the smallest node of its component: first each node's larger neighbours are
linked to its smallest neighbour, then its smaller ones.  The longest path
shrinks by a constant factor each round, so a chain of n nodes takes about
log n rounds; there is no limit on rounds.  Each round is aggregated by key
and written to the shared checkpoint folder, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.session import checkpoint_dir


def _relinked(edges: DataFrame, links: DataFrame) -> DataFrame:
    """Link each `a` of links, and its smallest `b`, to the smallest of them all."""
    least = links.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m")).select("k", F.least("k", "m").alias("m"))
    return edges.join(least, F.col("a") == F.col("k")).select("a", "b", "m")


def _summary(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of the first two columns of edges.

    Edges have no direction and may repeat; null ends are ignored.  A node
    linked only to itself is returned as its own component.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns[:2]
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint()
    alone = pairs.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    current = pairs.where("a <> b")
    before = None
    while (now := _summary(current)) != before:
        before = now
        both = current.union(current.select("b", "a"))
        larger = _relinked(both, both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        rows = _relinked(larger, larger)
        current = (rows.select("b", "m").where("b <> m").union(rows.select("a", "m"))
                   .toDF("a", "b").distinct().checkpoint())
    linked = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = linked.select(F.col("component").alias("node"), "component").distinct()
    known = linked.union(roots)
    return known.union(alone.join(known, "node", "left_anti"))
