"""Nearest neighbours by inner product, from a graph built by NN-descent.

Every vector starts with its best neighbours in a few random groups.  Then
rounds of joins follow: all vectors that list a common neighbour meet there
and are compared, so neighbours of neighbours become neighbours, until next
to none change.  A query walks the graph greedily: it looks at the
neighbours of the best vectors found so far until none of those is left to
look at.  Equal vectors are one node of the graph and are listed apart again
in the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.packing import BLOCKS, blocks, by_bucket, unpack
from wagelake.session import checkpoint_dir

NEIGHBORS = 52          # listed for each vector
BUCKET_VECTORS = 4096   # vectors of a bucket, and of a random group at the start
STARTS = 2              # random groups each vector is in at the start
JOINED = 96             # vectors compared at once where they meet; more of them meet in several groups
SETTLED = 0.01          # share of changed neighbours at which building ends

# What a block holds stands in front of its arrays.
VECTORS, CANDIDATES, MET = range(3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bucket(ids: np.ndarray, buckets: int, salt: int = 0) -> np.ndarray:
    mixed = (ids.astype(np.uint64) + np.uint64(salt)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(31))) * _MIX >> np.uint64(33)).astype(np.int64) % buckets


def _dealt(bucket: np.ndarray, make) -> dict[int, list[tuple]]:
    """make(places) for the places of each bucket."""
    order = np.argsort(bucket, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
    return {int(bucket[p[0]]): [make(p)] for p in parts}


def _best(owner: np.ndarray, other: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
    """Places of each owner's `keep` best different others, in order; of equal scores the smaller id first."""
    order = np.lexsort((-score, other, owner))
    first = np.ones(len(order), bool)
    first[1:] = (owner[order[1:]] != owner[order[:-1]]) | (other[order[1:]] != other[order[:-1]])
    order = order[first]
    order = order[np.lexsort((other[order], -score[order], owner[order]))]
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1 if len(order) and owner[order[0]] != -1 else -2))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < keep]


def _candidates(found: list[tuple], buckets: int, keep: int) -> pa.RecordBatch:
    """Candidates (owner, other, score), at most `keep` for an owner, in blocks for the owners' buckets."""
    owner, other, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))
    best = _best(owner, other, score, keep)
    owner, other, score = owner[best], other[best], score[best]
    return blocks(_dealt(_bucket(owner, buckets), lambda p: (np.array([CANDIDATES]), owner[p], other[p], score[p])))


def build_graph(vectors: DataFrame, neighbors: int = NEIGHBORS) -> DataFrame:
    """id, vector and neighbors (ids, best first) for vectors with different ids and one length (columns id, vector)."""
    checkpoint_dir(vectors.sparkSession)
    buckets = max(1, -(-vectors.count() // BUCKET_VECTORS))
    schema = f"{BLOCKS}, changed bigint"

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = np.asarray(batch.column(0))
                data = np.asarray(batch.column(1).flatten(), np.float32).reshape(len(ids), -1)
                for salt in range(STARTS + 1):  # the first set of blocks is for the vectors' own buckets
                    yield blocks(_dealt(_bucket(ids, buckets, salt) + salt * buckets, lambda p: (np.array([VECTORS]), ids[p], data[p])))

    def start(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, data = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
        found = []
        for low in range(0, len(ids), 1024):
            score = data[low: low + 1024] @ data.T
            score[np.arange(len(score)), np.arange(low, low + len(score))] = -np.inf
            keep = min(neighbors, len(ids) - 1)
            best = np.argpartition(-score, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(score), 0), np.int64)
            found.append((np.repeat(ids[low: low + 1024], keep), ids[best.ravel()], np.take_along_axis(score, best, 1).ravel()))
        yield _candidates(found, buckets, neighbors)

    def merge(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        """A bucket's vectors with their best neighbours, out of those listed and the candidates."""
        own = [h for h in held if h[0][0] == VECTORS]
        new = [h for h in held if h[0][0] == CANDIDATES]
        listed = [h for h in own if len(h) > 3]
        ids, data = np.concatenate([h[1] for h in own]), np.concatenate([h[2] for h in own])
        parts = [h[3:6] for h in listed] + [h[1:4] for h in new]
        owner, other, score = map(np.concatenate, zip(*parts)) if parts else (ids[:0], ids[:0], data[:0, 0])
        fresh = np.arange(len(owner)) >= sum(len(h[3]) for h in listed)
        # Of a pair that is listed already, the listed one comes first: _best sorts stably.
        best = _best(owner, other, score, neighbors)
        state = (np.array([VECTORS]), ids, data, owner[best], other[best], score[best], fresh[best])
        bucket = int(_bucket(ids[:1], buckets)[0])
        out = blocks({bucket: [state]})
        yield pa.RecordBatch.from_arrays([*out.columns, pa.array([int(fresh[best].sum())])], ["bucket", "block", "changed"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector goes to all it lists, once for a bucket, with the score a new neighbour must beat."""
        for batch in batches:
            for block in batch.column(1):
                _, ids, data, owner, other, score, fresh = unpack(block.as_py())
                by_id = np.argsort(ids)
                row = by_id[np.searchsorted(ids, owner, sorter=by_id)]
                count = np.bincount(row, minlength=len(ids))
                worst = np.full(len(ids), np.inf, np.float32)
                np.minimum.at(worst, row, score)
                worst[count < neighbors] = -np.inf

                def message(p: np.ndarray) -> tuple:
                    used, at = np.unique(row[p], return_inverse=True)
                    return np.array([MET]), other[p], at, fresh[p], ids[used], data[used], worst[used]

                yield blocks(_dealt(_bucket(other, buckets), message))

    def meet(held: list[tuple], turn: int) -> Iterator[pa.RecordBatch]:
        """Compare all vectors that list the same neighbour, if one of the two does so newly or they are many."""
        shift = np.cumsum([0] + [len(h[4]) for h in held[:-1]])
        at = np.concatenate([h[2] + s for h, s in zip(held, shift)])
        where, fresh = np.concatenate([h[1] for h in held]), np.concatenate([h[3] for h in held])
        ids, data, worst = (np.concatenate([h[i] for h in held]) for i in (4, 5, 6))
        order = np.argsort(where, kind="stable")
        at, fresh = at[order], fresh[order]
        edges = np.append(np.flatnonzero(np.diff(where[order], prepend=where[order[0]] - 1)), len(order))
        found, size = [], 0
        for a, b in zip(edges[:-1], edges[1:]):
            popular = b - a > JOINED
            if popular:  # other groups in each round, so that all who list a popular vector come to meet
                dealt = a + np.argsort(_bucket(ids[at[a:b]], 1 << 30, turn), kind="stable")
                at[a:b], fresh[a:b] = at[dealt], fresh[dealt]
            for low in range(a, b, JOINED):
                m, new = at[low: min(b, low + JOINED)], fresh[low: min(b, low + JOINED)] | popular
                if len(m) > 1 and new.any():
                    score = data[m] @ data[m].T
                    x, y = np.nonzero((score > worst[m][:, None]) & (new[:, None] | new) & ~np.eye(len(m), dtype=bool))
                    found.append((ids[m[x]], ids[m[y]], score[x, y]))
                    size += len(x)
                    if size > 1 << 21:
                        yield _candidates(found, buckets, neighbors)
                        found, size = [], 0
        yield _candidates(found, buckets, neighbors)

    loaded = vectors.select("id", "vector").mapInArrow(load, BLOCKS)
    state = loaded.where(F.col("bucket") < buckets)
    found = by_bucket(loaded.where(F.col("bucket") >= buckets), start, BLOCKS)
    for turn in count():
        state = by_bucket(state.select("bucket", "block").union(found), merge, schema).checkpoint()
        changed, nodes = state.agg(F.sum("changed"), F.count(F.lit(1))).first()
        if not nodes or changed <= SETTLED * nodes * BUCKET_VECTORS * neighbors / 2:
            break
        found = by_bucket(state.select("bucket", "block").mapInArrow(send, BLOCKS), partial(meet, turn=turn), BLOCKS)

    def rows(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        for _, ids, data, owner, other, *_ in held:
            by_id = np.argsort(ids)
            count = np.bincount(np.searchsorted(ids, owner, sorter=by_id), minlength=len(ids))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[by_id]), pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * data.shape[1], data[by_id].ravel()),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(count)).astype(np.int32), other)], ["id", "vector", "neighbors"])

    return by_bucket(state.select("bucket", "block"), rows, "id bigint, vector array<float>, neighbors array<bigint>").checkpoint()


def _dot(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0).cast("double"), lambda x, y: x + y)


def search_graph(graph: DataFrame, queries: DataFrame, width: int) -> DataFrame:
    """query, node and score: the `width` best nodes that a greedy walk from each query's own node finds.

    `queries` has the ids of nodes (query).  The walk ends when the neighbours
    of all those nodes have been looked at.
    """
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    own = graph.join(queries, F.col("id") == F.col("query"), "left_semi").select(F.col("id").alias("query"), F.col("vector").alias("wanted"))
    pool = own.select("query", F.col("query").alias("node"), _dot("wanted", "wanted").alias("score"), F.lit(False).alias("seen")).checkpoint()
    while pool.where("not seen").limit(1).count():
        near = (pool.where("not seen").join(graph, F.col("node") == F.col("id")).select("query", F.explode("neighbors").alias("node")).distinct()
                .join(pool.select("query", "node"), ["query", "node"], "left_anti"))
        scored = (near.join(graph.select("id", "vector"), F.col("node") == F.col("id")).join(own, "query")
                  .select("query", "node", _dot("wanted", "vector").alias("score"), F.lit(False).alias("seen")))
        pool = (pool.withColumn("seen", F.lit(True)).union(scored)
                .withColumn("place", F.row_number().over(best)).where(F.col("place") <= width).drop("place").checkpoint())
    return pool.select("query", "node", "score")


def nearest(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's nearest others by inner product, as found in the graph.

    `queries` chooses rows by their id.  Scores are exact on the original
    vectors; ties go to the smaller id.  Vectors that are null, empty or zero,
    hold a null or an infinite or undefined number, have another length than
    most, or have no id take no part.  Rows that repeat an id count once.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = (F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(F.col("vector"), lambda x: x != 0))
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & usable).groupBy("id").agg(F.min("vector").alias("vector"))
    length = given.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").select("n").first()
    given = given.where(F.size("vector") == (length.n if length else 0))
    # Of equal vectors, a result can hold the `count` with the smallest ids, besides the query itself.
    same = Window.partitionBy("vector").orderBy("id")
    members = (given.withColumn("number", F.row_number().over(same)).where(F.col("number") <= count + 1)
               .withColumn("node", F.first("id").over(same)).checkpoint())
    graph = build_graph(members.where("number = 1").select("id", F.col("vector").cast("array<float>").alias("vector")), max(NEIGHBORS, 2 * count))
    nodes = members.where("number = 1").select(F.col("node").alias("query"), F.col("vector").alias("v"))
    asked = given.where(queries).select(F.col("id").alias("query_id"), F.col("vector").alias("wanted"))
    asked = asked.join(nodes, F.col("wanted") == F.col("v")).select("query_id", "query", "wanted").checkpoint()
    found = search_graph(graph, asked.select("query").distinct(), 3 * count)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(found.select("query", "node"), "query").join(members.select("node", F.col("id").alias("vec_id"), "vector"), "node")
            .where("vec_id <> query_id").select("query_id", "vec_id", _dot("wanted", "vector").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
