"""A manifest of hash trees: proves that a row belongs to a dataset, unchanged.

Rows of one key (such as a source) are the leaves of a tree, in order; every
three neighbours are hashed into the node above them.  The roots of all keys
are the leaves of one last tree, whose root stands for the whole dataset.

A tree is stored in aligned blocks, subtrees of HEIGHT levels of branches.
Each block is a row of a table, made by one task, and the roots of blocks are
the leaves of the next tier of blocks.  Within a block, nodes lie in van Emde
Boas order: a subtree is split at half its height, the upper half comes first
and each lower subtree follows as a whole, split in the same way.  A path from
leaf to root thus crosses few stretches of memory whatever their size.
`address` finds any node by arithmetic, for building and for reading siblings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wagelake.llm.packing import sized
from wagelake.operators.joins import broadcast_fits
from wagelake.session import checkpoint_dir

FAN = 3
HEIGHT = 7
LEAVES = FAN ** HEIGHT  # of a full block
DIGEST = 64  # hex digits
PROOF = ArrayType(StructType().add("left", "string").add("right", "string"))


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places, in van Emde Boas order, of nodes number `index` at `depth` of a tree with this many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    width = FAN ** (depth - upper)  # nodes at this depth in each lower subtree
    return _nodes(upper) + index // width * _nodes(levels - upper) + address(depth - upper, index % width, levels - upper)


def _nodes(levels: int) -> int:
    return (FAN ** levels - 1) // (FAN - 1)


def block_nodes(leaves: list[bytes], height: int) -> np.ndarray:
    """All nodes of a block by address; places without a node are empty."""
    nodes = np.zeros(_nodes(height + 1), f"S{DIGEST}")
    level = leaves
    for depth in range(height, -1, -1):
        nodes[address(depth, np.arange(len(level)), height + 1)] = level
        level = [hashlib.sha256(b"".join(level[i: i + FAN])).hexdigest().encode() for i in range(0, len(level), FAN)]
    return nodes


def block_proofs(nodes: np.ndarray, count: int, height: int) -> pa.Array:
    """For each of `count` leaves, the siblings to its left and right on every level from the bottom."""
    left, right, picks = [], [], []
    for depth in range(height, 0, -1):
        width = FAN ** (height - depth)
        picks.append(len(left) + np.arange(count) // width)
        level = nodes[address(depth, np.arange(-(-count // width)), height + 1)].tolist()
        for i in range(len(level)):
            run = i - i % FAN
            left.append(b"".join(level[run: i]))
            right.append(b"".join(level[i + 1: run + FAN]))
    sides = pa.StructArray.from_arrays([pa.array(x, pa.binary()).cast(pa.string()) for x in (left, right)], ["left", "right"])
    order = np.stack(picks, axis=1).ravel() if picks else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * height), sides.take(pa.array(order)))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """rows with place, from 0 within their key, and length, the rows of the key.

    Rows are sorted in ranges over all keys, so those of one key are spread
    over many tasks; a place is the row's own in its range, after the rows
    that earlier ranges hold of the key.
    """
    dealt = rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    span = Window.partitionBy("key")
    runs = (dealt.groupBy("key", F.shiftright("at", 33).alias("range")).agg(F.min("at").alias("first"), F.count("key").alias("n"))
            .select(F.col("key").alias("_key"), "range", F.sum("n").over(span).alias("length"),
                    (F.sum("n").over(span.orderBy("range")) - F.col("n") - F.col("first")).alias("shift")))
    joined = dealt.join(sized(runs), (F.col("key") == F.col("_key")) & (F.shiftright("at", 33) == F.col("range")))
    return joined.select(*rows.columns, "length", (F.col("at") + F.col("shift")).alias("place"))


def _height(length: int, leaves: int) -> int:
    """Levels of branches: all of them in trees that go on above the block, else no more than are needed."""
    return HEIGHT if length > LEAVES else next(h for h in range(HEIGHT + 1) if FAN ** h >= leaves)


def _blocks(leaves: DataFrame) -> DataFrame:
    """A row for each block: key, length, block, rows (by place), nodes and root.  Leaves have key, length, place, leaf, row."""
    slot = F.struct((F.col("place") % LEAVES).alias("slot"), "leaf", "row")
    grouped = (leaves.withColumn("block", F.floor(F.col("place") / LEAVES)).groupBy("key", "length", "block")
               .agg(F.sort_array(F.collect_list(slot)).alias("rows")))
    grouped = grouped.withColumn("leaves", F.col("rows.leaf"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            built = [block_nodes([x.encode() for x in leaves], _height(length, len(leaves)))
                     for length, leaves in zip(batch["length"].to_pylist(), batch["leaves"].to_pylist())]
            roots = [nodes[0].decode() for nodes in built]  # the root has the first address
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([x.tobytes() for x in built], pa.binary()), pa.array(roots, pa.string())],
                                             names=[*batch.schema.names[:-1], "nodes", "root"])

    schema = StructType(grouped.schema.fields[:-1]).add("nodes", "binary").add("root", "string")
    return grouped.mapInArrow(run, schema).checkpoint()


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all keys, then those over their roots, and so on until each key has one root."""
    tiers = [_blocks(leaves)]
    while tiers[-1].where(F.col("length") > LEAVES).head(1):
        tiers.append(_blocks(tiers[-1].where(F.col("length") > LEAVES).select(
            "key", F.ceil(F.col("length") / LEAVES).alias("length"), F.col("block").alias("place"), F.col("root").alias("leaf"),
            F.struct("block").alias("row"))))
    return tiers


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """key and root of each whole tree."""
    return reduce(DataFrame.unionAll, [t.where(F.col("length") <= LEAVES).select("key", "root") for t in tiers])


def _proofs(blocks: DataFrame) -> DataFrame:
    """The rows of blocks one by one, with their proof within the block; other columns are repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                count = len(one["rows"][0])
                nodes = np.frombuffer(one["nodes"][0].as_py(), f"S{DIGEST}")
                inner = block_proofs(nodes, count, _height(one["length"][0].as_py(), count))
                yield pa.RecordBatch.from_arrays([*one.columns, pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), inner)],
                                                 names=[*one.schema.names, "inner"])

    schema = StructType(blocks.schema.fields[:]).add("inner", ArrayType(PROOF))
    others = [c for c in blocks.columns if c not in ("rows", "nodes")]
    return (blocks.mapInArrow(run, schema).select(*others, F.explode(F.arrays_zip("rows", "inner")).alias("one"))
            .select(*others, "one.rows.row", "one.rows.leaf", "one.inner"))


def _small(side: DataFrame) -> DataFrame:
    """Marked for broadcast only if few enough: rows with a proof take about a kilobyte."""
    return F.broadcast(side) if broadcast_fits(side, max_rows=10_000) else side


def _opened(tiers: list[DataFrame], ends: DataFrame | None = None) -> DataFrame:
    """row, leaf and proof of every leaf of the lowest tier.  ends (key, end and more columns) prolongs the proofs of a key."""
    found = None
    for tier, blocks in reversed(list(enumerate(tiers))):
        blocks = blocks.drop("root").withColumn("upper", F.array().cast(PROOF))
        if found is not None:
            above = found.select("key", F.col("row.block").alias("block"), F.col("proof").alias("above"))
            blocks = blocks.join(_small(above), ["key", "block"], "left").withColumn("upper", F.coalesce("above", "upper")).drop("above")
        if tier == 0 and ends is not None:
            blocks = blocks.join(_small(ends), "key").withColumn("upper", F.concat("upper", "end")).drop("end")
        found = _proofs(blocks).withColumn("proof", F.concat("inner", "upper")).drop("inner", "upper")
    return found.drop("length", "block")


@dataclass(frozen=True)
class Manifest:
    """The stored trees, in tiers of blocks from the bottom."""

    trees: list[DataFrame]  # over the rows of each key
    crown: list[DataFrame]  # over the roots of all keys
    root: str | None  # None without rows


def build_manifest(rows: DataFrame, key: str, order: str, leaf: str = "leaf") -> Manifest:
    """Trees over the digests in column `leaf`, one for each value of `key`, with leaves by `order`, then digest.

    Keys are ordered by their UTF-8 bytes, null first; null is a key of its
    own.  A repeated row is one more leaf.  All columns of rows are kept with
    their leaf, so pass few: ids, digests, and what proofs will be needed for.
    """
    checkpoint_dir(rows.sparkSession)
    named = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("-"))  # never null, in the same order
    leaves = rows.select(named.alias("key"), F.col(order).alias("order"), F.col(leaf).alias("leaf"), F.struct(*rows.columns).alias("row"))
    trees = _tiers(_numbered(leaves, ["order", "leaf"]).drop("order"))
    roots = _roots(trees).select(F.lit("").alias("key"), F.col("root").alias("leaf"), F.struct("key").alias("row"))
    crown = _tiers(_numbered(roots, ["row"]))
    top = _roots(crown).first()
    return Manifest(trees, crown, top and top["root"])


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """The columns of every row in the manifest, then subroot (of its key), root and proof.

    proof has the siblings to the left and right of the path from the row's
    leaf to the root, joined to one text each, level by level.
    """
    ends = _opened(manifest.crown).select("row.key", F.col("leaf").alias("subroot"), F.col("proof").alias("end"))
    return _opened(manifest.trees, ends).select("row.*", "subroot", F.lit(manifest.root).alias("root"), "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a digest and a proof; it equals the manifest's root if the row is the one that was entered."""
    return F.aggregate(proof, leaf, lambda below, side: F.sha2(F.concat(side["left"], below, side["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the bottom, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["left"], side["right"])), ""), 256)
