"""Groups near-duplicate texts by SimHash fingerprints a few bits apart.

Fingerprints are compared once each, however many texts share them.  Two of
them that differ in at most `max_bits` bits agree in all but `max_bits` of
max_bits + 2 blocks, so each is dealt out once for every such choice of
blocks, and partners meet in a task.  There a Gray-order index finds them:
fingerprints sorted by Gray rank are packed into a tree whose upper nodes
hold the bits that all below them share; a search adds up differences on
the way down and drops a whole node when they exceed the limit.

A group of close fingerprints would have a quadratic number of pairs.  The
search merges what it finds as it goes and skips nodes whose members are all
linked to the query already; a task returns at most one link for each
fingerprint, which keeps every group connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.packing import batch_bytes
from wagelake.operators.components import connected_components
from wagelake.session import checkpoint_dir

SEED = 42
FAN = 8              # children of an index node
QUERIES = 1024       # fingerprints searched at once


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash over word shingles: a bit is set if it is set in over half their XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    parts = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(x, SEED) for x in parts]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(digests), 1 << 16):
        ones += np.unpackbits(digests[low: low + (1 << 16)], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """id and fingerprint (as a signed long) of every row; no words: 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, cuts = batch_bytes(batch.column(1))
            prints = np.array([simhash(data[a:b].tobytes(), shingle) for a, b in zip(cuts[:-1], cuts[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id bigint, fingerprint bigint")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_to(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints, grouped by number: the first member of each one's component within its group."""
    order = np.lexsort((gray_rank(prints), groups))
    bits, group = prints[order], groups[order]
    n = len(bits)
    root = np.arange(n)
    if n == 0:
        return root
    # Level 0 holds the fingerprints; a node of level k + 1 covers up to FAN neighbours of level k in one group.
    levels = [(np.arange(n), np.zeros(n, np.uint64) - np.uint64(1), bits, group)]
    while len(levels[-1][0]) > group[-1] + 1 and (np.diff(levels[-1][3]) == 0).any():
        below = levels[-1][3]
        start = np.flatnonzero(np.concatenate([[True], below[1:] != below[:-1]]))
        place = np.arange(len(below)) - np.repeat(start, np.diff(np.append(start, len(below))))
        child = np.flatnonzero(place % FAN == 0)
        first = levels[-1][0][child]
        every, some = np.bitwise_and.reduceat(bits, first), np.bitwise_or.reduceat(bits, first)
        levels.append((first, ~(every ^ some), every, below[child], child))
    top_group = levels[-1][3]
    top = np.searchsorted(top_group, group)
    for low in range(0, n, QUERIES):
        query = np.arange(low, min(n, low + QUERIES))
        node = top[query]
        for k in range(len(levels) - 1, -1, -1):
            first, mask, pattern = levels[k][:3]
            near = np.bitwise_count((bits[query] ^ pattern[node]) & mask[node]) <= max_bits
            least, most = np.minimum.reduceat(root, first), np.maximum.reduceat(root, first)
            near &= (least[node] != root[query]) | (most[node] != root[query])
            query, node = query[near], node[near]
            if k:
                child = levels[k][4]
                count = np.diff(np.append(child, len(levels[k - 1][0])))[node]
                ends = np.cumsum(count)
                query = np.repeat(query, count)
                node = np.arange(len(query)) + np.repeat(child[node] - (ends - count), count)
        _merge(root, query, node)
    out = np.empty(n, np.int64)
    out[order] = order[root]
    return out


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of each pair; root stays flat, with the smallest member as root."""
    while len(a):
        x, y = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, y, x)
        while (root[root] != root).any():
            root[:] = root[root]


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """a, b: links between ids of distinct fingerprints (columns id, fingerprint) that connect all within max_bits."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen) for chosen in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(signed)])
    dealt = prints.select("id", "fingerprint", F.explode(keys).alias("k")).select("id", "fingerprint", "k.choice", "k.shared")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [tuple(np.asarray(c) for c in b.columns) for b in batches if b.num_rows]
        if not held:
            return
        ids, bits, choice, shared = (np.concatenate(x) for x in zip(*held))
        _, group, count = np.unique(np.stack([choice.astype(np.int64), shared]), axis=1, return_inverse=True, return_counts=True)
        several = np.flatnonzero(count[group.ravel()] > 1)
        _, group = np.unique(group.ravel()[several], return_inverse=True)
        to = linked_to(bits[several].view(np.uint64), group, max_bits)
        own = ids[several]
        new = to != np.arange(len(to))
        yield pa.RecordBatch.from_arrays([pa.array(own[new]), pa.array(own[to[new]])], ["a", "b"])

    return dealt.repartition("choice", "shared").mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """id, fingerprint (16 hex digits) and component_id, the smallest id reachable over links, for every row.

    Texts link when their fingerprints differ in at most max_bits bits.  Null
    or blank texts have fingerprint zero and link like any other.  A row
    without an id links nothing; it gets the component of its fingerprint, or
    null if no other row has it.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    parts = connected_components(near_links(distinct.select("id", "fingerprint"), max_bits))
    named = distinct.join(parts, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("f"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("f"), "left").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
