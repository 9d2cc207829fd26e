"""Text batches as byte arrays, and shuffles of packed numpy arrays.

Work on byte positions makes far more records than documents.  Sending one
row per record through a shuffle costs more than the work itself, so tasks
pack the records of one bucket into a compressed block, Spark shuffles the
blocks by bucket, and each bucket is unpacked and worked on alone.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.operators.joins import broadcast_fits

BLOCKS = "bucket int, block binary"
SPANS = "id bigint, first int, last int"


def pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(pickle.dumps(arrays, protocol=5), 6)


def blocks(held: dict[int, list[tuple]]) -> pa.RecordBatch:
    """One packed block for each bucket: its tuples of arrays joined end to end, and `held` emptied."""
    keys = sorted(held)
    packed = [pack(*(np.concatenate(x, axis=-1) for x in zip(*held.pop(k)))) for k in keys]
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(packed, pa.binary())], ["bucket", "block"])


def unpack(block: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(zstandard.decompress(block))


def batch_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end (null: empty) and the n+1 offsets between them."""
    column = pa.array([], pa.large_binary()) if len(texts) == 0 else texts.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    cuts = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[cuts[0]: cuts[-1]], cuts - cuts[0]


def pieces(ids: np.ndarray, data: np.ndarray, cuts: np.ndarray, size: int,
           overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in groups of about `size` bytes: ids, start of each part in its text, bytes on end, offsets.

    A text over `size` bytes is split into parts that share `overlap` bytes,
    so each window of overlap + 1 bytes lies in exactly one part.
    """
    held: list[tuple[int, int, int, int]] = []
    total = 0
    for i in range(len(ids)):
        low, end = int(cuts[i]), int(cuts[i + 1])
        while low < end:
            high = min(end, low + size)
            held.append((int(ids[i]), low - int(cuts[i]), low, high))
            total += high - low
            if total >= size:
                yield _joined(held, data)
                held, total = [], 0
            low = end if high == end else high - overlap
    if held:
        yield _joined(held, data)


def _joined(held: list[tuple[int, int, int, int]], data: np.ndarray):
    ids, starts, low, high = (np.array(x, np.int64) for x in zip(*held))
    return ids, starts, np.concatenate([data[a:b] for a, b in zip(low, high)]), np.concatenate([[0], np.cumsum(high - low)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, start + length), one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def by_bucket(blocks: DataFrame, work: Callable[[list[tuple]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Shuffle blocks by bucket and call work(unpacked blocks) once for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            for b, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                if b != bucket and held:
                    yield from work(held)
                    held = []
                bucket = b
                held.append(unpack(block.as_py()))
        if held:
            yield from work(held)

    return blocks.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def sized(small: DataFrame) -> DataFrame:
    """Marked for broadcast only if its measured size allows; else the planner shuffles both sides."""
    return F.broadcast(small) if broadcast_fits(small) else small


def bucket_count(docs: DataFrame, text: str, bytes_per_bucket: int) -> int:
    """Buckets for this much text, so that one bucket is the same work at every size."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // bytes_per_bucket))


def cut_out(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each document's text without the bytes of its spans (id, first, last: last is exclusive).

    Returns id, n_bytes, kept (binary) and spans (merged, in order).  A
    document's spans are bounded by its own length.
    """
    packed = F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("last").cast("long"))
    found = spans.groupBy(F.col("id").alias("_id")).agg(F.collect_list(packed).alias("_spans"))
    joined = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        found, F.col("id") == F.col("_id"), "left").select("id", "text", "_spans")
    span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, cuts = batch_bytes(batch.column(1))
            lists = batch.column(2)
            kept, merged = [], []
            for i in range(batch.num_rows):
                text = data[cuts[i]: cuts[i + 1]]
                if not lists[i].is_valid:
                    kept.append(text.tobytes())
                    merged.append([])
                    continue
                packed = np.sort(np.asarray(lists[i].values))
                first, last = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
                new = np.concatenate([[True], first[1:] > last[:-1]])
                low, high = first[new], last[np.concatenate([new[1:], [True]])]
                merged.append([{"first": int(a), "last": int(b)} for a, b in zip(low, high)])
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip([0, *high], [*low, len(text)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(cuts)), pa.array(kept, pa.binary()), pa.array(merged, span)],
                ["id", "n_bytes", "kept", "spans"])

    return joined.mapInArrow(run, "id bigint, n_bytes bigint, kept binary, spans array<struct<first:int,last:int>>")
