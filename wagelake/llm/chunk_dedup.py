"""Removes repeated chunks of text whose borders follow from the content.

A gear hash rolls over the bytes; where its upper bits are zero a chunk may
end.  The hash sees only the last sixteen bytes, so text inserted before a
passage shifts its chunks but does not change them.  Chunks are compared by
a 128-bit digest; the first of each stays (smallest id, then place).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.packing import BLOCKS, SPANS, batch_bytes, blocks, bucket_count, by_bucket, cut_out

MIN_BYTES = 48           # no shorter chunk but a whole text; shorter ones recur by chance
MASK_BITS = 5            # a chunk ends 32 bytes after the minimum on average
BUCKET_BYTES = 32 << 20
SLICE_BYTES = 1 << 21

# One pseudo-random number for each byte value, from a multiplicative rule.
GEAR = ((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(29)).astype(np.uint32)


def gear_borders(data: np.ndarray) -> np.ndarray:
    """Places after which the gear hash of the last 16 bytes allows a border."""
    found = []
    for low in range(0, len(data), SLICE_BYTES):
        before = min(low, 15)
        value = GEAR[data[low - before: low + SLICE_BYTES]]
        for shift in (1, 2, 4, 8):  # value covers 2, 4, 8, then 16 bytes; each step back weighs one bit more
            older = value[:-shift] << np.uint32(shift)
            value = value.copy()
            value[shift:] += older
        found.append(np.flatnonzero(value[before:] >> np.uint32(16 - MASK_BITS) & np.uint32((1 << MASK_BITS) - 1) == 0) + low + 1)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def chunk_ends(text: np.ndarray, borders: np.ndarray | None = None) -> list[int]:
    """End of each chunk of one text: allowed borders at least MIN_BYTES apart and before the text's end, and that end."""
    ends, last = [], 0
    for border in (gear_borders(text) if borders is None else borders).tolist():
        if border - last >= MIN_BYTES and len(text) - border >= MIN_BYTES:
            ends.append(border)
            last = border
    return ends + [len(text)] if len(text) else ends


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chunks that stand earlier too: id, first, last (exclusive).

    A null text is empty; a row without an id takes no part; rows that
    repeat an id count as one document.
    """
    buckets = bucket_count(docs, text_col, BUCKET_BYTES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, cuts = batch_bytes(batch.column(1))
            ids = np.asarray(batch.column(0))
            rows, digests = [], []
            for i in np.flatnonzero(np.diff(cuts)):
                text = data[cuts[i]: cuts[i + 1]]
                low = 0
                for high in chunk_ends(text):
                    rows.append((ids[i], low, high))
                    digests.append(xxhash.xxh3_128_digest(text[low:high]))
                    low = high
            if not rows:
                continue
            who, low, high = np.array(rows, np.int64).T
            digest = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
            again, known = _later(digest, who, low, high)
            bucket = (digest[0] % np.uint64(buckets)).astype(np.int64)
            out = {}
            order = np.flatnonzero(~again)
            order = order[np.argsort(bucket[order], kind="stable")]
            for i in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                out[int(bucket[i[0]])] = [(digest[:, i], who[i], low[i].astype(np.int32), high[i].astype(np.int32), np.zeros((3, 0), np.int64))]
            if known.shape[1]:
                short = np.zeros(0, np.int32)
                out.setdefault(int(who[0]) % buckets, []).append((digest[:, :0], who[:0], short, short, known))
            yield blocks(out)

    def judge(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        digest, who, low, high, known = (np.concatenate(x, axis=-1) for x in zip(*held))
        held.clear()
        _, found = _later(digest, who, low, high)
        who, first, last = np.concatenate([known, found], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(who), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                                         ["id", "first", "last"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    return by_bucket(source.mapInArrow(deal, BLOCKS), judge, SPANS)


def _later(digest, who, low, high) -> tuple[np.ndarray, np.ndarray]:
    """Which chunks have an equal one at an earlier place, and where those chunks lie."""
    order = np.lexsort((low, who, digest[1], digest[0]))
    new = np.ones(len(order), bool)
    new[1:] = (digest[:, order[1:]] != digest[:, order[:-1]]).any(axis=0)
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    again = np.zeros(len(order), bool)
    again[order] = (who[order] != who[first]) | (low[order] != low[first])
    return again, np.stack([who[again], low[again].astype(np.int64), high[again].astype(np.int64)])


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without their repeated chunks: id, n_bytes, kept (binary) and spans (merged), a row for each of docs.

    A border may fall inside a character, so kept is binary; a repeated
    passage loses the chunks that lie whole inside it.
    """
    return cut_out(docs, repeated_chunks(docs, id_col, text_col), id_col, text_col)
