"""Removes long passages that already stand earlier in the corpus, found by sorting suffixes.

Every start of a passage of `length` bytes is a suffix to sort.  Equal
passages must meet in one task, so each window is dealt out by its
minimizer: the smallest hash among its short byte sequences, which equal
windows share.  Neighbouring windows with the same minimizer travel as one
run of text.  A task then sorts the suffixes of its runs deep-shallow: a
multikey quicksort over eight-byte characters to a shallow depth, then
blind tries for the groups that still agree, which read only the branching
positions.  In each group of equal passages the earliest stays.

Frequent passages are combined before the shuffle: in a batch, only the
earliest of equal windows is sent on, so a passage that most documents
share reaches a task once for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.packing import BLOCKS, SPANS, batch_bytes, blocks, bucket_count, by_bucket, cut_out, pieces, ranges

SEED_BYTES = 12          # length of the sequences that minimizers are taken from
SHALLOW_BYTES = 16       # depth of the multikey quicksort
PIECE_BYTES = 1 << 21    # text worked on at once in a task
BUCKET_BYTES = 5 << 20   # text whose windows make up one bucket
FLUSH_BYTES = 48 << 20   # run text that a task holds before it sends blocks
WINDOWS = 1 << 19        # windows sorted at once
FREQUENT = 12            # runs with one minimizer in a batch from which they are combined first


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one big-endian number each."""
    return np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the `depth`-byte strings at `starts`, and for each in that order whether it begins a new string.

    `data` reaches at least `depth` bytes (8 or more) beyond every start.
    """
    words = _words(data)
    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    at = np.arange(len(starts))  # places in `order` that are still tied with a neighbour
    for level in range(0, min(SHALLOW_BYTES, depth - 7), 8):
        key = words[starts[order[at]] + level].astype(np.uint64)
        group = np.cumsum(new[at])
        by = np.argsort(key) if level == 0 else np.lexsort((key, group))
        order[at], key, group = order[at[by]], key[by], group[by]
        new[at[1:]] |= (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        at = at[_tied(new, at)]
    shared = np.full(len(at), min(SHALLOW_BYTES, (depth // 8) * 8))
    while len(at):
        at, shared = _blind_trie_level(words, starts, depth, order, new, at, shared)
    return order, new


def _tied(new: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which places hold a string of a group of two or more."""
    after = np.ones(len(at), bool)
    after[:-1] = new[at[1:]]
    return ~(new[at] & after)


def _blind_trie_level(words, starts, depth, order, new, at, shared):
    """Hang each group's strings on the path of its first one, by branching depth and next byte.

    Strings equal to the first are done; those that leave its path at one
    place by one byte form the next groups, known to share that much.
    """
    group = np.cumsum(new[at]) - 1
    lead = starts[order[at[new[at]]]][group]
    own = starts[order[at]]
    left = np.arange(len(at))
    branch, byte, lead_byte = np.full(len(at), depth), np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    reach = shared.copy()
    while len(left):
        here = np.minimum(reach[left], depth - 8)
        a, b = words[own[left] + here].astype(np.uint64), words[lead[left] + here].astype(np.uint64)
        differ = a != b
        if differ.any():
            i, x, k = left[differ], (a ^ b)[differ], here[differ]
            zero = sum((x < np.uint64(1 << s)).astype(np.int64) for s in range(8, 64, 8))
            shift = (56 - 8 * zero).astype(np.uint64)
            branch[i] = k + zero
            byte[i], lead_byte[i] = (a[differ] >> shift) & np.uint64(255), (b[differ] >> shift) & np.uint64(255)
        left = left[~differ & (here + 8 < depth)]
        reach[left] += 8
    # Below the leader, earlier branches sort first; above it, later ones do.
    key = np.where(branch == depth, depth * 256,
                   np.where(byte < lead_byte, branch * 256, (2 * depth + 1 - branch) * 256) + byte)
    by = np.argsort(group * (2 * depth + 2) * 256 + key, kind="stable")
    order[at], key, group, branch = order[at[by]], key[by], group[by], branch[by]
    new[at[1:]] |= (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    open_ = _tied(new, at) & (branch < depth)
    return at[open_], branch[open_]


def _repeats(ids, starts, counts, data, offsets, length) -> np.ndarray:
    """For each window of the runs (sorted by id and start): does an equal one stand earlier?"""
    run = np.repeat(np.arange(len(ids)), counts)
    place = ranges(np.zeros(len(counts), np.int64), counts)
    order, new = sort_suffixes(data, offsets[run] + place, length)
    first = np.minimum.reduceat(order, np.flatnonzero(new))[np.cumsum(new) - 1]
    where = starts[run] + place
    found = np.zeros(len(run), bool)
    found[order] = (ids[run[order]] != ids[run[first]]) | (where[order] != where[first])
    return found


def _covered(found: np.ndarray, ids, starts, counts, length) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of text under the found windows: ids, first byte, byte after the last."""
    run = np.repeat(np.arange(len(ids)), counts)
    place = ranges(np.zeros(len(counts), np.int64), counts)
    before = np.concatenate([[False], found[:-1]]) & (place > 0)
    after = np.concatenate([found[1:], [False]]) & (place + 1 < counts[run])
    low, high = np.flatnonzero(found & ~before), np.flatnonzero(found & ~after)
    return ids[run[low]], starts[run[low]] + place[low], starts[run[high]] + place[high] + length


def _minimizer_runs(data: np.ndarray, cuts: np.ndarray, length: int):
    """Runs of neighbouring windows with one minimizer: text index, start in data, windows, minimizer."""
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    value = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    span, factor = 1, 0xD6E8FEB86659FD93
    sums, total = None, 0
    for bit in range(SEED_BYTES.bit_length()):
        if SEED_BYTES >> bit & 1:
            part = value if sums is None else value[total:]
            sums = part.copy() if sums is None else sums[: len(part)] * np.uint64(factor | 1) + part[: len(sums)]
            total += span
        value = value[:-span] * np.uint64(factor) + value[span:]
        span, factor = 2 * span, factor * factor % (1 << 64)
    sums ^= sums >> np.uint64(29)
    sums *= np.uint64(0xBF58476D1CE4E5B9)
    low = np.uint64((1 << 24) - 1)
    best = (sums & ~low) | np.arange(len(sums), dtype=np.uint64)
    width, wanted = 1, length - SEED_BYTES + 1
    while 2 * width <= wanted:
        best, width = np.minimum(best[:-width], best[width:]), 2 * width
    if width < wanted:
        best = np.minimum(best[: len(best) - (wanted - width)], best[wanted - width:])
    text = np.searchsorted(cuts, np.arange(0, windows), side="right") - 1 if len(cuts) > 2 else np.zeros(windows, np.int64)
    whole = np.arange(windows) + length <= cuts[text + 1]
    begin = np.ones(windows, bool)
    begin[1:] = (best[1:windows] != best[: windows - 1]) | (text[1:] != text[:-1])
    begin |= np.concatenate([[False], whole[1:] != whole[:-1]])
    begin = np.flatnonzero(begin)
    counts = np.diff(np.concatenate([begin, [windows]]))
    use = whole[begin]
    begin, counts = begin[use], counts[use]
    return text[begin], begin, counts, sums[(best[begin] & low).astype(np.int64)]


def _combined(ids, starts, counts, low, key, data, length):
    """Find repeats of frequent minimizers within a batch; what is left of the runs, and the text covered."""
    _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
    often = np.flatnonzero(times[inverse] >= FREQUENT)
    nothing = (np.zeros(0, np.int64),) * 3
    if not len(often):
        return (ids, starts, counts, low, key), nothing
    often = often[np.lexsort((starts[often], ids[often]))]
    found = _repeats(ids[often], starts[often], counts[often], data, low[often], length)
    covered = _covered(found, ids[often], starts[often], counts[often], length)
    ends = np.cumsum(counts[often])
    place = ranges(np.zeros(len(often), np.int64), counts[often])
    first = np.minimum.reduceat(np.where(found, 1 << 30, place), ends - counts[often])
    last = np.maximum.reduceat(np.where(found, -1, place), ends - counts[often])
    starts, counts, low = starts.copy(), counts.copy(), low.copy()
    starts[often] += np.where(last >= 0, first, 0)
    low[often] += np.where(last >= 0, first, 0)
    counts[often] = np.where(last >= 0, last - first + 1, 0)
    use = counts > 0
    return (ids[use], starts[use], counts[use], low[use], key[use]), covered


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Bytes covered by a `length`-byte string that starts earlier too: id, first, last (exclusive).

    Earlier is a smaller id, or an earlier start in the same text.  Spans of
    one text may overlap.  A null text is empty; a row without an id takes no
    part; rows that repeat an id count as one document.
    """
    if length < SHALLOW_BYTES:
        raise ValueError(f"length must be at least {SHALLOW_BYTES} bytes")
    buckets = bucket_count(docs, text_col, BUCKET_BYTES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, cuts = batch_bytes(batch.column(1))
            out: dict[int, list] = {}
            size = 0
            for ids, begin, part, offsets in pieces(np.asarray(batch.column(0)), data, cuts, PIECE_BYTES, length - 1):
                text, low, counts, key = _minimizer_runs(part, offsets, length)
                runs, covered = _combined(ids[text], begin[text] + low - offsets[text], counts, low, key,
                                          np.concatenate([part, np.zeros(8, np.uint8)]), length)
                own_ids, starts, counts, low, key = runs
                order = np.argsort(key % np.uint64(buckets), kind="stable")
                bucket = (key[order] % np.uint64(buckets)).astype(np.int64)
                edges = np.searchsorted(bucket, np.unique(bucket))
                for a, b in zip(edges, [*edges[1:], len(bucket)]):
                    i = order[a:b]
                    out.setdefault(int(bucket[a]), []).append(
                        (key[i], own_ids[i], starts[i].astype(np.int32), counts[i].astype(np.uint8 if length < 256 else np.int32),
                         part[ranges(low[i], counts[i] + length - 1)], np.zeros((3, 0), np.int64)))
                if len(covered[0]):
                    empty = np.zeros(0, np.int64)
                    out.setdefault(int(covered[0][0]) % buckets, []).append(
                        (empty.astype(np.uint64), empty, empty.astype(np.int32), empty.astype(np.uint8), np.zeros(0, np.uint8), np.stack(covered)))
                size += int(counts.sum()) + len(counts) * (length - 1)
                if size > FLUSH_BYTES:
                    yield blocks(out)
                    out, size = {}, 0
            yield blocks(out)

    def judge(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        key, ids, starts, counts, data, known = (np.concatenate(x, axis=-1) for x in zip(*held))
        held.clear()
        starts, counts = starts.astype(np.int64), counts.astype(np.int64)
        offsets = np.cumsum(counts + length - 1) - (counts + length - 1)
        data = np.concatenate([data, np.zeros(8, np.uint8)])
        order = np.argsort(key)
        new = np.diff(key[order], prepend=~key[order[:1]]) != 0
        several = ~(new & np.append(new[1:], True))
        order, new = order[several], new[several]
        spans = [known]
        # Minimizers are judged in groups of about WINDOWS windows; those of one minimizer stay together.
        group = np.cumsum(counts[order]) // WINDOWS
        group = np.maximum.accumulate(np.where(new, group, 0))
        for pick in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
            pick = pick[np.lexsort((starts[pick], ids[pick]))]
            found = _repeats(ids[pick], starts[pick], counts[pick], data, offsets[pick], length)
            spans.append(np.stack(_covered(found, ids[pick], starts[pick], counts[pick], length)))
        who, first, last = np.concatenate(spans, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(who), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                                         ["id", "first", "last"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    return by_bucket(source.mapInArrow(deal, BLOCKS), judge, SPANS)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 100) -> DataFrame:
    """Texts without the bytes that repeated_spans finds: id, n_bytes, kept (binary), spans (merged).

    One row for each row of docs.  A row without an id keeps its whole text.
    An empty table gives an empty result.
    """
    return cut_out(docs, repeated_spans(docs, id_col, text_col, length), id_col, text_col)
