"""Finds training texts that contain test items, with a BM25 index searched block by block.

The test items are indexed by word.  A posting holds the share of its item's
whole BM25 weight that the word carries, so a passage's score for an item
lies between 0 and 1 and one threshold suits short and long items.  Items
lie in blocks, and each word has its largest share in every block.

Every passage of every training text is a query: windows of text long
enough to hold any item whole.  Adding up a passage's block maxima bounds
the score of all items in the block; only blocks that can reach the
threshold are searched, with WAND: postings are visited in item order, and
items whose bound is too low are skipped.  What scores enough is verified in
passages of the item's own length: one of them must reach the threshold by
itself, and both the question and the answer must stand in it, by their runs
of words.  Items of similar length share an index, so that long ones don't
lengthen the passages of short ones.

What a word weighs depends on all items, however many indexes they fill.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.session import checkpoint_dir

K1, B = 1.2, 0.75
BLOCKS = 100                 # blocks of items in an index
INDEX_BYTES = 8 << 20        # test text indexed and sent to the tasks at once; more of it takes more passes
SLICE_WORDS = 1 << 16        # words scored at once
LEAST_PASSAGE = 64           # words; the passage of shorter items
LENGTH_STEP = 4              # items of one index differ in length by this factor at most
WORD = re.compile(r"\w+")
MATCHES = "id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


@dataclass
class Index:
    """Postings by word, and what is needed to verify a match."""

    ids: list[int]
    words: dict[str, int]
    postings: list[list[tuple[int, float]]]
    block_of: np.ndarray
    block_max: np.ndarray
    window: int
    lengths: list[int]
    shares: list[dict[str, float]]
    questions: list[set[tuple[str, ...]]]
    answers: list[set[tuple[str, ...]]]


def _runs(words: list[str], size: int) -> set[tuple[str, ...]]:
    """All runs of `size` words; of fewer words, the one run there is."""
    size = min(size, len(words))
    return set(zip(*(words[i:] for i in range(size)))) if size else set()


def _passage(question: list[str], answer: list[str]) -> int:
    return max(LEAST_PASSAGE, len(question) + len(answer))


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item that has both in one text: its last sentence is the answer."""
    parts = re.split(r"(?<=[.!?])\s+", text.strip())
    return " ".join(parts[:-1]), parts[-1]


@dataclass
class Weights:
    """What the weight of a word rests on: items in all, their mean length, and the items with each word."""

    items: int
    mean: float
    found: dict[str, int]

    def idf(self, word: str) -> float:
        return float(np.log(1 + (self.items - self.found[word] + 0.5) / (self.found[word] + 0.5)))


def build_index(texts: list[tuple[int, list[str], list[str]]], run: int, weights: Weights) -> Index:
    """Index items given as (id, words of the question, words of the answer)."""
    mean = weights.mean
    counts = [Counter(q + a) for _, q, a in texts]
    words = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(counts)))}
    idf = {w: weights.idf(w) for w in words}
    shares = []
    postings: list[list[tuple[int, float]]] = [[] for _ in words]
    size = max(1, -(-len(texts) // BLOCKS))
    block_max = np.zeros((len(words) + 1, -(-len(texts) // size) if texts else 1), np.float32)
    for item, tally in enumerate(counts):
        length = K1 * (1 - B + B * sum(tally.values()) / mean)
        weight = {w: idf[w] * n * (K1 + 1) / (n + length) for w, n in tally.items()}
        total = sum(weight.values())
        shares.append({w: x / total for w, x in weight.items()})
        for word, x in weight.items():
            postings[words[word]].append((item, x / total))
            at = words[word], item // size
            block_max[at] = max(block_max[at], x / total)
    return Index([i for i, _, _ in texts], words, postings, np.arange(len(texts)) // size, block_max,
                 max([_passage(q, a) for _, q, a in texts], default=1), [_passage(q, a) for _, q, a in texts], shares, [_runs(q, run) for _, q, _ in texts], [_runs(a, run) for _, _, a in texts])


def wand(index: Index, terms: list[int], blocks: set[int], threshold: float) -> list[tuple[int, float]]:
    """Items of the given blocks whose shares for the distinct terms add up to the threshold."""
    lists = [[p for p in index.postings[t] if index.block_of[p[0]] in blocks] for t in terms]
    cursors = sorted([x[0][0], max(s for _, s in x), 0, x] for x in lists if x)
    found = []
    while cursors:
        bound, pivot = 0.0, None
        for cursor in cursors:
            bound += cursor[1]
            if bound >= threshold:
                pivot = cursor[0]
                break
        if pivot is None:
            break
        if cursors[0][0] == pivot:
            score = sum(c[3][c[2]][1] for c in cursors if c[0] == pivot)
            if score >= threshold:
                found.append((pivot, score))
            pivot += 1
        for cursor in cursors:  # move every list that lags behind up to the pivot
            while cursor[0] < pivot:
                cursor[2] += 1
                cursor[0] = cursor[3][cursor[2]][0] if cursor[2] < len(cursor[3]) else 1 << 62
        cursors = sorted((c for c in cursors if c[0] < 1 << 62), key=lambda c: c[0])
    return found


def _verified(index: Index, item: int, words: list[str], first: int, threshold: float, overlap: float, run: int) -> tuple[float, float, float]:
    """Best (score, question overlap, answer overlap) in passages of the item's length that begin in `window` words from `first`; else zeros."""
    length, shares, best = index.lengths[item], index.shares[item], (0.0, 0.0, 0.0)
    for start in range(-(-first // length) * length, min(first + index.window, len(words)), length):
        score = sum(shares.get(w, 0.0) for w in set(words[start: start + 2 * length]))
        if score >= threshold - 1e-6:
            near = words[start: start + length * 5 // 2]  # half a length more, for words put between question and answer
            overlaps = [len(wanted & _runs(near, len(next(iter(wanted))))) / len(wanted) if wanted else 1.0
                        for wanted in (index.questions[item], index.answers[item])]
            if min(overlaps) >= overlap:
                best = max(best, (score, *overlaps))
    return best


def search(indexes: list[Index], texts: list[str], threshold: float, overlap: float, run: int) -> Iterator[tuple[int, int, float, float, float]]:
    """(text number, item id, score, question overlap, answer overlap) of every verified match."""
    words: list[list[str]] = []
    held, first = 0, 0
    for number, text in enumerate(texts):
        words.append(WORD.findall(text.lower()))
        held += len(words[-1])
        if held >= SLICE_WORDS or number == len(texts) - 1:
            for index in indexes:
                yield from _search(index, words, first, threshold, overlap, run)
            words, held, first = [], 0, number + 1


def _search(index, words, first, threshold, overlap, run):
    missing = len(index.words)
    lengths = np.array([len(w) for w in words])
    terms = np.fromiter(map(index.words.get, chain.from_iterable(words), repeat(missing)), np.int64, int(lengths.sum()))
    ends = np.cumsum(lengths)
    # Texts are cut into steps of `window` words; a passage is two steps in a row and holds any item that begins in the first.
    steps = np.concatenate([np.arange(a, b, index.window) for a, b in zip(ends - lengths, ends)])
    if not len(steps):
        return
    owner = np.searchsorted(ends, steps, side="right")
    place = np.flatnonzero(terms != missing)
    passage = np.searchsorted(steps, place, side="right") - 1
    later = passage > 0
    later[later] = owner[passage[later]] == owner[passage[later] - 1]
    keys = np.concatenate([passage, passage[later] - 1]) * missing + np.concatenate([terms[place], terms[place[later]]])
    passage, terms = np.divmod(np.unique(keys), max(1, missing))  # a word counts once in a passage
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    begins = np.flatnonzero(np.diff(passage, prepend=-1))
    for low in range(0, len(begins), 512):
        first_term = begins[low: low + 512]
        stop = begins[low + 512] if low + 512 < len(begins) else len(terms)
        bound = np.add.reduceat(index.block_max[terms[first_term[0]: stop]], first_term - first_term[0], axis=0)
        for i in np.flatnonzero((bound >= threshold).any(axis=1)):
            high = first_term[i + 1] if i + 1 < len(first_term) else stop
            step = passage[first_term[i]]
            own = int(owner[step])
            start = int(steps[step] - ends[own] + lengths[own])
            for item, _ in wand(index, terms[first_term[i]: high].tolist(), set(np.flatnonzero(bound[i] >= threshold).tolist()), threshold):
                match = _verified(index, item, words[own], start, threshold, overlap, run)
                if match[0]:
                    best[own, item] = max(best.get((own, item), match), match)
    for (text, item), match in best.items():
        yield first + text, index.ids[item], *match


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.6,
                 overlap: float = 0.5, run: int = 3) -> DataFrame:
    """A row for each text and test item it contains: id, item_id, score, question_overlap and answer_overlap.

    `items` has item_id and either question and answer or text, whose last
    sentence is then the answer.  A match scores at least `threshold` and has
    at least `overlap` of the question's and of the answer's runs of `run`
    words in one passage.  Null or empty texts and items match nothing; repeated rows of an
    id give one match.
    """
    whole = "text" in items.columns
    parts = ["text"] if whole else ["question", "answer"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [split_item(t or "") for t in batch.column(1).to_pylist()] if whole else zip(*(c.to_pylist() for c in batch.columns[1:]))
            words = [[WORD.findall((x or "").lower()) for x in pair] for pair in pairs]
            columns = [pa.array([w[i] for w in words], pa.list_(pa.string())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["item_id", "question", "answer"])

    checkpoint_dir(docs.sparkSession)
    items = (items.select(F.col("item_id").cast("long").alias("item_id"), *parts).where("item_id is not null")
             .mapInArrow(split, "item_id bigint, question array<string>, answer array<string>")
             .withColumn("words", F.concat("question", "answer")).where(F.size("words") > 0).checkpoint())
    count, mean, size = items.agg(F.count("item_id"), F.avg(F.size("words")), F.sum(F.octet_length(F.array_join("words", " ")))).first()
    passes = max(1, -(-(size or 0) // INDEX_BYTES))
    batch_of = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    words = items.select(batch_of.alias("batch"), F.explode(F.array_distinct("words")).alias("word"))
    found_in = words.groupBy("word").agg(F.count("batch").alias("n"))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    found = None
    for number in range(passes):
        rows = items.where(batch_of == number).orderBy("item_id", "question", "answer").collect()
        own = found_in.join(words.where(F.col("batch") == number), "word", "left_semi").collect()
        weights = Weights(count, mean or 0.0, {r.word: r.n for r in own})
        groups: dict[int, list] = {}
        for r in rows:
            groups.setdefault(int(math.log(_passage(r.question, r.answer) / LEAST_PASSAGE, LENGTH_STEP)), []).append((r.item_id, r.question, r.answer))
        shared = docs.sparkSession.sparkContext.broadcast([build_index(group, run, weights) for group in groups.values()])

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for low in range(0, len(ids), 256):
                    texts = [t or "" for t in batch.column(1).slice(low, 256).to_pylist()]
                    hits = [(ids[low + i], *rest) for i, *rest in search(shared.value, texts, threshold, overlap, run)]
                    if hits:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*hits)], ["id", "item_id", "score", "question_overlap", "answer_overlap"])

        matches = source.mapInArrow(match, MATCHES)
        found = matches if found is None else found.union(matches)
    return found.groupBy("id", "item_id").agg(*[F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")])
