"""Encodes texts with a SentencePiece model rebuilt for the tokenizers library.

Where the model never joins pieces across the start of a word, each distinct
word is encoded once for a worker, in a multithreaded batch, and texts are
put together from their words.  Other models encode whole texts.  Whatever
is encoded is also checked: the ids must equal those of the SentencePiece
library itself, and must decode to the text they came from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm.piece_model import SPACE, build_tokenizer, read_model

CACHED_WORDS = 600_000    # distinct words that a worker keeps; beyond them it starts anew
JOINED_WORDS = 100        # new words encoded in one call
SLICE_CHARS = 1 << 20     # text worked on at once

WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Coder:
    """Encodes batches of texts and says for each whether ids and decoding were right."""

    def __init__(self, model: bytes):
        parsed = read_model(model)
        self.tokenizer = build_tokenizer(parsed)
        simple = parsed.normalize("a") is not None
        self.normalize = parsed.normalize if simple else self.tokenizer.normalizer.normalize_str
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts = [text for text, _, _ in parsed.pieces]
        self.marked = np.array([t.startswith(SPACE) for t in texts])
        self.only_marks = np.array([t != "" and not t.strip(SPACE) for t in texts])
        self.by_word = parsed.add_prefix and parsed.escape_spaces and self.tokenizer.pre_tokenizer is not None and SPACE in texts
        if self.by_word:
            # Words come from normalised text, so they must not be normalised again.
            self.words = build_tokenizer(parsed)
            self.words.normalizer = None
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.same, self.back = np.zeros(0, bool), np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        """Encode and check new words, many in one call: words with text of their own stay apart in a joined text."""
        words.sort(key=lambda w: w.strip(SPACE) == "")
        joined = sum(1 for w in words if w.strip(SPACE))
        cuts = [*range(0, joined, JOINED_WORDS), *range(joined, len(words) + 1)]
        groups = [words[a:b] for a, b in zip(cuts, cuts[1:])]
        coded = self.words.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)
        ids = [np.array(e.ids, np.int32) for e in coded]
        new_ids = np.concatenate(ids)
        # A word starts at a space mark, unless the piece before it is nothing but marks.
        begins = self.marked[new_ids] & ~np.concatenate([[False], self.only_marks[new_ids[:-1]]])
        begins[np.cumsum([0, *map(len, ids[:-1])])] = True
        counts = np.diff(np.append(np.flatnonzero(begins), len(new_ids)))
        ids = [x.tolist() for x in ids]
        same, back = [], []
        for group, given, ok, returned in zip(groups, ids, *self._checked(["".join(g) for g in groups], ids)):
            if ok and returned:
                same += [True] * len(group)
                back += [True] * len(group)
            else:
                parts = np.split(np.array(given), np.cumsum(counts[len(same): len(same) + len(group)])[:-1])
                each = self._checked(group, [p.tolist() for p in parts])
                same += each[0]
                back += each[1]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.ids = np.concatenate([self.ids, new_ids])
        self.counts = np.concatenate([self.counts, counts])
        self.same, self.back = np.concatenate([self.same, same]), np.concatenate([self.back, back])

    def _checked(self, texts: list[str], ids: list[list[int]]) -> tuple[list[bool], list[bool]]:
        """Whether the original library gives the same ids, and whether they decode to the text."""
        plain = [t[1:].replace(SPACE, " ") for t in texts]
        original = self.original.encode(plain, num_threads=0)
        decoded = self.words.decode_batch(ids, skip_special_tokens=False)
        # A lone space mark has no text of its own in the original library, which adds it to non-empty texts only.
        return [a == b or t == SPACE for a, b, t in zip(ids, original, texts)], [a == b for a, b in zip(decoded, plain)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids on end, the count for each text, and whether its ids match and its text comes back."""
        if not self.by_word:
            coded = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            original = self.original.encode(texts, num_threads=0)
            decoded = self.tokenizer.decode_batch(coded, skip_special_tokens=False)
            return (np.fromiter((i for x in coded for i in x), np.int32), np.array([len(x) for x in coded], np.int64),
                    np.array([a == b for a, b in zip(coded, original)], bool),
                    np.array([a == b for a, b in zip(decoded, self.original.decode(original))], bool))
        words: list[str] = []
        ends = []
        for text in texts:
            if text:
                words += WORDS.findall(self.normalize(text))
            ends.append(len(words))
        if len(self.known) > CACHED_WORDS:
            self._reset()
        new = list(set(words).difference(self.known))
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        counts = self.counts[at]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.starts[at] - total[:-1], counts)]
        bounds = np.concatenate([[0], ends]).astype(np.int64)
        wrong = [np.concatenate([[0], np.cumsum(~ok[at])]) for ok in (self.same, self.back)]
        return (ids, np.diff(total[bounds]), *(np.diff(w[bounds]) == 0 for w in wrong))


@lru_cache(maxsize=2)
def _coder(model: bytes) -> Coder:
    return Coder(model)


def read_model_file(spark: SparkSession, path: str) -> bytes:
    """The model file's bytes, read by Spark from whatever store holds it."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, tokens, n_tokens, same_ids (as the SentencePiece library gives) and round_trip, for every row.

    A null or empty text has no tokens and passes both checks.  Repeated rows
    and rows without an id are encoded like all others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            ends = np.cumsum([len(t.as_py() or "") + 1 for t in batch.column(1)])
            cuts = np.flatnonzero(np.diff(ends // SLICE_CHARS)) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                if low == high:
                    continue
                part = batch.slice(low, high - low)
                ids, counts, same, back = coder.encode([t or "" for t in part.column(1).to_pylist()])
                tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), tokens, pa.array(counts), pa.array(same), pa.array(back)],
                                                 ["id", "tokens", "n_tokens", "same_ids", "round_trip"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id bigint, tokens array<int>, n_tokens bigint, same_ids boolean, round_trip boolean")


def decode_tokens(rows: DataFrame, model: bytes, tokens_col: str = "tokens") -> DataFrame:
    """rows with the column `decoded`: the text of tokens_col; null tokens give null."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _coder(shared.value).tokenizer
        for tokens in batches:
            texts = tokenizer.decode_batch([[] if t is None else t.tolist() for t in tokens], skip_special_tokens=False)
            yield pd.Series([None if t is None else x for t, x in zip(tokens, texts)], dtype=object)

    return rows.withColumn("decoded", decode(F.col(tokens_col)))
