"""Tells the language of pages and documents by weighing all evidence there is.

The evidence: how likely the text is under each language's byte trigrams,
the language the markup declares, what other pages under the same address
suffix are written in, and what else the same host has.  Priors are smoothed
down a hierarchy: few pages on a host say little, so the host leans on its
domain, the domain on its suffix, and the suffix on all pages.  What a suffix
says is thus learnt from the pages themselves.  A page's own text does not
count towards its own prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.packing import batch_bytes, sized
from wagelake.session import checkpoint_dir

UNKNOWN = "und"             # no language: text that fits none better than random bytes
BUCKETS = 1 << 16           # hashed trigrams
SLICE_BYTES = 1 << 20
DEPENDENCE = 3.0            # each byte counts in three trigrams
DECLARED_RIGHT = 0.9        # share of pages whose markup names the right language
PRIOR_PAGES = 5.0           # pages that the level above counts for in a prior
ENTITY = re.compile(r"&#?\w++;")
# What begins in markup, and where it ends; the first one that fits counts.
HIDDEN = [(re.compile("<!--"), re.compile("-->")), (re.compile(r"(?i)<script\b"), re.compile(r"(?i)</script\s*+>")),
          (re.compile(r"(?i)<style\b"), re.compile(r"(?i)</style\s*+>")), (re.compile("<"), re.compile(">"))]


@dataclass
class LanguageModel:
    """Log-probability of each hashed trigram in each language; the last language is UNKNOWN."""

    languages: list[str]
    scores: np.ndarray


def visible_text(html: str) -> str:
    """A page without tags, comments, scripts, styles and entities, read once from start to end.

    What never ends hides no text: an unclosed script or comment counts as a
    tag, and an unclosed tag as text.
    """
    parts, at, endless = [], 0, set()
    while (begin := html.find("<", at)) >= 0:
        end = None
        for i, (first, last) in enumerate(HIDDEN):
            if i not in endless and first.match(html, begin):
                end = last.search(html, begin + 1)
                if end:
                    break
                endless.add(i)  # so it is not looked for again
        if end is None:
            break
        parts.append(html[at: begin])
        at = end.end()
    return ENTITY.sub(" ", " ".join([*parts, html[at:]]))


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed trigrams of bytes, A-Z in lower case."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    return ((low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)) * np.uint32(2654435761)) >> np.uint32(16)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_docs: int = 4000) -> LanguageModel:
    """Fit on about `sample_docs` labelled texts of each language, those with the smallest hash of their id.

    The samples bound what is gathered for the model, and every language has
    one, however rare it is.  Texts under three bytes have no trigram.
    """
    labelled = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col).cast("string")).alias("h"))
                .where(F.col("lang").isNotNull() & (F.octet_length("text") > 2)))
    sizes = labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("n"), F.min("h").alias("first"))
    rank = (F.col("h") / 2.0**64 + 0.5) * F.col("n")  # hashes are spread evenly, so this is about the place in their order

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, cuts = batch_bytes(batch.column(1))
            for i, lang in enumerate(batch.column(0).to_pylist()):
                if cuts[i + 1] - cuts[i] > 2:
                    totals[lang] = totals.get(lang, 0) + np.bincount(_trigrams(data[cuts[i]: cuts[i + 1]]), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["lang", "counts"])

    sample = (labelled.join(F.broadcast(sizes), F.col("lang") == F.col("_lang"))  # a row for each language
              .where((rank < sample_docs) | (F.col("h") == F.col("first"))).select("lang", "text"))
    # One task counts all of a language's bounded sample, so one small table for each language reaches the driver.
    rows = sorted(sample.repartition("lang").mapInArrow(count, "lang string, counts binary").collect(), key=lambda r: r.lang)
    counts = np.stack([np.frombuffer(r.counts, np.int64) for r in rows], axis=1) if rows else np.zeros((BUCKETS, 0))
    known = np.log((counts + 0.5) / (counts + 0.5).sum(axis=0))
    return LanguageModel([r.lang for r in rows] + [UNKNOWN], np.hstack([known, np.full((BUCKETS, 1), -np.log(BUCKETS))]).astype(np.float32))


def text_scores(model: LanguageModel, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text (rows) under each language, for dependence between trigrams reduced."""
    out = np.zeros((len(cuts) - 1, len(model.languages)))
    for i in range(len(cuts) - 1):
        for low in range(int(cuts[i]), int(cuts[i + 1]) - 2, SLICE_BYTES):
            part = data[low: min(int(cuts[i + 1]), low + SLICE_BYTES + 2)]
            out[i] += np.bincount(_trigrams(part), minlength=BUCKETS) @ model.scores if len(part) > BUCKETS else model.scores[_trigrams(part)].sum(axis=0)
    return out / DEPENDENCE


def _named(values: list[str | None], languages: list[str], right: float) -> np.ndarray:
    """Log-probability of each named language given each true one; a missing or unknown name is no evidence."""
    out = np.zeros((len(values), len(languages)))
    for i, value in enumerate(values):
        if value in languages[:-1]:
            out[i] = np.log((1 - right) / max(1, len(languages) - 1))
            out[i, languages.index(value)] = np.log(right)
    return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def identify(rows: DataFrame, model: LanguageModel, markup: bool = False) -> DataFrame:
    """id, language, probability and text_language (by the text alone) for rows with id, text, host and declared.

    host is a host name or any other source; its last two labels are the
    domain, its last one the suffix.  Null hosts share one prior.  A null,
    blank or very short text leaves the other evidence to decide; with no
    evidence at all the language is `und`, as it is for text unlike any known
    language.  Repeated rows are judged each.  With markup, tags, scripts and
    entities in the text do not count.
    """
    checkpoint_dir(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    names = model.languages

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            if markup:
                texts = pa.array([visible_text(t or "") for t in texts.to_pylist()], pa.string())
            data, cuts = batch_bytes(texts)
            scores = text_scores(shared.value, data, cuts)
            said = [re.split("[-_]", d or "")[0].lower() for d in batch.column(3).to_pylist()]
            fused = scores + _named(said, names, DECLARED_RIGHT)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), _lists(scores), _lists(fused), _lists(_softmax(scores))],
                                             ["id", "host", "scores", "fused", "p"])

    own = (rows.select(F.col("id").cast("long").alias("id"), "text", F.coalesce("host", F.lit("")).alias("host"), "declared")
           .mapInArrow(judge, "id bigint, host string, scores array<double>, fused array<double>, p array<double>").checkpoint())

    suffix = F.substring_index("host", ".", -1)
    sums = lambda level: [F.sum(F.get("p" if level == 0 else "s", i)).alias(f"s{i}") for i in range(len(names))]
    packed = F.array(*[f"s{i}" for i in range(len(names))])
    hosts = own.groupBy("host").agg(*sums(0)).select("host", F.substring_index("host", ".", -2).alias("domain"), suffix.alias("suffix"), packed.alias("s"))
    domains = hosts.groupBy("domain").agg(*sums(1)).select("domain", packed.alias("domain_s"))
    suffixes = hosts.groupBy("suffix").agg(*sums(1)).select("suffix", packed.alias("suffix_s"))
    everything = hosts.agg(*sums(1)).select(packed.alias("all_s"))
    levels = (hosts.join(domains, "domain").join(suffixes, "suffix").join(F.broadcast(everything))  # a single row
              .select(F.col("host").alias("_host"), "s", "domain_s", "suffix_s", "all_s"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the prior, from all pages down to the host, without the page itself."""
        for batch in batches:
            scores, fused, p, *levels = (_matrix(c, len(names)) for c in batch.columns[1:])
            prior = np.full(p.shape, 1 / len(names))
            for sums in levels:
                rest = np.maximum(sums - p, 0)
                prior = (rest + PRIOR_PAGES * prior) / (rest.sum(axis=1, keepdims=True) + PRIOR_PAGES)
            final = _softmax(fused + np.log(prior))
            best, by_text = final.argmax(axis=1), np.where((scores == 0).all(axis=1), len(names) - 1, scores.argmax(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([names[i] for i in best], pa.string()), pa.array(final.max(axis=1)),
                                              pa.array([names[i] for i in by_text], pa.string())], ["id", "language", "probability", "text_language"])

    judged = own.join(sized(levels), F.col("host") == F.col("_host")).select("id", "scores", "fused", "p", "all_s", "suffix_s", "domain_s", "s")
    return judged.mapInArrow(decide, "id bigint, language string, probability double, text_language string")


def identify_pages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Languages of web pages with page_id, url and html; see identify."""
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    declared = F.regexp_extract(F.regexp_extract("html", r"(?i)<html\b[^>]*+", 0), r"(?i)\slang\s*+=\s*+[\"']?([A-Za-z_-]+)", 1)
    return identify(pages.select(F.col("page_id").alias("id"), F.col("html").alias("text"), F.lower(host).alias("host"), declared.alias("declared")), model, True)


def identify_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Languages of documents with doc_id, text and source, which stands for the host; see identify."""
    return identify(docs.select(F.col("doc_id").alias("id"), "text", F.col("source").alias("host"), F.lit(None).cast("string").alias("declared")), model)
