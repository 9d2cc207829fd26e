"""Finds licence statements in texts with a positional index of rare words.

Each licence template is filed under the rarest word of its key phrase (the
highest inverse document frequency over all templates), with the place that
word has in the template.  A text's words are looked up there; each hit
gives the place where the template would start.  The template's other words
are then compared place by place, and its key phrase must stand there in
full.  All of it is column expressions on a text's own row: no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters A-Z and a-z, digits and everything beyond ASCII; the second form is for text in lower case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """Words of a licence statement; `key` must stand in it exactly, of the rest a share may differ."""

    label: str
    words: str
    key: str = ""

    @property
    def phrase(self) -> list[str]:
        return (self.key or self.words).split()

    @property
    def key_place(self) -> int:
        words, phrase = self.words.split(), self.phrase
        return next(i for i in range(len(words)) if words[i: i + len(phrase)] == phrase)


# Short names by which a licence is cited.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
# Longer statements and names of further licences.
STATEMENTS = (
    Template("agpl", "gnu affero general public license"),
    Template("all-rights-reserved", "all rights reserved"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             "with or without fee"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "free of charge to any person"),
    Template("mpl", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
)


def rare_word(template: Template, templates: tuple[Template, ...]) -> str:
    """The word of the key phrase with the highest IDF over the templates; of equals, the first in the alphabet."""
    def idf(word: str) -> float:
        return math.log(len(templates) / sum(word in t.words.split() for t in templates))
    return min(template.phrase, key=lambda w: (-idf(w), w))


def _places(words: Column, templates: tuple[Template, ...]) -> Column:
    """Every place where a template stands: its number, start and the share of its words found."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, t in enumerate(templates):
        word = rare_word(t, templates)
        postings.setdefault(word, []).append((number, t.key_place + t.phrase.index(word)))
    index = F.create_map(*[x for word, found in sorted(postings.items()) for x in (
        F.lit(word), F.array(*[F.struct(F.lit(n).alias("t"), F.lit(o).alias("o")) for n, o in found]))])
    shape = F.array(*[F.struct(F.array(*map(F.lit, t.words.split())).alias("words"), F.array(*map(F.lit, t.phrase)).alias("phrase"),
                               F.lit(t.key_place).alias("place")) for t in templates])
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda h: h.w.isin(*postings))
    starts = F.flatten(F.transform(hits, lambda h: F.transform(
        F.element_at(index, h.w), lambda p: F.struct(p.t.alias("t"), (h.i - p.o).alias("start")))))

    def judged(p: Column) -> Column:
        t = F.element_at(shape, p.t + 1)
        same = F.size(F.filter(F.transform(t.words, lambda w, i: w.eqNullSafe(F.get(words, p.start + i))), lambda x: x))
        phrase = F.slice(words, F.greatest(p.start + t.place + 1, F.lit(1)), F.size(t.phrase)) == t.phrase
        return F.struct(p.t.alias("t"), p.start.alias("start"),
                        F.when((p.start + t.place >= 0) & phrase, same / F.size(t.words)).otherwise(0.0).alias("score"))

    return F.transform(starts, judged)


def scan_licenses(docs: DataFrame, text_col: str = "text", names: tuple[Template, ...] = NAMES,
                  statements: tuple[Template, ...] = STATEMENTS, min_score: float = 0.8) -> DataFrame:
    """docs with n_words and places: label, start (word number from 0), score and is_name for each statement found.

    is_name marks templates of `names`, which match in full only; `statements`
    need their key phrase and min_score of their words in place.  Case is
    ignored for A-Z.  A null or empty text has no words and no places.
    """
    templates = names + statements
    anchors = sorted({rare_word(t, templates) for t in templates})
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.when(text.rlike("(?i)" + "|".join(anchors)), F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)))
    labels = F.array(*[F.lit(t.label) for t in templates])
    found = F.filter(F.coalesce(_places(F.col("_words"), templates), F.array()),
                     lambda p: F.when(p.t < len(names), p.score == 1).otherwise(p.score >= min_score))
    places = F.transform(found, lambda p: F.struct(F.element_at(labels, p.t + 1).alias("label"), p.start.alias("start"),
                                                   p.score.alias("score"), (p.t < len(names)).alias("is_name")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("_words", "n_words", "places")]
    return (docs.select(*kept, words.alias("_words"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
            .select(*kept, "n_words", places.alias("places")))


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each text: its licences, where their names stand, and the best match.

    Columns: doc_id, n_words, n_base (places of licence names), first_word,
    last_word (null without one), base_labels, labels and score (0 without
    any place).
    """
    found = scan_licenses(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    base = F.filter("places", lambda p: p.is_name)
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    return found.select("doc_id", "n_words", base.alias("base"), "places").select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"), F.array_max("base.start").cast("long").alias("last_word"),
        joined("base").alias("base_labels"), joined("places").alias("labels"),
        F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"))
