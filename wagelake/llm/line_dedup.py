"""Drops lines that recur across documents, with their variable fields generalised.

Lines go down a tree of fixed depth: by their number of words, then by their
leading words, where a word with a digit stands for any other.  A leaf holds
the lines that agree so far.  Lines that differ in one word agree in one of
their halves, so only lines with a half that recurs in its leaf are looked at.
Within a leaf, lines are grouped into templates:

- A line without fields is its own template, word for word, and so is one
  with too few other words beside its fields.
- Words with a digit, such as numbers, dates and ids, are fields.
- One more word may vary, such as the name that ends a dated line: a place
  behind the leading words where the lines of the leaf agree in all else, but
  hardly two texts have the same word.  Lines without a digit need more other
  words for that, since short sentences differ in one word by chance.

A template that recurs in many different texts is boilerplate: it stays where
it stands first and goes everywhere else.  Copies of a whole text count once,
so lines that only they share are left to document-level deduplication.
Lines without a letter are layout or data and stay.

Lines are passed on as hashes; texts move once, when they are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.packing import sized
from wagelake.session import checkpoint_dir
from wagelake.sources.landing import quoted

FIELD = "<*>"
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"  # tries each word once, so that very long lines take time in proportion
LEADING = 3            # words that choose the leaf, besides the number of words
MIN_WORDS = 4          # shorter lines say too little to have fields
MIN_LITERALS = 1 / 2   # share of literal words that makes a template
MIN_BEHIND = 1 / 3     # the same behind the leading words, which many different lines share
MIN_PLAIN = 6          # literal words that a template without a digit has beside its field
OPEN = "array<struct<template:bigint,word:bigint>>"


def _masked(text: Column) -> Column:
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, VARIABLE, FIELD)).otherwise(text)


def _enough_literals(words: Column, more_fields: int) -> Column:
    """True if enough words of a line are no fields, were there so many more of them."""
    behind = F.slice(words, LEADING + 1, F.size(words))

    def share(part: Column) -> Column:
        return (F.size(F.filter(part, lambda w: w != FIELD)) - more_fields) / F.size(part)

    return (F.size(words) >= MIN_WORDS) & (share(words) >= MIN_LITERALS) & (share(behind) >= MIN_BEHIND)


def _middle(words: Column) -> Column:
    return F.ceil(F.size(words) / 2).cast("int")


def _half(leaf: str, words: Column, second: bool) -> Column:
    """A hash of one half of a line and its leaf."""
    part = F.slice(words, _middle(words) + 1, F.size(words)) if second else F.slice(words, 1, _middle(words))
    return F.xxhash64(leaf, F.lit(second), part)


def _opened(words: Column) -> Column:
    """For each literal word behind the leading ones: a hash of the line without it, and one of the word."""
    hashes = F.transform(words, lambda w, i: F.struct(i.alias("i"), (w == FIELD).alias("field"), F.xxhash64(i, w).alias("h")))
    whole = F.aggregate(hashes, F.lit(0).cast("bigint"), lambda x, w: x.bitwiseXOR(w.h))
    state = F.transform(F.array(F.struct(hashes.alias("words"), whole.alias("whole"))), lambda line: F.transform(
        F.filter(line.words, lambda w: (w.i >= LEADING) & ~w.field),
        lambda w: F.struct(F.xxhash64(w.i, line.whole.bitwiseXOR(w.h)).alias("template"), w.h.alias("word"))))
    return state[0].cast(OPEN)


def parsed_lines(docs: DataFrame, id_col: str, text_col: str, min_places: int) -> DataFrame:
    """id, place (from 0), digest (of the text), leaf, template, and opened: templates with one more field.

    Lines without a half that stands in min_places lines of their leaf are left out: no template of theirs can recur so often.
    """
    texts = docs.select(quoted(id_col).cast("bigint").alias("id"), F.xxhash64(quoted(text_col)).alias("digest"),
                        F.split(quoted(text_col), "\n").alias("lines")).where("id is not null")
    lines = (texts.select("id", "digest", F.posexplode("lines").alias("place", "line"))
             .select("id", "digest", "place", F.trim("line").alias("line")).where(F.col("line").rlike(r"\p{L}")))
    lines = lines.select("id", "digest", "place", "line", F.split(_masked(F.col("line")), " ").alias("words"))
    leaf = F.xxhash64(F.size("words"), F.slice("words", 1, LEADING))
    lines = lines.select("id", "digest", "place", "line", "words", leaf.alias("leaf"))
    lines = lines.select("*", *[_half("leaf", F.col("words"), second).alias(name) for name, second in (("first", False), ("second", True))])

    halves = (lines.select(F.explode(F.array("first", "second")).alias("half")).groupBy("half").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_places).select("half").checkpoint())
    for name in ("first", "second"):
        known = sized(halves.select(F.col("half").alias(f"_{name}")))
        lines = lines.join(known, F.col(name) == F.col(f"_{name}"), "left")
    lines = lines.where("_first IS NOT NULL OR _second IS NOT NULL")

    words = F.col("words")
    has_field = F.array_contains(words, FIELD)
    template = F.when(has_field & _enough_literals(words, 0), F.xxhash64("leaf", "words")).otherwise(F.xxhash64("leaf", "line"))
    may_open = _enough_literals(words, 1) & (has_field | (F.size(words) > MIN_PLAIN))
    opened = F.when(may_open, _opened(words)).otherwise(F.array().cast(OPEN))
    return lines.select("id", "place", "digest", "leaf", template.alias("template"), opened.alias("opened"))


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_places: int = 10) -> DataFrame:
    """id and place (from 0) of each line whose template stands in at least min_places different texts, but for the first.

    The first line is that of the smallest id, then place.  Rows without an
    id take no part.  Lines in fewer than ten texts are mostly shared by edited
    copies alone, or so short that they recur by chance.
    """
    checkpoint_dir(docs.sparkSession)
    lines = parsed_lines(docs, id_col, text_col, min_places).checkpoint()
    own = F.array(F.struct("template", F.lit(None).cast("bigint").alias("word"))).cast(OPEN)
    found = (lines.select("id", "place", "digest", "leaf", F.explode(F.concat(own, "opened")).alias("t"))
             .select("id", "place", "digest", F.xxhash64("leaf", "t.template").alias("template"), "t.word"))
    # A template with an opened word counts if its texts hardly share a word there.
    frequent = (found.groupBy("template", "digest").agg(F.min(F.struct("id", "place")).alias("first"), F.min("word").alias("word"))
                .groupBy("template", "word").agg(F.count(F.lit(1)).alias("texts"), F.min("first").alias("first"))
                .groupBy("template").agg(F.sum("texts").alias("texts"), F.count("word").alias("words"), F.min("first").alias("first"))
                .where((F.col("texts") >= min_places) & ((F.col("words") == 0) | (2 * F.col("words") >= F.col("texts")))))
    return found.join(sized(frequent.select("template", "first")), "template").where(F.struct("id", "place") != F.col("first")).select("id", "place").distinct()


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_places: int = 10) -> DataFrame:
    """docs with text_col without its recurring lines, and n_dropped, how many those were.

    Texts without such lines are unchanged, null and empty ones included; so
    are rows without an id.  Other columns stay, whatever their names; only
    one named n_dropped is replaced.
    """
    dropped = recurring_lines(docs, id_col, text_col, min_places).groupBy("id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    rows = docs.select(quoted(id_col).cast("bigint").alias("id"), F.struct(*map(quoted, docs.columns)).alias("row")).join(dropped, "id", "left")
    rows = rows.select("row", "places", F.when(F.col("places").isNotNull(), F.split(F.col("row").getField(text_col), "\n")).alias("lines"))
    # What is kept are the runs of lines between two dropped ones.
    runs = F.transform(F.concat(F.array(F.lit(-1)), "places"), lambda at, i: F.slice(
        "lines", at + 2, F.coalesce(F.get("places", i), F.size("lines")) - at - 1))
    text = F.when(F.col("places").isNull(), F.col("row").getField(text_col)).otherwise(F.array_join(F.flatten(runs), "\n"))
    return rows.select(*[(text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns if c != "n_dropped"],
                       F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).alias("n_dropped"))
