"""Cleans a corpus for training: from raw documents to tokens.

Each stage takes the documents its predecessor kept; run() writes every
stage's result as Parquet in the shared checkpoint folder and reads it back,
so a later stage never repeats an earlier one.  These folders, named corpus-*,
stay until the checkpoint folder is cleared; the result is read from the last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm.decontaminate import contaminated
from wagelake.llm.language_id import UNKNOWN, identify_documents, train
from wagelake.llm.line_dedup import drop_recurring_lines
from wagelake.llm.packing import sized
from wagelake.llm.piece_tokens import encode_texts
from wagelake.llm.queries import piece_model
from wagelake.llm.simhash_dedup import near_duplicates
from wagelake.session import checkpoint_dir
from wagelake.sources.landing import quoted

LEAST_PROBABILITY = 0.5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """docs but for those in the first column of ids; documents without an id stay."""
    checkpoint_dir(docs.sparkSession)
    ids = sized(ids.select(ids.columns[0]).distinct().checkpoint())  # measured, then joined
    return docs.join(ids, docs["doc_id"] == ids[ids.columns[0]], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts in none of them, or without text, go.

    Where no document has a language label there is nothing to go by, and all stay.
    """
    model = train(docs)
    if model.languages == [UNKNOWN]:
        return docs
    found = identify_documents(docs, model)
    # Sources share a prior, but a document needs evidence of its own to stay.
    unclear = (F.col("language") == UNKNOWN) | (F.col("text_language") == UNKNOWN) | (F.col("probability") < LEAST_PROBABILITY)
    return _without(docs, found.where(unclear))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those with nothing else go."""
    changed = drop_recurring_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return (changed.where((F.col("n_dropped") == 0) | (F.trim(F.translate("text", "\n\t\r", "   ")) != ""))
            .select(*[length.alias(c) if c == "n_chars" else quoted(c) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates; of rows with one id, one row."""
    groups = near_duplicates(docs).checkpoint()
    repeated = groups.where("id is not null").groupBy("id").count().where("count > 1").select("id")
    kept = _without(docs, groups.where("id <> component_id"))
    ids = sized(repeated.checkpoint())
    return _without(kept, repeated).unionAll(kept.join(ids, kept["doc_id"] == ids["id"], "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and tokens, with whether they match the original library and decode to the text."""
    return encode_texts(docs, piece_model(spark)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
