"""The operators of this package on a folder of tables, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm.chat_rotation import rotate_dialogues
from wagelake.llm.chunk_dedup import remove_repeated_chunks
from wagelake.llm.content_dedup import exact_duplicates
from wagelake.llm.decontaminate import contaminated
from wagelake.llm.language_id import identify_pages, train
from wagelake.llm.license_scan import license_labels
from wagelake.llm.line_dedup import drop_recurring_lines
from wagelake.llm.merkle_manifest import build_manifest, folded_root, inclusion_proofs, proof_digest, row_digest
from wagelake.llm.neighbor_graph import nearest
from wagelake.llm.piece_tokens import encode_texts, read_model_file
from wagelake.llm.simhash_dedup import near_duplicates
from wagelake.llm.suffix_dedup import remove_repeated_passages
from wagelake.llm.whitening import fit, whiten
from wagelake.session import checkpoint_dir

PIECE_MODEL = "piece_bpe_32k.model"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The SentencePiece model at `path`, else the one in the folder that TOKENIZER_DIR names."""
    return read_model_file(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def _digests(cut: DataFrame) -> DataFrame:
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte passages that stand earlier: sizes and a digest."""
    return _digests(remove_repeated_passages(table(spark, folder, "documents")))


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without chunks that stand earlier: sizes, a digest and the cut spans."""
    cut = remove_repeated_chunks(table(spark, folder, "documents"))
    return _digests(cut.select("id", "n_bytes", "kept", "spans"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or states."""
    return license_labels(table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, with text models fitted on labelled documents."""
    model = train(table(spark, folder, "documents"))
    return identify_pages(table(spark, folder, "pages"), model).withColumnRenamed("id", "page_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, checked against the original library and by decoding."""
    return encode_texts(table(spark, folder, "documents"), piece_model(spark)).withColumnRenamed("id", "doc_id")


def chat_views(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversation as a training text from each participant's view."""
    return rotate_dialogues(table(spark, folder, "conversations"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines whose template recurs across documents."""
    return drop_recurring_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_dropped")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return near_duplicates(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest(table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for each document that it belongs to the corpus, and whether that shows a change.

    The manifest is made of the documents as they are.  Then half of them are
    presented without their line breaks, and every proof is followed to the
    root: verified tells whether it arrives there.
    """
    checkpoint_dir(spark)
    docs = table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest([*fields, F.col("text")])
    altered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    presented = F.when(altered, row_digest([*fields, F.replace("text", F.lit("\n"), F.lit(""))]))
    digests = docs.select("doc_id", "source", leaf.alias("leaf"), presented.alias("presented")).checkpoint()  # texts are read once
    proofs = inclusion_proofs(build_manifest(digests, "source", "doc_id"))
    found = proofs.withColumn("folded_root", folded_root(F.coalesce("presented", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text but for white space, and which of them stays."""
    return exact_duplicates(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 strongest uncorrelated components, a row for each component."""
    vectors = table(spark, folder, "embeddings")
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    rows = whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(F.col("id").alias("vec_id"), (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", explained[F.col("i")].alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))
