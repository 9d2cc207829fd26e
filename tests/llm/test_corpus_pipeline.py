"""All stages on a small corpus made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, run

WORDS = {"en": "the and with over house river stone under light from they water".split(),
         "de": "der und über schön straße nicht größe haus wald aber durch wasser".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id int, _places int, `a.b` string"
FOOTER = "Printed for all members of the club"


def words(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and benchmark, and the ids that each stage is to drop."""
    rng = random.Random(1)
    rows = {i: (words(rng, lang, 80) + (f"\n{FOOTER}" if i % 3 == 0 else ""), lang) for i in range(80) for lang in [("en", "de")[i % 2]]}
    item = f"{words(rng, 'en', 30)}. {words(rng, 'en', 8)}."
    rows |= {100: (rows[4][0], "en"), 101: (f"{words(rng, 'en', 40)} {item} {words(rng, 'en', 40)}", "en"), 102: (None, "en"), 103: ("", None),
             104: ("0x9f!%$&/ 7781 @@ ^^ ~~ 5512" * 9, None), 105: (FOOTER, "en")}
    table = [(k, t, lang, "s", len(t or ""), 1, 2, "x") for k, (t, lang) in rows.items()]
    table += [table[7], table[7], (None, words(rng, "en", 80), "en", None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def test_each_stage_drops_what_it_should(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"language": {102, 103, 104}, "lines": {105}, "near duplicates": {100}, "benchmark": {101}}
    left = [*rows, 7, 7, None]
    for name, stage in STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        left = [i for i in left if i not in gone[name]]
        if name == "near duplicates":
            left = list(dict.fromkeys(left))
        assert out.columns == docs.columns
        assert sorted((r.doc_id for r in out.collect()), key=str) == sorted(left, key=str), name
        docs = out
    texts = {r.doc_id: r for r in docs.collect()}
    assert FOOTER in texts[0].text and not any(FOOTER in r.text for i, r in texts.items() if i != 0)
    assert texts[3].n_chars == len(texts[3].text) and texts[3]["a.b"] == "x" and texts[1].text == rows[1][0]


def test_without_labels_or_documents(spark, corpus, tmp_path):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, folder).count() == docs.count()
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    if "TOKENIZER_DIR" in os.environ:
        assert run(spark, str(tmp_path)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_run_gives_tokens(spark, corpus):
    rows = run(spark, corpus[0]).collect()
    assert len(rows) == 81 and {r.doc_id for r in rows} == {*range(80), None}
