import random
import re

import pytest

from wagelake.llm import decontaminate
from wagelake.llm.decontaminate import Weights, build_index, contaminated, wand


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeioklmnrst") for _ in range(rng.randrange(2, 6))) for _ in range(n)) + "."


def test_wand_equals_full_scoring():
    rng = random.Random(1)
    items = [(i, [rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(1, 12))], ["z"]) for i in range(200)]
    index = build_index(items, 3, Weights(200, 7.0, {w: sum(w in q + a for _, q, a in items) for w in "abcdefghijklmnopz"}))
    for _ in range(100):
        terms = rng.sample(range(len(index.words)), 6)
        scores: dict[int, float] = {}
        for t in terms:
            for item, share in index.postings[t]:
                scores[item] = scores.get(item, 0.0) + share
        blocks = set(index.block_of.tolist())
        assert [i for i, _ in wand(index, terms, blocks, 0.5)] == sorted(i for i, s in scores.items() if s >= 0.5)


@pytest.mark.parametrize("index_bytes", [1 << 20, 3000])
def test_finds_planted_items_only(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", index_bytes)
    rng = random.Random(2)
    items = [(i, f"{sentence(rng, 25)} {sentence(rng, 8)}") for i in range(60)]
    texts, expected = [], set()
    for i in range(150):
        parts = [sentence(rng, rng.randrange(5, 90)) for _ in range(rng.randrange(1, 8))]
        if i % 5 == 0:
            item = rng.choice(items)
            parts.insert(rng.randrange(len(parts) + 1), item[1].upper() if i % 2 else item[1])
            expected.add((i, item[0]))
        elif i % 5 == 1:  # the question alone is no leak
            parts.append(re.split(r"(?<=\.) ", rng.choice(items)[1])[0])
        texts.append((i, " ".join(parts)))
    texts += [(900, None), (901, ""), (None, items[0][1]), (902, items[3][1]), (902, items[3][1])]
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in texts], "doc_id long, text string, score double")
    tests = spark.createDataFrame([*items, (70, None), (71, ""), (None, "nothing")], "item_id long, text string")
    rows = contaminated(docs, tests).collect()
    assert len(rows) == len(expected) + 1 and {(r.id, r.item_id) for r in rows} == expected | {(902, 3)}
    assert contaminated(docs.limit(0), tests).count() == 0 and contaminated(docs, tests.limit(0)).count() == 0
    pairs = spark.createDataFrame([(1, "of what is it made", "it is made of brick")], "item_id long, question string, answer string")
    assert contaminated(spark.createDataFrame([(5, "Of what is it made? It is made of brick!")], "doc_id long, text string"), pairs).count() == 1


def test_question_and_answer_stand_together(spark):
    rng = random.Random(3)
    question = sentence(rng, 25)
    items = spark.createDataFrame([(1, question, "Zeus"), (2, sentence(rng, 30), "Hera")], "item_id long, question string, answer string")
    texts = [f"{sentence(rng, 40)} {question} {sentence(rng, 3000)} Zeus."]
    texts += [f"{sentence(rng, n)} {question} The answer is: Zeus. {sentence(rng, 50)}" for n in range(1, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id for r in contaminated(docs, items).collect()} == set(range(1, 40))


def test_other_items_change_no_match(spark, monkeypatch):
    """Neither a very long item, nor the number of indexes that the items fill."""
    rng = random.Random(4)
    pairs = [(i, sentence(rng, 12), sentence(rng, 3)) for i in range(30)]
    texts = [f"{sentence(rng, 30)} {q} {sentence(rng, gap)} {a} {sentence(rng, 2000)}" for gap, (_, q, a) in zip((1, 5, 20, 300, 1500), pairs)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    schema = "item_id long, question string, answer string"
    alone = contaminated(docs, spark.createDataFrame(pairs, schema)).collect()
    assert {(r.id, r.item_id) for r in alone} == {(0, 0), (1, 1), (2, 2)}
    more = contaminated(docs, spark.createDataFrame([*pairs, (99, sentence(rng, 2000), "Hera")], schema))
    assert {(r.id, r.item_id) for r in more.collect()} == {(0, 0), (1, 1), (2, 2)}
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 300)
    assert {r.id: round(r.score, 6) for r in contaminated(docs, spark.createDataFrame(pairs, schema)).collect()} == {r.id: round(r.score, 6) for r in alone}
