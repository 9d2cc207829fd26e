import hashlib
import random
import re

import pytest

from wagelake.llm.content_dedup import exact_duplicates


def plain_version(rows):
    """One pass over all rows: (id, keep_id, group_size, text_sha256), sorted, and the rows that stay."""
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), key is None, key or 0, key))
    out = []
    for text, members in groups.items():
        keep = min(members)[3]
        out += [(m[3], keep, len(members), hashlib.sha256(text.encode()).hexdigest()) for m in members]
    return sorted(out, key=str), len(groups)


def rows_for_test():
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab c\né　") for _ in range(rng.randrange(12))) for _ in range(150)]
    rows = [(i, rng.choice(texts)) for i in range(700)]
    rows += [(None, "ab c"), (None, None), (800, ""), (801, None), (802, " \t\x0b\x0c\r\n"), (803, "x" * 300_000), (804, "x " * 300_000)]
    return rows + [(5, rows[5][1]), (5, rows[5][1]), (900, " "), (901, "\u0085")]


@pytest.mark.parametrize("table_bytes", [96 << 20, 12_000])
def test_matches_plain_version(spark, table_bytes):
    """Also with tables so small that most texts are dealt again several times."""
    rows = rows_for_test()
    docs = spark.createDataFrame([(k, t, k) for k, t in rows], "doc_id long, text string, part long").repartition(5)
    found = exact_duplicates(docs, table_bytes=table_bytes).collect()
    expected, groups = plain_version(rows)
    assert sorted(((r.id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == groups and all(r.id == r.keep_id for r in kept)


def test_frequent_text_and_no_rows(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "if(id % 3 = 0, 'the same  text', concat('text ', id)) text").repartition(7)
    found = exact_duplicates(docs, table_bytes=30_000)
    assert found.where("kept").count() == 5000 - 1667 + 1
    assert {(r.keep_id, r.group_size) for r in found.where("id % 3 = 0").collect()} == {(0, 1667)}
    assert exact_duplicates(docs.limit(0)).count() == 0
