import random

import numpy as np
import pytest
import xxhash

from wagelake.llm.simhash_dedup import linked_to, near_duplicates, simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items, near):
    root = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if near(items[i], items[j]) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


@pytest.mark.parametrize("spread", [2, 5, 20])
def test_gray_index_finds_all_links(spread):
    rng = random.Random(spread)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = list({rng.choice(base) ^ sum(1 << rng.randrange(40) for _ in range(rng.randrange(spread))) for _ in range(500)})
    found = linked_to(np.array(prints, np.uint64), np.zeros(len(prints), np.int64), 2)
    expected = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert len(set(zip(found.tolist(), expected))) == len(set(expected)) == len(set(found.tolist()))


def test_matches_plain_version(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    texts = [" ".join(word() for _ in range(n)) for n in (0, 1, 2, 3, 80, 200, 200, 300)]
    rows = []
    for i in range(150):
        words = rng.choice(texts).split(" ")
        if len(words) > 10 and rng.random() < 0.8:
            words[rng.randrange(len(words))] = word().upper()
        rows.append((3 * i + 7, " \t".join(words)))
    rows += [(1000, None), (1001, "\n"), (1002, "The  cat")]
    prints = [plain_simhash(t or "") for _, t in rows]
    root = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    expected = {k: (f"{p:016x}", rows[r][0]) for (k, _), p, r in zip(rows, prints, root)}
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, fingerprint int").repartition(3)
    assert {r.id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == expected


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two three four"), (4, "one two three four"), (4, "one two three four"), (None, "else")],
                                 "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((r.id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert simhash(b"") == 0
