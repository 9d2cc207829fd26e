import random

import numpy as np

from wagelake.llm.suffix_dedup import remove_repeated_passages, sort_suffixes


def by_hand(rows, length):
    """Plain version: a dictionary of every string of `length` bytes in order."""
    seen, out = {}, {}
    for key, text in sorted((k, (t or "").encode()) for k, t in rows):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen.setdefault(text[i:i + length], (key, i)) != (key, i):
                gone[i:i + length] = b"\x01" * length
        spans = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        out[key] = (len(text), spans, bytes(b for b, x in zip(text, gone) if not x))
    return out


def test_suffix_order_is_lexicographic():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[500:900] = data[1500:1900]
    data[2000:2300] = 97
    starts = np.arange(0, 2800)
    order, new = sort_suffixes(np.concatenate([data, np.zeros(8, np.uint8)]), starts, 100)
    strings = [data[s:s + 100].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert list(new) == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]


def test_matches_plain_version(spark):
    rng = random.Random(5)
    words = [" ".join(rng.choice(["the", "on", "ärger", "ring", "x"]) + str(rng.randrange(40)) for _ in range(30)) for _ in range(12)]
    rows = [(i, "\n".join(rng.choice(words)[rng.randrange(9):] for _ in range(rng.randrange(5)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "a" * 3000), (203, "b" + "a" * 500), (204, words[0] * 400), (205, rows[3][1]), (206, "ab" * 400)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in rows], "doc_id long, text string, bucket string").repartition(5)
    got = {r.id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeated_passages(docs).collect()}
    assert got == by_hand(rows, 100)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).count() == 0
    text = "no id, so it is neither searched nor changed " * 5
    rows = spark.createDataFrame([(None, text), (1, text[:90]), (7, text[:120]), (7, text[:120])], "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove_repeated_passages(rows).collect()) == sorted([len(text), 90, 120, 120])
