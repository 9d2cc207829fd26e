import random

import numpy as np

from wagelake.llm.chunk_dedup import GEAR, MASK_BITS, MIN_BYTES, chunk_ends, gear_borders, remove_repeated_chunks


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def plain_chunks(text):
    last, out = 0, []
    for i in range(len(text)):
        window = sum(int(GEAR[text[i - j]]) << j for j in range(min(16, i + 1))) & 0xFFFFFFFF
        if window >> (16 - MASK_BITS) & ((1 << MASK_BITS) - 1) == 0 and i + 1 - last >= MIN_BYTES:
            out.append((last, i + 1))
            last = i + 1
    if out and len(text) - last < MIN_BYTES:  # a short rest belongs to the chunk before it
        last = out.pop()[0]
    return out + ([(last, len(text))] if last < len(text) else [])


def test_borders_match_rolling_hash_and_resist_shifts():
    rng = random.Random(1)
    text = np.frombuffer(words(rng, 3000).encode(), np.uint8)
    assert chunk_ends(text) == [b for _, b in plain_chunks(bytes(text))]
    shifted = np.concatenate([np.frombuffer(b"some more words before it ", np.uint8), text])
    a = {bytes(x) for x in np.split(text, chunk_ends(text))}
    b = {bytes(x) for x in np.split(shifted, chunk_ends(shifted))}
    assert len(a & b) > 0.95 * len(a)
    assert len(gear_borders(np.zeros(0, np.uint8))) == 0


def test_matches_plain_version(spark):
    rng = random.Random(2)
    shared = [words(rng, 60) for _ in range(8)]
    rows = [(i, words(rng, rng.randrange(40)) + " ".join(rng.choice(shared) for _ in range(rng.randrange(4)))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, "z" * 4000), (93, rows[4][1]), (94, shared[0] * 100)]
    seen, expected = {}, {}
    for key, text in rows:
        text = (text or "").encode()
        expected[key] = b"".join(text[a:b] for a, b in plain_chunks(text)
                                 if seen.setdefault(text[a:b], (key, a)) == (key, a))
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, id int").repartition(4)
    assert {r.id: bytes(r.kept) for r in remove_repeated_chunks(docs).collect()} == expected


def test_passage_repeated_across_texts_is_cut(spark):
    rng = random.Random(3)
    passage = words(rng, 60)
    docs = spark.createDataFrame([(i, f"{words(rng, 30)} {passage} {words(rng, 30)}") for i in range(12)] + [(None, passage)],
                                 "doc_id long, text string")
    spans = {r.id: r.spans for r in remove_repeated_chunks(docs).collect()}
    assert not spans[0] and not spans[None] and all(spans[i] for i in range(1, 12))
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_exact_copies_go_whole(spark):
    rng = random.Random(4)
    texts = [words(rng, n) for n in range(1, 60)]
    docs = spark.createDataFrame([(i + 100 * k, t) for k in range(3) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    kept = {r.id: bytes(r.kept).decode() for r in remove_repeated_chunks(docs).collect()}
    assert kept == {i + 100 * k: "" if k else t for k in range(3) for i, t in enumerate(texts)}
