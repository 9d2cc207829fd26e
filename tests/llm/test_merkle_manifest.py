import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagelake.llm import merkle_manifest as m


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_proofs(leaves):
    """The root over a list of digests, and each leaf's siblings from the bottom, level by level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(level[i - i % 3: i]), "".join(level[i + 1: i - i % 3 + 3])))
        level = [digest("".join(level[i: i + 3])) for i in range(0, len(level), 3)]
        at = [i // 3 for i in at]
    return level[0], paths


@pytest.mark.parametrize("levels", [1, 2, 3, 5, 8])
def test_addresses_are_a_van_emde_boas_order(levels):
    found = [m.address(d, np.arange(3 ** d), levels) for d in range(levels)]
    assert sorted(np.concatenate(found)) == list(range((3 ** levels - 1) // 2)) and found[0][0] == 0
    if levels == 8:  # the upper four levels come first, then each lower subtree as a whole
        assert max(np.concatenate(found[:4])) == 39
        below = np.concatenate([found[4][:1], found[5][:3], found[6][:9], found[7][:27]])
        assert sorted(below) == list(range(40, 80))


def expected_proofs(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], r[2]))
        trees[s] = own, *plain_proofs([r[2] for r in own])
    root, ends = plain_proofs([trees[s][1] for s in sources])
    return {(r[0], r[1], r[2], trees[s][1], root, tuple(path + end)) for s, end in zip(sources, ends) for r, path in zip(trees[s][0], trees[s][2])}


def test_matches_plain_version(spark):
    """Keys with one row, with a full block, and with three tiers' worth of blocks of which the last has one leaf."""
    rng = random.Random(3)
    sizes = {None: 4, "": 1, "a": 2187, "b": 3 * 2187 + 1, "é": 9, "z": 2188, "-": 2}
    rows = [(i, s, digest(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(5)
    manifest = m.build_manifest(frame, "source", "doc_id")
    proofs = m.inclusion_proofs(manifest)
    checked = proofs.withColumn("folded", m.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(checked) == len(rows) and all(r.folded == manifest.root for r in checked)
    assert {(r.doc_id, r.source, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in checked} == expected_proofs(rows)


def test_changed_rows_repeated_rows_and_no_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", None), (3, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    digests = docs.select("doc_id", "source", m.row_digest([docs.doc_id, docs.source, docs.text]).alias("leaf"))
    proofs = m.inclusion_proofs(m.build_manifest(digests, "source", "doc_id"))
    assert {r.doc_id: r.leaf for r in proofs.collect()} == {1: digest("1:11:a1:x"), 2: digest("1:21:a-"), 3: digest("1:3-0:")}
    folded = proofs.select((m.folded_root(F.lit(digest("1:11:a1:y")), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert len(folded) == 4 and not any(r.same for r in folded)
    single = m.build_manifest(digests.where("doc_id = 3"), "source", "doc_id")
    found = m.inclusion_proofs(single).select("*", m.proof_digest(F.col("proof")).alias("all")).first()
    assert found.leaf == found.subroot == found.root == single.root and found["all"] == digest("")
    empty = m.build_manifest(digests.limit(0), "source", "doc_id")
    assert empty.root is None and m.inclusion_proofs(empty).count() == 0
