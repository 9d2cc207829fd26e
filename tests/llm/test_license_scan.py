import random
import re

from wagelake.llm.license_scan import license_labels, scan_licenses

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
    places = [(i, label) for phrase, label in BASE.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_names_match_plain_version(spark):
    rng = random.Random(4)
    parts = ["GNU", "general", "Public", "license", "Apache", "CC", "BY", "mit", "é", "x_1", "\n", "-", "version 3", "GNU General Public License", "CC-BY", "MIT license"]
    texts = [rng.choice([" ", ", "]).join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(200)]
    texts += [None, "", "license", "İ mİt license 𝒳y", "apache license " * 3000]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, words string, places int")
    got = {r.doc_id: tuple(r)[1:6] for r in license_labels(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_statements_need_key_phrase_and_most_words(spark):
    texts = {
        1: "Permission is hereby granted, free of charge, to any person obtaining a copy of that software",
        2: "Permission is hereby granted, free of cost, to any person obtaining a copy of this software",
        3: "Licensed under the Apache License, Version 2.0.",
        4: "free of charge to any person who asks",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_labels(docs).collect()}
    assert [rows[i].labels for i in (1, 2, 3, 4)] == ["mit", "", "apache,apache-2.0", ""]
    assert 0.8 < rows[1].score < 1 and rows[2].score < 0.8 and rows[3].score == 1
    assert [p.start for p in scan_licenses(docs).where("doc_id = 1").first().places] == [0]
    assert license_labels(docs.limit(0)).count() == 0
