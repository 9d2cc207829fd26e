import numpy as np
from pyspark.sql import functions as F

from wagelake.llm import neighbor_graph
from wagelake.llm.neighbor_graph import nearest


def exact(ids, data, queries, count):
    out = {}
    for q in queries:
        score = data @ data[ids.index(q)]
        order = sorted((i for i in range(len(ids)) if ids[i] != q), key=lambda i: (-score[i], ids[i]))[:count]
        out[q] = [ids[i] for i in order]
    return out


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbor_graph, "BUCKET_VECTORS", 512)
    rng = np.random.default_rng(1)
    data = rng.normal(size=(3000, 24))
    data /= np.linalg.norm(data, axis=1)[:, None]
    table = spark.createDataFrame([(i, row, 1) for i, row in enumerate(data.tolist())], "vec_id long, embedding array<double>, node int").repartition(4)
    rows = nearest(table, F.col("id") % 20 == 0).collect()
    expected = exact(list(range(3000)), data, range(0, 3000, 20), 20)
    found = {q: [r.vec_id for r in sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)] for q in expected}
    assert all(len(f) == 20 for f in found.values())
    assert np.mean([len(set(found[q]) & set(expected[q])) / 20 for q in expected]) >= 0.95
    assert all(abs(r.score - data[r.query_id] @ data[r.vec_id]) < 1e-12 for r in rows)


def test_equal_and_unusable_vectors(spark):
    same = [(i, [1.0, 2.0]) for i in range(40)]
    odd = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [float("nan"), 1.0]), (104, [float("inf"), 1.0]), (105, [None, 1.0]), (None, [1.0, 1.0]), (106, [1.0]),
           (7, [1.0, 2.0])]
    table = spark.createDataFrame(same + odd + [(60, [3.0, 3.0]), (80, [-1.0, 0.5])], "vec_id long, embedding array<double>")
    rows = nearest(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect()
    of = lambda q: [r.vec_id for r in rows if r.query_id == q]
    assert of(0) == [60, *range(1, 20)] and of(20) == [60, *range(19)] and of(60) == list(range(20)) and of(80) == list(range(20))
    assert {r.query_id for r in rows} == {0, 20, 60, 80}
    assert nearest(table.limit(0), F.col("id") % 20 == 0).count() == 0
    assert nearest(table.where("vec_id = 80"), F.col("id") % 20 == 0).count() == 0
