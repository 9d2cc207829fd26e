import random

from wagelake.operators.components import connected_components


def groups(spark, edges):
    table = spark.createDataFrame(edges, "x long, y long")
    return {r.node: r.component for r in connected_components(table).collect()}


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    found = groups(spark, list(zip(order, order[1:])))
    assert len(found) == 300 and set(found.values()) == {0}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(900, 900), (5, 5), (None, 3), (7, None)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    assert groups(spark, edges) == {x: find(x) for x in root}


def test_no_edges(spark):
    assert groups(spark, []) == {}
