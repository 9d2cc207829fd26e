"""Joins with keys that are hot on either side or on both equal plain joins."""

from collections import Counter

import pytest

from wagelake.operators import joins

# Rows made up for the test: id 1 is hot on both sides, 2 on the left, 3 on the right, 4 and 5 lack a partner; null is hot on both.
LEFT = {1: 120, 2: 90, 3: 2, 4: 70, 6: 1, None: 40}
RIGHT = {1: 80, 2: 1, 3: 95, 5: 60, 6: 2, None: 30}


def rows(counts):
    return [(k, i // 2) for k, n in counts.items() for i in range(n)]  # each row twice


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_equals_plain_join(spark, how, null_safe):
    left = spark.createDataFrame(rows(LEFT), "id long, `n.x` int").repartition(3)
    right = spark.createDataFrame(rows(RIGHT), "id long, m int").repartition(2)
    spark.conf.set(joins.HOT_KEY_ROWS_CONF, "10")
    try:
        found = Counter(map(tuple, joins.keyed_join(left, right, ["id"], how, null_safe).collect()))
    finally:
        spark.conf.unset(joins.HOT_KEY_ROWS_CONF)
    other = right.withColumnRenamed("id", "other")
    same = left["id"].eqNullSafe(other["other"]) if null_safe else left["id"] == other["other"]
    assert found == Counter(map(tuple, left.join(other, same, how).drop("other").collect()))


def test_pieces_bound_rows_and_matches():
    for left, right in ((10 ** 10, 0), (10 ** 10, 5000), (10 ** 6, 10 ** 6), (10 ** 9, 10 ** 9), (1, 10 ** 9), (5000, 10 ** 7)):
        a, b = joins._pieces(left, right, 2_000_000)
        assert left / a <= 2_000_000 and right / b <= 2_000_000 and left * right / (a * b) <= 200_000_000
