import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lodestar.operators.pairs import pair_counts
from lodestar.operators.ranking import graded


@pytest.mark.parametrize("part", [200, 3])
def test_pairs_match_brute_force_with_long_baskets_and_a_common_item(spark, part):
    draw = random.Random(2)
    names = ["Ä", "z", "é", "common", *(f"i{n}" for n in range(30))]
    baskets = {b: {i: draw.random() < 0.5 for i in draw.sample(names, draw.randint(1, 5))} | {"common": True} for b in range(40)}
    baskets[99] = {name: True for name in names}
    rows = [(b, i, w) for b, items in baskets.items() for i, w in items.items()]
    rows += [(3, "common", False), (3, None, True), (7, "common", None)]  # repeats change nothing
    found = pair_counts(spark.createDataFrame(rows, "b int, i string, w boolean"), ["b"], "i", "w", part=part)
    both, won, single, own = Counter(), Counter(), Counter(), Counter()
    for items in baskets.values():
        single.update(list(items))
        own.update(i for i in items if items[i])
        for a, b in combinations(sorted(items), 2):
            both[a, b] += 1
            won[a, b] += items[a] and items[b]
    got = {(r.item_a, r.item_b): (r.baskets, r.marked, r.baskets_a, r.marked_a, r.baskets_b, r.marked_b)
           for r in found.collect()}
    assert got == {(a, b): (n, won[a, b], single[a], own[a], single[b], own[b]) for (a, b), n in both.items()}
    assert found.count() == len(both)


@pytest.mark.parametrize("ranges", [1, 7])
def test_grades_with_nine_tenths_ties(spark, ranges):
    draw = random.Random(6)
    rows = [(i, draw.choice([5] * 18 + [1, 9]), draw.choice([None, 2.5, -1.0])) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, n int, x double")
    found = graded(df, {"low": -F.col("n"), "high": F.col("n"), "part": F.col("x")}, 5, ranges)
    known = [r[2] for r in rows if r[2] is not None]
    for r in found.collect():
        assert r.high == 1 + 5 * sum(n < r.n for _, n, _ in rows) // 300
        assert r.low == 1 + 5 * sum(n > r.n for _, n, _ in rows) // 300
        assert r.part == (None if r.x is None else 1 + 5 * sum(x < r.x for x in known) // len(known))


def test_grades_without_rows(spark):
    df = spark.createDataFrame([], "k int, n int")
    assert graded(df, {"g": F.col("n")}, 5).columns == ["k", "n", "g"]
    assert graded(df, {"g": F.col("n")}, 5).count() == 0
