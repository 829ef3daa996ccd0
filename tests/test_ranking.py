"""Whole-table ranks by value ranges against a single unpartitioned window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.operators.ranking import global_rank, in_ranges


def _rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Few distinct values so that ties cross range boundaries; some NULLs.
        v = None if rnd.random() < 0.05 else rnd.choice([float(rnd.randint(0, 30)), rnd.random() * 1000])
        rows.append((i, v))
    rows += [(n, 7.0), (n + 1, 7.0), (n + 2, None)]
    return rows


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("method", ["rank", "row_number"])
def test_global_rank_matches_single_window(spark, descending, method):
    df = spark.createDataFrame(_rows(3000, 7), "id long, v double")
    order = F.col("v").desc() if descending else F.col("v").asc()
    fn = F.rank() if method == "rank" else F.row_number()
    expected = df.withColumn("want", fn.over(Window.orderBy(order, F.col("id").asc())))
    got = global_rank(df, "v", descending=descending, tiebreak=[F.col("id").asc()], method=method, ranges=16)
    joined = got.join(expected, "id").filter(F.col("rank") != F.col("want"))
    assert joined.count() == 0
    assert got.count() == df.count()


def test_global_rank_on_decimal_and_empty(spark):
    df = spark.createDataFrame([(1, "10.50"), (2, "10.50"), (3, "9.99"), (4, None)], "id int, s string") \
        .select("id", F.col("s").cast("decimal(18,2)").alias("amount"))
    got = {r["id"]: r["rank"] for r in global_rank(df, "amount").collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}
    assert global_rank(df.filter(F.lit(False)), "amount").count() == 0


def test_many_equal_keys_spread_over_ranges(spark):
    df = spark.range(10_000).select("id", F.when(F.col("id") < 9000, 1).otherwise(F.col("id")).alias("v"))
    order = [F.col("v").desc(), F.col("id").asc()]
    assert max(r["count"] for r in in_ranges(df, order, 16).groupBy("_range").count().collect()) < 2000
    got = global_rank(df, "v", tiebreak=order[1:], method="row_number", ranges=16)
    assert got.where(F.col("rank") != F.when(F.col("id") < 9000, F.col("id") + 1001).otherwise(10_000 - F.col("id"))).isEmpty()
    ties = global_rank(df, "v", ranges=16)
    assert ties.count() == 10_000
    assert ties.where(F.col("rank") != F.when(F.col("id") < 9000, 1001).otherwise(10_000 - F.col("id"))).isEmpty()
