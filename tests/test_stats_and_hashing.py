"""Test statistics, p-values, hash buckets and arm assignment against known values."""

import pytest
from pyspark.sql import functions as F

from lodestar.functions.hashing import assign_arm, hash_bucket
from lodestar.functions.stats import chi2_p_1df, normal_p_two_sided, student_t_p_two_sided
from lodestar.plans.feed import proportion_readout_from


def test_p_values(spark):
    df = spark.createDataFrame([(2.102741, 4.0, 2.228139, 10.0), (0.0, 0.0, 0.0, 3.5)], "z double, x double, t double, df double")
    rows = df.select(normal_p_two_sided(F.col("z")).alias("pz"), chi2_p_1df(F.col("x")).alias("pc"),
                     student_t_p_two_sided(F.col("t"), F.col("df")).alias("pt")).collect()
    assert rows[0]["pz"] == pytest.approx(0.035488, abs=1e-6)
    assert rows[0]["pc"] == pytest.approx(0.045500, abs=1e-6)
    assert rows[0]["pt"] == pytest.approx(0.05, abs=1e-6)
    assert rows[1]["pz"] == pytest.approx(1.0) and rows[1]["pt"] == pytest.approx(1.0)


def test_hash_buckets_are_fixed(spark):
    rows = spark.range(4).select(hash_bucket("id", "exp1").alias("b")).orderBy(F.monotonically_increasing_id()).collect()
    assert [r["b"] for r in rows] == [5438, 7670, 8042, 2789]


def test_assignment_ignores_partitioning(spark):
    a = spark.range(2000).repartition(7).select("id", hash_bucket("id", "s").alias("b"))
    b = spark.range(2000).repartition(3, "id").select("id", hash_bucket("id", "s").alias("b"))
    def arm(df):
        return {r["id"]: r["arm"] for r in df.withColumn("arm", assign_arm(F.col("b"), [("A", 0.3), ("B", 0.7)])).collect()}

    left, right = arm(a), arm(b)
    assert left == right
    share = sum(1 for v in left.values() if v == "A") / len(left)
    assert 0.25 < share < 0.35


def test_weights_must_sum_to_one():
    with pytest.raises(ValueError):
        assign_arm(F.lit(1), [("A", 0.5), ("B", 0.4)])


def test_two_proportion_readout(spark):
    units = spark.createDataFrame([(i, "A") for i in range(1000)] + [(1000 + i, "B") for i in range(1000)],
                                  "user_id long, grp string")
    conv = spark.createDataFrame([(i,) for i in range(100)] + [(1000 + i,) for i in range(130)], "user_id long")
    r = proportion_readout_from(units, conv).first()
    assert r["z"] == pytest.approx(2.102741, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.035488, abs=1e-6)
    assert r["lift"] == pytest.approx(0.3)


def test_empty_arm_gives_null_statistics(spark):
    units = spark.createDataFrame([(1, "A"), (2, "A")], "user_id long, grp string")
    conv = spark.createDataFrame([(1,)], "user_id long")
    r = proportion_readout_from(units, conv).first()
    assert r["n_b"] == 0 and r["p_b"] is None and r["z"] is None and r["p_value"] is None
