"""Fingerprints, versioned snapshots, diffs, strict CSV reading and recorded training runs."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators.linear import LinearModel
from lodestar.plans.lifecycle import (blue_green_from, canary_from, data_diff_from, data_fingerprint_from,
                                      multiset_diff_from, read_snapshot, snapshot_from, train_pipeline)
from lodestar.plans.wells import FEATURES, LABEL
from lodestar.sources.csv import read_csv_checked
from lodestar.sources.tables import read_table

SCHEMA = "id long, name string, amount decimal(10,2)"


def test_fingerprint_laws(spark):
    rows = [(1, "а", 1.5), (2, None, 2.0), (3, "c", None)]
    base = spark.createDataFrame([(a, b, None if c is None else __import__("decimal").Decimal(str(c))) for a, b, c in rows], SCHEMA)
    fp = data_fingerprint_from(base).first()
    assert fp["rows"] == 3 and fp["columns"] == 3
    assert data_fingerprint_from(base.repartition(5).orderBy(F.desc("id"))).first()["checksum"] == fp["checksum"]
    assert data_fingerprint_from(base.union(base.limit(1))).first()["checksum"] != fp["checksum"]
    changed = base.withColumn("name", F.when(F.col("id") == 2, F.lit("")).otherwise(F.col("name")))
    assert data_fingerprint_from(changed).first()["checksum"] != fp["checksum"]   # NULL differs from ''


def test_snapshot_skips_unchanged_and_reads_back(spark, sf0001, scratch):
    root = os.path.join(scratch, "store", "app_orders")
    orders = read_table(spark, sf0001, "app_orders")
    first = snapshot_from(orders, root).collect()
    second = snapshot_from(orders, root).collect()
    assert [(r["version"], r["is_new"]) for r in first] == [(1, True)]
    assert [(r["version"], r["is_new"]) for r in second] == [(1, False)]
    third = snapshot_from(orders.limit(5), root).orderBy("version").collect()
    assert [(r["version"], r["is_new"]) for r in third] == [(1, False), (2, True)]
    back = read_snapshot(spark, root, 1)
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_keyed_and_multiset_diff(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", None)], SCHEMA)
    import decimal
    new = spark.createDataFrame([(2, "b", None), (3, "C", decimal.Decimal("1.00")), (4, "d", None)], SCHEMA)
    got = {r["id"]: (r["change"], r["changed_columns"]) for r in data_diff_from(old, new, ["id"]).collect()}
    assert got == {1: ("removed", []), 3: ("changed", ["amount", "name"]), 4: ("added", [])}
    dup = old.union(old.limit(1))
    assert multiset_diff_from(old, dup).count() == 1


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


CSV_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("value", T.DoubleType())])


def test_csv_reads_typed_rows_with_cyrillic_and_nulls(spark, scratch):
    path = os.path.join(scratch, "ok", "part.csv")
    _write(path, "id,name,value\n1,Невоград,2.5\n2,,\n2,,\n")
    rows = read_csv_checked(spark, os.path.dirname(path), CSV_SCHEMA).collect()
    assert [(r["id"], r["name"], r["value"]) for r in rows] == [(1, "Невоград", 2.5), (2, None, None), (2, None, None)]


@pytest.mark.parametrize("text", [
    "id,name,value\n1,a,2.5\n2,b\n",             # too few fields
    "id,name,value\n1,a,2.5,9\n",                # too many fields
    "id,name,value\n1,a,not-a-number\n",         # value that is not a number
    "id,title,value\n1,a,2.5\n",                 # header names differ
])
def test_csv_fails_on_malformed_input(spark, scratch, text):
    path = os.path.join(scratch, "bad", "part.csv")
    _write(path, text)
    with pytest.raises(Exception):
        read_csv_checked(spark, os.path.dirname(path), CSV_SCHEMA).collect()


def test_training_run_is_reproducible(spark, sf0001, scratch):
    wells = read_table(spark, sf0001, "wells")
    params = {"lam": 1.0, "l1_ratio": 0.0, "salt": "split", "test_share": 0.2, "folds": 5}
    root = os.path.join(scratch, "registry")
    a = train_pipeline(wells, FEATURES, LABEL, params, root).first()
    b = train_pipeline(wells.repartition(3), FEATURES, LABEL, params, root).first()
    assert a["run_id"] == b["run_id"] and a["model_version"] == b["model_version"] == 1
    c = train_pipeline(wells, FEATURES, LABEL, {**params, "lam": 2.0}, root).first()
    assert c["run_id"] != a["run_id"] and c["model_version"] == 2
    assert a["test_rmse"] > 0 and a["data_rows"] > 0


def _level(value):
    """A model that predicts the same for every row."""
    return LinearModel(("x",), value, (0.0,))


@pytest.mark.parametrize("candidate, decision", [(1.0, "promote"), (1.019, "promote"), (1.03, "rollback")])
def test_canary_compares_both_shares_of_the_traffic(spark, candidate, decision):
    rows = spark.range(1000).select("id", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    none, half, every = canary_from(rows, "id", "y", _level(1.0), _level(candidate), [0.0, 0.5, 1.0]).orderBy("share").collect()
    assert (none["n_candidate"], none["decision"]) == (0, "inconclusive")
    assert (every["n_stable"], every["decision"]) == (0, "inconclusive")
    assert half["n_stable"] + half["n_candidate"] == 1000 and 400 < half["n_candidate"] < 600
    assert (half["mae_stable"], half["mae_candidate"], half["decision"]) == (1.0, pytest.approx(candidate), decision)


def test_blue_green_switches_only_if_no_segment_gets_worse(spark):
    rows = spark.createDataFrame([("a", 0.0, 2.0), ("a", 0.0, 4.0), ("b", 0.0, 1.0), (None, 0.0, 9.0)],
                                 "kind string, x double, y double")
    found = {r["segment"]: r for r in blue_green_from(rows, "y", _level(1.0), _level(3.0), F.col("kind")).collect()}
    assert {k: (r["n"], r["mae_blue"], r["mae_green"], r["worse"]) for k, r in found.items()} == {
        "a": (2, 2.0, 1.0, False), "b": (1, 0.0, 2.0, True), None: (3, pytest.approx(4 / 3), pytest.approx(4 / 3), False)}
    assert {(r["disagreement"], r["switch"]) for r in found.values()} == {(2.0, False)}
    better = blue_green_from(rows.where("kind = 'a'"), "y", _level(1.0), _level(3.0), F.col("kind"))
    assert [r["switch"] for r in better.collect()] == [True, True]
