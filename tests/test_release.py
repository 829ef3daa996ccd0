import pytest
from pyspark.sql import functions as F

from lodestar.plans import lifecycle, release
from lodestar.plans.lifecycle import stored_models, train_pipeline
from lodestar.plans.wells import with_split
from lodestar.sources import store

SCHEMA = "well_id long, a double, extr_per_day double"


def wells(spark, slope, count=60, start=0):
    return spark.createDataFrame([(i, i % 7 + 0.5, slope * (i % 7) + i % 3) for i in range(start, start + count)], SCHEMA)


def handle(rows, number, root):
    r = release.release(rows, number, root, features=["a"])
    return r.rows, r.action, r.rmse_new is None, r.rmse_live is None, r.live_delivery


def test_deliveries_are_skipped_promoted_or_rejected(spark, scratch):
    good = wells(spark, 5.0)
    assert handle(good.union(good), 1, scratch) == (60, "promoted", False, True, 1)
    assert handle(good.repartition(5), 2, scratch) == (60, "skipped", True, True, 1)
    # Labels of the training rows alone are wrong, so the new model fails on the test rows.
    spoiled = with_split(wells(spark, 5.0, 80)).withColumn(
        "extr_per_day", F.when(F.col("is_test"), F.col("extr_per_day")).otherwise(-50.0)).select("well_id", "a", "extr_per_day")
    assert handle(spoiled, 3, scratch) == (80, "rejected", False, False, 1)
    assert handle(good, 4, scratch) == (60, "promoted", False, False, 4)  # changed back: trained again
    records = {r.delivery: r for r in release.releases(spark, scratch).collect()}
    assert records[3].weights is not None and records[2].weights is None
    assert records[1].weights == records[4].weights
    with pytest.raises(ValueError):
        release.release(good, 7, scratch, features=["a"])


def test_nothing_to_train_on(spark, scratch):
    empty = spark.createDataFrame([(1, None, 2.0)], SCHEMA)
    assert handle(empty, 1, scratch) == (0, "rejected", True, True, None)
    assert handle(wells(spark, 2.0), 2, scratch)[1] == "promoted"


def test_a_crash_before_the_commit_leaves_no_half_release(spark, scratch, monkeypatch):
    handle(wells(spark, 5.0), 1, scratch)
    write = store.write_text_file

    def crash(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(store, "write_text_file", crash)
    with pytest.raises(OSError):
        handle(wells(spark, 6.0, 90), 2, scratch)
    monkeypatch.setattr(store, "write_text_file", write)
    assert [r.delivery for r in release.releases(spark, scratch).collect()] == [1]
    # Its data are stored by now, but no release has seen them.
    assert handle(wells(spark, 6.0, 90), 2, scratch)[:2] in ((90, "promoted"), (90, "rejected"))


def test_models_of_crashed_runs_are_not_listed(spark, scratch, monkeypatch):
    params = {"lam": 0.0}
    write = lifecycle.write_text_file

    def crash(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(lifecycle, "write_text_file", crash)
    with pytest.raises(OSError):
        train_pipeline(wells(spark, 2.0), ["a"], "extr_per_day", params, scratch)
    assert stored_models(spark, scratch).count() == 0
    monkeypatch.setattr(lifecycle, "write_text_file", write)
    version = train_pipeline(wells(spark, 2.0), ["a"], "extr_per_day", params, scratch).first().model_version
    assert [r.version for r in stored_models(spark, scratch).collect()] == [version]
