"""Versions stored part by part read back exactly and share what did not change."""

import os

import pytest

from lodestar.plans.versions import read_data_version, store_version, version_history
from lodestar.sources import store


def accounts(spark, rows):
    return spark.createDataFrame([(k, *v) for k, v in rows.items()], "k long, a string, b double")


def rows_of(df):
    return {r.k: (r.a, r.b) for r in df.collect()}


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(root, "data")) for f in names if f.endswith(".parquet")}


def test_only_changed_parts_are_written_and_read(spark, scratch):
    first = {i: ("x" if i % 3 else None, i / 2) for i in range(200)}
    assert store_version(accounts(spark, first), "k", scratch, 8) == 1
    before = files(scratch)
    assert store_version(accounts(spark, first).repartition(7), "k", scratch, 8) == 1 and files(scratch) == before
    second = first | {5: (None, 2.5)}  # one value becomes NULL
    assert store_version(accounts(spark, second), "k", scratch, 8) == 2
    assert len(files(scratch) - before) == 1
    changed = version_history(spark, scratch).where("version = 2 and written").collect()
    assert [(r.added, r.removed, r.changed) for r in changed] == [(0, 0, 1)]
    third = {k: v for k, v in second.items() if k < 3} | {900: ("new", None)}
    assert store_version(accounts(spark, third), "k", scratch, 8) == 3
    for version, rows in enumerate((first, second, third), 1):
        assert rows_of(read_data_version(spark, scratch, version)) == rows
    totals = version_history(spark, scratch).where("version = 3").groupBy().sum("rows", "added", "removed", "changed").first()
    assert tuple(totals) == (4, 1, 197, 0)


def test_everything_removed_and_added_again(spark, scratch):
    some = {1: ("a", 1.0), 2: ("b", None)}
    for version, rows in enumerate((some, {}, some), 1):
        assert store_version(accounts(spark, rows), "k", scratch, 4) == version
    assert [rows_of(read_data_version(spark, scratch, v)) for v in (1, 2, 3)] == [some, {}, some]


def test_a_crash_before_the_commit_leaves_the_versions_as_they_were(spark, scratch, monkeypatch):
    store_version(accounts(spark, {1: ("a", 1.0)}), "k", scratch, 4)
    write = store.write_text_file

    def crash(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(store, "write_text_file", crash)
    with pytest.raises(OSError):
        store_version(accounts(spark, {1: ("b", 1.0), 7: ("c", 0.0)}), "k", scratch, 4)
    monkeypatch.setattr(store, "write_text_file", write)
    assert rows_of(read_data_version(spark, scratch, 1)) == {1: ("a", 1.0)}
    with pytest.raises(KeyError):
        read_data_version(spark, scratch, 2)
    assert store_version(accounts(spark, {1: ("z", 1.0)}), "k", scratch, 4) == 2
    assert rows_of(read_data_version(spark, scratch, 2)) == {1: ("z", 1.0)}
