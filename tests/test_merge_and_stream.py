"""Current-state merges are order-independent and idempotent; streaming jobs resume from checkpoints."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodestar.operators.upsert import current_rows, upsert
from lodestar.plans.costs import merge_costs
from lodestar.sources.tables import read_table, table_path
from lodestar.streaming.jobs import (app_hourly_sessions_stream, delivery_orders_stream_merge, feed_daily_group_stream,
                                     feed_events_stream_ingest)
from tests.oracle import duck


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_cost_upsert_order_independent(spark, sf0001, scratch):
    loads = read_table(spark, sf0001, "ad_costs")
    one, many = os.path.join(scratch, "one"), os.path.join(scratch, "many")
    merge_costs(loads, one)
    late, early = loads.filter(F.col("loaded_at") >= "2024-08-01"), loads.filter(F.col("loaded_at") < "2024-08-01")
    for part in (late, early, early):
        merge_costs(part, many)
    assert _rows(current_rows(spark, one)) == _rows(current_rows(spark, many))
    assert current_rows(spark, one).filter("restated").count() > 0


def _land_in_chunks(spark, sf, name, folder, chunks, order_col):
    """Write a table as several Parquet files in ``order_col`` order, as a feed would deliver it."""
    table = pq.read_table(table_path(sf, name)).sort_by(order_col)
    os.makedirs(folder, exist_ok=True)
    size = (table.num_rows + chunks - 1) // chunks
    for i in range(chunks):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_feed_ingest_resumes_after_stop(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    all_files = os.path.join(scratch, "all")
    _land_in_chunks(spark, sf0001, "feed_events", all_files, 4, "received_at")
    os.makedirs(landing)
    files = sorted(os.listdir(all_files))
    state = os.path.join(scratch, "state")
    for f in files[:2]:
        os.link(os.path.join(all_files, f), os.path.join(landing, f))
    first = feed_events_stream_ingest(spark, sf0001, state_dir=state, source=landing, max_files=1).count()
    for f in files[2:]:
        os.link(os.path.join(all_files, f), os.path.join(landing, f))
    final = feed_events_stream_ingest(spark, sf0001, state_dir=state, source=landing, max_files=1)
    expected = duck(sf0001).execute("SELECT count(DISTINCT event_id) FROM feed_events").fetchone()[0]
    assert first < expected
    assert final.count() == expected and final.select("event_id").distinct().count() == expected


def test_daily_groups_absorb_late_events_across_restarts(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    _land_in_chunks(spark, sf0001, "feed_events", landing, 3, "received_at")
    state = os.path.join(scratch, "state")
    feed_daily_group_stream(spark, sf0001, state_dir=state, source=landing, max_files=2)
    again = feed_daily_group_stream(spark, sf0001, state_dir=state, source=landing, max_files=2)
    want = duck(sf0001).execute("""
        SELECT CAST(ts AS DATE), upper(trim(test_group)), count(*), count(DISTINCT user_id),
               count(*) FILTER (WHERE event = 'view')
        FROM (SELECT DISTINCT ON (event_id) * FROM feed_events) GROUP BY ALL""").fetchall()
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in again.collect()}
    assert got == {(w[0], w[1]): (w[2], w[3], w[4]) for w in want}


@pytest.mark.parametrize("order", ["stored", "reversed", "shuffled"])
@pytest.mark.parametrize("job,name", [(app_hourly_sessions_stream, "app_visits"),
                                      (feed_daily_group_stream, "feed_events"),
                                      (feed_events_stream_ingest, "feed_events")])
def test_streams_keep_every_row_in_any_order(spark, sf0001, scratch, job, name, order):
    """Three files, one per batch, with a restart after the first two."""
    whole = pq.read_table(table_path(sf0001, name))
    rows = np.arange(whole.num_rows)
    rows = {"stored": rows, "reversed": rows[::-1], "shuffled": np.random.default_rng(1).permutation(rows)}[order]
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    os.makedirs(landing)
    for i, part in enumerate(np.array_split(rows, 3)):
        pq.write_table(whole.take(part), os.path.join(landing, f"part-{i}.parquet"))
        if i:
            out = job(spark, sf0001, state_dir=state, source=landing, max_files=1)
    assert _rows(out) == _rows(job(spark, sf0001))


def test_storage_stays_bounded_and_only_touched_buckets_are_written(spark, scratch):
    path = os.path.join(scratch, "counts")

    def merge(rows):
        upsert(spark.createDataFrame(rows, "k long, v long"), path, ["k"], lambda r: r.groupBy("k").agg(F.max("v").alias("v")), 8)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    merge([(k, 0) for k in range(50)])
    for i in range(12):
        before = files()
        merge([(i % 5, i), (i % 5, -1)])
        assert len(files() - before) == 1 and len(files()) == len(before)
    merge([(0, 1), (None, 7)])
    assert sorted(map(tuple, current_rows(spark, path).where("k < 5").collect())) == [(0, 10), (1, 11), (2, 7), (3, 8), (4, 9)]
    assert current_rows(spark, path).count() == 51


def test_a_new_table_takes_reduced_rows_as_they_are(spark, scratch):
    path, reduced = os.path.join(scratch, "counts"), []

    def highest(rows):
        reduced.append(rows)
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    for rows in ([(1, 5), (2, 1), (None, 3)], [(1, 4), (2, 2), (None, 4)]):
        upsert(spark.createDataFrame(rows, "k long, v long"), path, ["k"], highest, reduced=True)
    assert len(reduced) == 1
    assert sorted(map(tuple, current_rows(spark, path).collect()), key=str) == [(1, 5), (2, 2), (None, 4)]
