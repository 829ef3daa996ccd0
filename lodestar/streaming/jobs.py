"""Streaming jobs over the feed, app-session and delivery-order logs.

Each job reads a folder (or glob) of Parquet files as a stream, so new
files become new micro-batches, and keeps its progress in a checkpoint
under ``state_dir``.  Calling a job again with the same ``state_dir``
resumes from the checkpoint; the final tables do not depend on where a
run was stopped.

No job forgets: rows may arrive in any order and however late, because
repeats are recognized against everything seen so far, in the stream's own
state, not within a time window.  At scale that state belongs on disk
(``spark.sql.streaming.stateStore.providerClass`` of RocksDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import lower_trim
from lodestar.operators.upsert import current_rows, upsert
from lodestar.plans.app import MONITORING_ACCOUNT
from lodestar.plans.delivery import current_orders, merge_orders
from lodestar.session import work_path
from lodestar.sources.tables import stream_table, table_stream_path
from lodestar.streaming.runner import run_available


def _source(spark: SparkSession, tables: str, name: str, source: str | None, max_files: int | None) -> DataFrame:
    return stream_table(spark, source or table_stream_path(tables, name), name, max_files)


# ---------------------------------------------------------------- feed ingest

FEED_COLUMNS = ["event_id", "user_id", "ts", "received_at", "event", "post_id", "test_name", "test_group",
                "device", "event_day", "is_late", "clock_skew"]


def _counted(counts: DataFrame, keys: list[str], state_dir: str) -> DataFrame:
    """Run a streaming aggregation and keep its latest counts in a table, which is returned.

    The stream hands on each count as it rises, so the highest one is the
    latest, and a batch that is handed on twice changes nothing.  A batch
    has one row per key.
    """
    spark, path = counts.sparkSession, f"{state_dir}/counts"
    measures = [c for c in counts.columns if c not in keys]

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.max(c).alias(c) for c in measures))

    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda rows, _: upsert(rows, path, keys, latest, reduced=True))
    run_available(writer, f"{state_dir}/checkpoint")
    return current_rows(spark, path)


def with_feed_flags(events: DataFrame) -> DataFrame:
    """Events with normalized test group, event day and lateness flags."""
    received = F.col("received_at").cast("timestamp")
    late_us = F.unix_micros(received) - F.unix_micros(F.col("ts").cast("timestamp"))
    return events.select(
        "event_id", "user_id", F.col("ts").cast("timestamp").alias("ts"), received.alias("received_at"),
        "event", "post_id", "test_name", F.upper(F.trim("test_group")).alias("test_group"), "device",
        F.to_date("ts").alias("event_day"), (late_us > F.lit(3_600_000_000)).alias("is_late"),
        (F.col("ts") > F.col("received_at")).alias("clock_skew"))


def feed_events_stream_ingest(spark: SparkSession, tables: str, state_dir: str | None = None,
                              source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Add feed events to an event table that survives restarts, and return the table.

    An event id is stored once, in whatever order and however often it arrives.
    """
    state_dir = state_dir or work_path(spark, "feed_events_stream")
    events = _source(spark, tables, "feed_events", source, max_files)
    path = f"{state_dir}/events"
    new = with_feed_flags(events.dropDuplicates(["event_id"]))
    run_available(new.writeStream.format("parquet").option("path", path), f"{state_dir}/checkpoint")
    return spark.read.parquet(path).select(*FEED_COLUMNS)


# ------------------------------------------------------- feed daily groups

def feed_daily_group_stream(spark: SparkSession, tables: str, state_dir: str | None = None,
                            source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per event day and test group: distinct events, users and views, including late events."""
    state_dir = state_dir or work_path(spark, "feed_daily_group_stream")
    keys = ["event_day", "test_group", "user_id"]
    events = _source(spark, tables, "feed_events", source, max_files).select(
        "event_id", F.to_date("ts").alias("event_day"), F.upper(F.trim("test_group")).alias("test_group"), "user_id",
        (F.col("event") == "view").alias("is_view"))
    counts = events.dropDuplicates(["event_id"]).groupBy(*keys).agg(
        F.count("*").alias("events"), F.count_if("is_view").alias("views"))
    per_user = _counted(counts, keys, state_dir)
    return per_user.groupBy("event_day", "test_group").agg(
        F.sum("events").alias("events"), F.count("*").alias("users"), F.sum("views").alias("views"))


# --------------------------------------------------------- app hourly sessions

def app_hourly_sessions_stream(spark: SparkSession, tables: str, state_dir: str | None = None,
                               source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Sessions and distinct users per hour and channel, counted as sessions arrive.

    Exact repeated rows count once; the monitoring account is left out.
    """
    state_dir = state_dir or work_path(spark, "app_hourly_sessions_stream")
    visits = _source(spark, tables, "app_visits", source, max_files).filter(
        F.col("user_id") != F.lit(MONITORING_ACCOUNT))
    counts = visits.dropDuplicates().groupBy(
        F.date_trunc("hour", F.col("session_start").cast("timestamp")).alias("hour"),
        lower_trim("channel").alias("channel"), "user_id").agg(F.count("*").alias("sessions"))
    per_user = _counted(counts, ["hour", "channel", "user_id"], state_dir)
    return per_user.groupBy("hour", "channel").agg(
        F.sum("sessions").alias("sessions"), F.count("*").alias("users"))


# -------------------------------------------------------- delivery upserts

def delivery_orders_stream_merge(spark: SparkSession, tables: str, state_dir: str | None = None,
                                 source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the current-state order table up to date from the change feed read as a stream.

    Every micro-batch is merged into the table, which keeps the newest
    version of an order; so a late, older version never overwrites a newer
    one, and a batch that is merged twice changes nothing.
    """
    state_dir = state_dir or work_path(spark, "delivery_orders_stream")
    feed = _source(spark, tables, "delivery_orders", source, max_files)
    path = f"{state_dir}/orders"
    run_available(feed.writeStream.foreachBatch(lambda rows, _: merge_orders(rows, path)), f"{state_dir}/checkpoint")
    return current_orders(spark, path)
