"""Sessions and gaps per key that stay balanced when one key is huge.

A window partitioned by user puts every event of a user in one task; if
one account holds a third of the log, that task holds a third of the log.
These operators cut each key's rows into chunks (by default one per
calendar day), reduce every chunk by itself, and join the results up where
chunks meet.  The only window over a whole key runs on those small results;
raw rows are neither stored nor joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _micros(value: Column | str) -> Column:
    return F.unix_micros(F.col(value).cast("timestamp") if isinstance(value, str) else value.cast("timestamp"))


def _numbered(rows: DataFrame, order: WindowSpec, gap_seconds: int) -> DataFrame:
    """Add ``_number``, which grows by one after every silence longer than ``gap_seconds``."""
    silent = _micros("session_start") - _micros(F.lag("session_end").over(order)) > F.lit(gap_seconds * 1_000_000)
    opened = rows.withColumn("_opens", F.coalesce(silent.cast("int"), F.lit(1)))
    return opened.withColumn("_number", F.sum("_opens").over(order)).drop("_opens")


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int, totals: dict[str, Column],
             chunk: Column | None = None) -> DataFrame:
    """(key, session_start, session_end, totals): a key's events without a silence longer than ``gap_seconds``.

    Events exactly ``gap_seconds`` apart share a session.  ``totals`` names
    values to add up over the events of a session.  ``chunk`` must not fall
    as time goes on.  Events without a time form a session without times.
    """
    chunk = F.to_date(F.col(ts)) if chunk is None else chunk
    rows = events.select(key, chunk.alias("_chunk"), F.col(ts).alias("session_start"), F.col(ts).alias("session_end"),
                         *[value.alias(name) for name, value in totals.items()])
    reduced = [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
               *[F.sum(name).alias(name) for name in totals]]
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("session_start")
    parts = _numbered(rows, in_chunk, gap_seconds).groupBy(key, "_chunk", "_number").agg(*reduced).drop("_number")
    whole = Window.partitionBy(key).orderBy("session_start")
    return _numbered(parts, whole, gap_seconds).groupBy(key, "_number").agg(*reduced).drop("_number")


def gaps(rows: DataFrame, key: str, ts: str, chunk: Column | None = None) -> DataFrame:
    """(key, gap): microseconds between consecutive rows of a key, one row fewer than the key has times."""
    chunk = F.to_date(F.col(ts)) if chunk is None else chunk
    timed = rows.where(F.col(ts).isNotNull()).select(key, chunk.alias("_chunk"), _micros(ts).alias("_at"))
    timed = timed.repartition(key, "_chunk")  # one shuffle serves both the gaps inside chunks and the chunks' ends
    before = F.lag("_at").over(Window.partitionBy(key, "_chunk").orderBy("_at"))
    ends = timed.groupBy(key, "_chunk").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk"))
    return (timed.select(key, (F.col("_at") - before).alias("gap"))
            .union(ends.select(key, (F.col("_first") - earlier).alias("gap"))).where("gap is not null"))
