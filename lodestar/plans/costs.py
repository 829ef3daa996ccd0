"""Advertising spend: merge daily spend loads into one current cost per day and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import lower_trim
from lodestar.operators.upsert import current_rows, upsert
from lodestar.session import work_path
from lodestar.sources.tables import read_table


def _prepare_loads(loads: DataFrame) -> DataFrame:
    return loads.select("dt", lower_trim("channel").alias("channel"), "costs", "loaded_at",
                        F.lit(False).alias("restated"))


def _reduce_loads(rows: DataFrame) -> DataFrame:
    """Latest load wins; a pair is restated once two different load times were seen."""
    latest = F.max(F.struct("loaded_at", "costs"))
    return rows.groupBy("dt", "channel").agg(
        latest.getField("costs").alias("costs"),
        latest.getField("loaded_at").alias("loaded_at"),
        (F.bool_or("restated") | (F.count_distinct("loaded_at") > 1)).alias("restated"))


def merge_costs(loads: DataFrame, path: str) -> None:
    """Merge spend loads into the current cost table at ``path``, in any batches and any order."""
    upsert(_reduce_loads(_prepare_loads(loads)), path, ["dt", "channel"], _reduce_loads)


def ad_costs_upsert(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Merge the stored spend loads into the current cost table and return it."""
    path = state_dir or work_path(spark, "ad_costs_current")
    merge_costs(read_table(spark, tables, "ad_costs"), path)
    return current_rows(spark, path).select(
        "dt", "channel", "costs", F.col("loaded_at").cast("timestamp").alias("loaded_at"), "restated")
