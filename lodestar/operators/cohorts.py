"""Cohort building blocks: per-key age spines and cumulative measures over age.

All of these work on aggregated rows (one row per cohort group and age), so
the windows they use partition by the cohort group and stay small however
large the event log is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def age_spine(groups: DataFrame, horizon: int, age_col: str = "age") -> DataFrame:
    """Every group row repeated for ages 0 .. horizon-1 (explode of a sequence, no join)."""
    return groups.withColumn(age_col, F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))


def fill_spine(spine: DataFrame, measures: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Attach measures to a spine, with 0 where a key has no measure row.

    Implemented as a union and one aggregation instead of an outer join, so
    NULL keys group together and only one shuffle is needed.
    """
    zero_cols = [F.lit(0).cast(measures.schema[s].dataType).alias(s) for s in sums]
    spine_rows = spine.select(*keys, *[c for c in spine.columns if c not in keys], *zero_cols)
    extra = [c for c in spine.columns if c not in keys]
    measure_rows = measures.select(
        *keys, *[F.lit(None).cast(spine.schema[c].dataType).alias(c) for c in extra], *sums)
    unioned = spine_rows.unionByName(measure_rows)
    return unioned.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in extra], *[F.sum(s).alias(s) for s in sums])


def running_total(df: DataFrame, partition: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` over ``order`` within each partition."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value).over(w))
