"""Period series: gap-free per-group series, growth and trailing means, crosstabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (totals, bounds) to every row.

    The one-row side is broadcast; it never grows with the data.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def period_spine(groups: DataFrame, group_cols: Sequence[str], bounds: DataFrame,
                 step: Column, period: str) -> DataFrame:
    """Every group with every period from ``bounds.lo`` to ``bounds.hi`` (inclusive) by ``step``."""
    return (with_scalars(groups.select(*group_cols).distinct(), bounds)
            .select(*group_cols, F.explode(F.sequence("lo", "hi", step)).alias(period)))


def trend(totals: DataFrame, group_cols: Sequence[str], period: str, value: str,
          step: Column, extra_sums: Sequence[str] = ()) -> DataFrame:
    """Gap-free series per group with growth over the previous period and a trailing 3-period mean.

    ``totals`` has one row per (group, period) with data; periods run from
    the smallest to the largest period over all groups, and a missing
    period counts 0.  growth = value / previous - 1 (NULL for the first
    period or a previous 0); trailing_mean = mean of this and up to two
    previous periods.

    ``totals`` is read once: each group's (period, values) pairs, bounded by
    the number of periods, are gathered into a map and the full period range
    is exploded and looked up, so no branch re-derives the totals.
    """
    measures = [value, *extra_sums]
    per_group = totals.groupBy(*group_cols).agg(
        F.min(period).alias("_glo"), F.max(period).alias("_ghi"),
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.struct(*measures)))).alias("_m"))
    # The global range is taken over one row per group, not over all group-period rows:
    # the groups (cities, platforms) are few, and a one-row aggregate branch would be
    # pruned differently and scan the source a second time.
    everything = Window.partitionBy()
    per_group = (per_group.withColumn("_lo", F.min("_glo").over(everything))
                 .withColumn("_hi", F.max("_ghi").over(everything)))
    series = per_group.select(*group_cols, "_m", F.explode(F.sequence("_lo", "_hi", step)).alias(period))
    filled = series.select(*group_cols, period, *[
        F.coalesce(F.element_at("_m", F.col(period)).getField(m), F.lit(0).cast(totals.schema[m].dataType)).alias(m)
        for m in measures])
    w = Window.partitionBy(*group_cols).orderBy(period)
    prev = F.lag(value).over(w)
    keys = [*group_cols, period]
    return filled.select(
        *keys, value, *extra_sums,
        F.when(prev.isNotNull() & (prev != 0), F.col(value).cast("double") / prev.cast("double") - 1).alias("growth"),
        F.avg(F.col(value).cast("double")).over(w.rowsBetween(-2, 0)).alias("trailing_mean"))


def crosstab(df: DataFrame, row: str, column: str, measure: str, values: Sequence, names: Sequence[str],
             out_type: str, total: str = "total") -> DataFrame:
    """Row-by-column table of ``sum(measure)`` for the listed column values; missing cells are 0."""
    pivoted = df.groupBy(row).pivot(column, list(values)).agg(F.sum(measure))
    zero = F.lit(0).cast(out_type)
    cells = [F.coalesce(F.col(f"`{v}`"), zero).cast(out_type).alias(n) for v, n in zip(values, names)]
    out = pivoted.select(row, *cells)
    total_expr = None
    for n in names:
        total_expr = F.col(n) if total_expr is None else total_expr + F.col(n)
    return out.withColumn(total, total_expr.cast(out_type))
