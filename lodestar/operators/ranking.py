"""Top-n per group and whole-table ranks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import join_on_keys
from lodestar.operators.periods import with_scalars
from lodestar.session import materialize

RANK_RANGES = 128


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (a total order), numbered 1..n.

    The filter sits right on the window so Spark plans a per-partition
    group limit before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def in_ranges(df: DataFrame, order: Sequence[Column], ranges: int = RANK_RANGES) -> DataFrame:
    """``df`` with ``_range``: rows of an earlier range come first under ``order``.

    Stored once in the shared folder, because the cut points come from a sample.
    """
    return materialize(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))


def graded(df: DataFrame, values: Mapping[str, Column], grades: int, ranges: int = RANK_RANGES) -> DataFrame:
    """``df`` with a column from 1 to ``grades`` for each of ``values``: 1 + whole part of grades * lower / rows.

    ``lower`` counts the rows with a strictly lower value, so equal values
    get equal grades.  Rows are counted by value, the counts are summed up
    over ranges of values, and only the lowest value of each grade goes back
    to the rows.  A null value has a null grade.
    """
    df = materialize(df.select("*", F.struct(*(v.alias(name) for name, v in values.items())).alias("_values")))
    stacked = df.select("_values.*").unpivot([], list(values), "_name", "_value").where("_value is not null")
    counts = in_ranges(stacked.groupBy("_name", "_value").agg(F.count("*").alias("_rows")),
                       [F.col("_name"), F.col("_value")], ranges)
    # At most one row for each range and value column.
    sizes = counts.groupBy("_name", "_range").agg(F.sum("_rows").alias("_size"))
    by_range = Window.partitionBy("_name").orderBy("_range")
    sizes = sizes.select("_name", "_range", (F.sum("_size").over(by_range) - F.col("_size")).alias("_before"),
                         F.sum("_size").over(Window.partitionBy("_name")).alias("_all"))
    inside = F.sum("_rows").over(Window.partitionBy("_name", "_range").orderBy("_value")) - F.col("_rows")
    # Whole numbers, so that no rounding moves a row over a border.
    grade = F.expr(f"1 + ({grades} * (_before + _inside)) div _all").cast("int")
    lowest = (counts.withColumn("_inside", inside).join(F.broadcast(sizes), ["_name", "_range"])
              .groupBy("_name", grade.alias("grade")).agg(F.min("_value").alias("value")))
    borders = lowest.agg(*(F.collect_list(F.when(F.col("_name") == name, F.struct("value", "grade"))).alias(f"_{name}")
                           for name in values))

    def reached(name: str) -> Column:
        passed = F.filter(f"_{name}", lambda border: border["value"] <= F.col(f"_values.{name}"))
        return F.array_max(F.transform(passed, lambda border: border["grade"]))

    return with_scalars(df, borders).withColumns({name: reached(name) for name in values}).drop("_values", *(f"_{name}" for name in values))


def global_rank(df: DataFrame, key: str, descending: bool = True, tiebreak: Sequence[Column] = (),
                method: str = "rank", rank_col: str = "rank", ranges: int = RANK_RANGES) -> DataFrame:
    """``df`` with ``rank_col`` = its position under ``key`` over the whole frame.

    Equal to ``rank()`` (``method="rank"``) or ``row_number()``
    (``method="row_number"``) over a window ordered by ``key`` and
    ``tiebreak`` with no partitioning, but without sending every row through
    one task: rows are cut into ranges of that order, ranked inside each
    range, and shifted by the number of rows in the earlier ranges (one
    count per range, broadcast; at most ``ranges`` rows).  The tie-break
    takes part in the cut, so many equal keys spread over several ranges.
    Without one, ``rank`` orders the distinct keys with their counts and
    joins the ranks back.  NULL keys come last when descending and first
    when ascending, as Spark orders them.
    """
    if method not in ("rank", "row_number"):
        raise ValueError("method must be 'rank' or 'row_number'")
    order = [F.col(key).desc() if descending else F.col(key).asc(), *tiebreak]
    by_value = method == "rank" and not tiebreak
    if by_value:
        df = materialize(df)
        placed = in_ranges(df.groupBy(key).agg(F.count("*").alias("_rows")), order, ranges)
    else:
        placed = in_ranges(df.withColumn("_rows", F.lit(1)), order, ranges)
    sizes = placed.groupBy("_range").agg(F.sum("_rows").alias("_size"))
    # At most one row per range: this window and broadcast are bounded by the parameter.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range").orderBy(*order)
    if by_value:
        position = F.sum("_rows").over(local) - F.col("_rows") + 1
    else:
        position = (F.rank() if method == "rank" else F.row_number()).over(local)
    ranked = (placed.join(F.broadcast(offsets), "_range")
              .withColumn(rank_col, (F.col("_offset") + position).cast("int")).drop("_range", "_offset", "_rows"))
    return join_on_keys(df, ranked, [key]).select(*df.columns, rank_col) if by_value else ranked
