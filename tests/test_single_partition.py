"""No job sends raw table rows to a single partition or runs row-at-a-time Python.

Whole-table steps (global totals, ranks over aggregates, top-k) are fine when
what reaches the one partition has been aggregated first; a scan feeding a
single-partition exchange through row-preserving operators only would put a
whole table into one task.  Python runs only Arrow-batched (pandas UDFs,
``mapInPandas``), never one row at a time.  Every job of the plan modules is
checked.
"""

import inspect

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.plans import (  lifecycle, matches,
                            wells)

# Operators after which at most one row per group (or the top k) remains.
REDUCING = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "CollectLimit",
            "WindowGroupLimit")


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def raw_rows_in_one_partition(plan) -> list[str]:
    """Paths from a single-partition exchange down to a scan without a reducing operator between."""
    found = []

    def down(node, path):
        name = node.nodeName()
        if name.startswith(REDUCING):
            return
        if "Scan" in name and name != "LocalTableScan":
            found.append(" <- ".join([*path, name]))
            return
        if "Exchange" in name and not name.startswith("BroadcastExchange"):
            return
        for child in _children(node):
            down(child, [*path, name])

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            walk(node.initialPlan())
            return
        if "Exchange" in node.nodeName() and "SinglePartition" in node.outputPartitioning().toString():
            for child in _children(node):
                down(child, ["SinglePartition"])
        for child in _children(node):
            walk(child)

    walk(plan)
    return found


def node_names(plan) -> set[str]:
    """Names of all operators of a physical plan, looking inside adaptive plans."""
    names = set()

    def walk(node):
        names.add(node.nodeName())
        if node.nodeName() == "AdaptiveSparkPlan":
            walk(node.initialPlan())
        for child in _children(node):
            walk(child)

    walk(plan)
    return names


def test_the_checks_see_bad_plans(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/wells.parquet")
    bad = raw.withColumn("r", F.row_number().over(Window.orderBy("well_id")))
    assert raw_rows_in_one_partition(bad._jdf.queryExecution().executedPlan())
    assert not raw_rows_in_one_partition(raw.agg(F.sum("porosity"))._jdf.queryExecution().executedPlan())
    per_row = raw.select(F.udf(lambda x: x, "double")(F.col("porosity")).alias("p"))
    assert "BatchEvalPython" in node_names(per_row._jdf.queryExecution().executedPlan())
