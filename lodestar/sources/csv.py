"""Strict CSV reading under a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Typed rows of comma-separated text with a header.

    The header must name the schema's columns in order (``enforceSchema``
    off), every line must have exactly the schema's fields and every value
    must parse (``FAILFAST``); otherwise reading fails instead of producing
    partial or shifted rows.  An empty cell is NULL.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("columnPruning", False)  # else lines are checked only as far as columns are read
            .option("sep", sep).option("nullValue", "").option("encoding", "UTF-8")
            .csv(path))
