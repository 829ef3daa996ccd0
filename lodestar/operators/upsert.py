"""Keyed Parquet tables kept up to date by merging batches of changes into them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import path_exists

Reducer = Callable[[DataFrame], DataFrame]
# Folders of a table; a merge rewrites those that its keys fall into.
BUCKETS = 16


def upsert(changes: DataFrame, path: str, keys: Sequence[str], reduce: Reducer, buckets: int = BUCKETS,
           reduced: bool = False) -> None:
    """Merge rows into the table at ``path``, which is partitioned by a hash of ``keys``.

    ``reduce`` turns any rows into one per key.  It must not depend on their
    order and must be idempotent (a maximum, a latest version), so that
    batches may come in any order and be merged again after a failure.  Only
    the buckets with changes are read and written.  ``buckets`` stays the
    same for the life of a table; take about its size over 128 MB.
    ``reduced`` says that ``changes`` hold one row per key already, so that
    a new table takes them as they are.
    """
    spark = changes.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        if buckets > 1:
            touched = changes.select(bucket.alias("bucket")).distinct().collect()  # at most ``buckets``
            stored = stored.where(F.col("bucket").isin([r[0] for r in touched]))
        changes, reduced = stored.drop("bucket").unionByName(changes), False
    rows = changes if reduced else reduce(changes)
    (rows.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table kept by ``upsert``."""
    return spark.read.parquet(path).drop("bucket")
