"""Data versions stored part by part: a new version writes only the parts that changed.

Rows are dealt to parts by a hash of their key.  Each version has a manifest
with every part's fingerprint and the version that wrote it, so unchanged
parts are shared between versions, and two versions are compared by reading
the parts that differ and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.hashing import hash_bucket, row_hash
from lodestar.plans.lifecycle import CHECKSUM
from lodestar.session import materialize
from lodestar.sources.store import commit_version, committed_versions, replace_table, version_path

PARTS = 64


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per version and part: rows, those added, removed and changed since the version before, and whether it was written."""
    paths = [version_path(f"{root}/manifest", v) for v in committed_versions(spark, f"{root}/manifest")]
    return spark.read.parquet(*paths)


def read_data_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The rows of one version, put together from the versions that wrote its parts."""
    if version not in committed_versions(spark, f"{root}/manifest"):
        raise KeyError(f"version {version} is not stored under {root}")
    return _parts(spark, root, spark.read.parquet(version_path(f"{root}/manifest", version)).where("rows > 0")).drop("part")


def _parts(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """The rows of the listed parts; at most one folder for each part of a version is read."""
    folders = [f"{version_path(f'{root}/data', r['written_in'])}/part={r['part']}" for r in manifest.collect()]
    stored = spark.read.option("basePath", f"{root}/data").parquet(*folders) if folders else spark.read.parquet(
        version_path(f"{root}/data", committed_versions(spark, f"{root}/manifest")[0])).where("false")
    return stored.drop("v")


def store_version(df: DataFrame, key: str, root: str, parts: int = PARTS) -> int:
    """Store ``df`` (one row per ``key``) as the next version and return its number.

    Data equal to the latest version write nothing and return that one.  A
    version counts once its manifest is committed; what a crashed attempt
    wrote is replaced by the next.
    """
    spark, columns = df.sparkSession, df.columns
    rows = materialize(df.withColumn("part", hash_bucket(key, "part", parts)))
    found = rows.groupBy("part").agg(F.count("*").alias("rows"), F.sum(row_hash(columns).cast(CHECKSUM)).cast(CHECKSUM)
                                     .alias("checksum"))
    versions = committed_versions(spark, f"{root}/manifest")
    number = versions[-1] + 1 if versions else 1
    before = spark.read.parquet(version_path(f"{root}/manifest", versions[-1])).where("rows > 0") if versions else (
        found.where("false").withColumn("written_in", F.lit(0)))
    old = before.select("part", F.col("rows").alias("old_rows"), F.col("checksum").alias("old_checksum"), "written_in")
    same = F.col("rows").eqNullSafe(F.col("old_rows")) & F.col("checksum").eqNullSafe(F.col("old_checksum"))
    compared = materialize(found.join(old, "part", "full").withColumn("written", ~same))
    touched = [r["part"] for r in compared.where("written").select("part").collect()]  # at most ``parts``
    if versions and not touched:
        return versions[-1]

    changed = rows.where(F.col("part").isin(touched))
    replace_table(changed.repartition("part"), version_path(f"{root}/data", number), ["part"])
    values = F.struct(*(c for c in columns if c != key))
    new = changed.select("part", key, values.alias("new"))
    earlier = before.where(F.col("part").isin(touched))
    former = (_parts(spark, root, earlier).select("part", key, values.alias("old")) if versions else
              new.where("false").withColumnRenamed("new", "old"))
    both = former.withColumn("is_old", F.lit(True)).join(new.withColumn("is_new", F.lit(True)), ["part", key], "full")
    changes = both.groupBy("part").agg(
        F.count_if(F.col("is_old").isNull()).alias("added"), F.count_if(F.col("is_new").isNull()).alias("removed"),
        F.count_if(F.col("is_old") & F.col("is_new") & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))
    manifest = compared.join(changes, "part", "left").select(
        F.lit(number).alias("version"), "part", F.coalesce("rows", F.lit(0)).alias("rows"), "checksum",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "removed", "changed")), "written",
        F.when(F.col("written"), number).otherwise(F.col("written_in")).alias("written_in"))
    commit_version(spark, f"{root}/manifest", manifest.coalesce(1), number)
    return number
