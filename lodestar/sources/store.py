"""Parquet table storage: whole-table replacement and versioned tables.

A versioned table is a folder of immutable versions ``v=000001``, ... plus
commit markers.  Each version is written completely before its marker, so a
reader that takes committed versions never sees a half-written table, and a
writer that crashes and reruns simply rewrites its own uncommitted version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import list_dir, write_text_file

_COMMITS = "_commits"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of ``path`` (a rerun replaces, never appends)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of a versioned table, oldest first."""
    names = list_dir(spark, f"{root}/{_COMMITS}")
    return sorted(int(n) for n in names if n.isdigit())


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:06d}"


def commit_version(spark: SparkSession, root: str, df: DataFrame, version: int,
                   partition_by: list[str] | None = None) -> None:
    """Write version ``version`` in full, then mark it committed."""
    replace_table(df, version_path(root, version), partition_by)
    write_text_file(spark, f"{root}/{_COMMITS}/{version:06d}", "")
