"""Stable hashing for experiment arms, data splits and data fingerprints.

Buckets depend only on the salt and the key, never on row order or
partitioning, so reruns and retries always give the same assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import col_of

BUCKETS = 10_000


def md5_prefix_int(text: Column, hex_digits: int = 8) -> Column:
    """Integer value of the first ``hex_digits`` hex digits of md5(text) (UTF-8)."""
    return F.conv(F.substring(F.md5(text), 1, hex_digits), 16, 10).cast("long")


def hash_bucket(key: str | Column, salt: str, buckets: int = BUCKETS) -> Column:
    """md5 of ``salt + ':' + key`` as an integer, modulo ``buckets``."""
    text = F.concat(F.lit(salt + ":"), col_of(key).cast("string"))
    return (md5_prefix_int(text) % F.lit(buckets)).cast("int")


def assign_arm(bucket: Column, weights: Sequence[tuple[str, float]], buckets: int = BUCKETS) -> Column:
    """Arm by consecutive bucket ranges: cumulative shares c_prev <= bucket/buckets < c."""
    total = sum(w for _, w in weights)
    if abs(total - 1.0) > 1e-9:
        raise ValueError(f"weights must sum to 1, got {total}")
    expr = None
    upper = 0.0
    for name, weight in weights:
        upper += weight
        limit = round(upper * buckets)
        cond = bucket < F.lit(limit)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(weights[-1][0]))


def row_encoding(columns: Sequence[str]) -> Column:
    """Length-prefixed text of every column, NULL as '-1:', so that no two rows collide by concatenation."""
    parts = []
    for name in columns:
        text = F.col(name).cast("string")
        parts.append(F.when(text.isNull(), F.lit("-1:"))
                     .otherwise(F.concat(F.char_length(text).cast("string"), F.lit(":"), text)))
    return F.concat(*parts) if parts else F.lit("")


def row_hash(columns: Sequence[str]) -> Column:
    """Integer value of the first 15 hex digits of md5 of the row encoding."""
    return md5_prefix_int(row_encoding(columns), 15)
