"""Helpers that the training-data operators share: stored intermediates, row keys, text batches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate once to the cluster's shared folder and read it from there.

    Later steps neither recompute it nor depend on the executors that made
    it, and the optimizer knows its size.
    """
    path = work_path(df.sparkSession, name)
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup, "false")
    conf.set(cleanup, "true")  # nothing reads the shuffled rows again, and they may take more disk than the result
    try:
        df.write.parquet(path)
    finally:
        conf.set(cleanup, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key of a document's id and whole text that is never null; only repeated rows share it."""
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.xxhash64(F.lit(1), text, doc_id).alias("b"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; null is empty."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``most`` bytes, so that long texts do not add up."""
    for batch in batches:
        average = max(1, batch.column(column).nbytes // max(1, batch.num_rows))
        step = max(1, most // average)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def hashed_lists(rows: DataFrame, key: str, order: list[str], item: Column, separator: str) -> DataFrame:
    """One row (key, sha256) for each key: the hash of its items, joined in order.

    Items pass one by one, so a list of any length takes little memory; null
    items are empty.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (row for batch in slices(batches, "item")
                 for row in zip(batch.column("key").to_pylist(), utf8(batch, "item")))
        between = separator.encode()

        def hashes() -> Iterator[tuple]:
            for value, members in groupby(items, key=lambda row: row[0]):
                digest = hashlib.sha256(next(members)[1])
                for _, one in members:
                    digest.update(between)
                    digest.update(one)
                yield value, digest.hexdigest()

        found = hashes()
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*some)], ["key", "sha256"])

    kind = rows.schema[key].dataType.simpleString()
    places = [f"order{i}" for i in range(len(order))]
    return (rows.select(F.col(key).alias("key"), *(F.col(c).alias(p) for c, p in zip(order, places)),
                        item.cast("string").alias("item"))
            .repartition("key").sortWithinPartitions("key", *places).select("key", "item")
            .mapInArrow(work, f"key {kind}, sha256 string").withColumnRenamed("key", key))
