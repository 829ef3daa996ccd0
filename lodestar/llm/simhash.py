"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.links import near_fingerprints
from lodestar.llm.rows import free_name, row_key, slices, stored, utf8
from lodestar.llm.words import simhashes, window_hashes
from lodestar.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text
    with fewer words than a shingle is one shingle; one without words is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    hashes = window_hashes(words, min(shingle_words, len(words)))
    return int(simhashes(hashes, [len(hashes)])[0])


def document_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (doc_id, key, fingerprint) per document; key tells apart rows that share an id."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = pa.array([fingerprint(text, shingle_words) for text in utf8(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), prints],
                                             ["doc_id", "key", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", row_key().alias("key"))
            .mapInArrow(work, f"doc_id {kind}, key struct<a: long, b: long>, fingerprint long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Documents (doc_id, text) to (doc_id, key, fingerprint, component_id, is_first).

    Documents link when their fingerprints differ in at most ``max_bits``
    bits, found through blocks of bits on which close fingerprints agree.
    ``component_id`` is the smallest doc_id reachable over links, and
    ``is_first`` marks the row that stands for its component (repeated rows
    are marked alike).  Null and empty texts have fingerprint 0 and link to
    each other; a null doc_id never names a component that has another.
    """
    prints = stored(document_fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")
    distinct = stored(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    linked = near_fingerprints(distinct.select("fingerprint"), max_bits)
    group = F.coalesce("component", "fingerprint").alias("component")
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", group)
    grouped = stored(grouped, "grouped-fingerprints")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")
    return prints.join(named, "fingerprint").select(
        "doc_id", "key", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first.key")).alias("is_first"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: one row of each component stays, with all its columns."""
    keep = stored(near_duplicates(docs, shingle_words, max_bits).where("is_first").select("key").distinct(), "kept")
    key, place = free_name(docs, "row_key"), free_name(docs, "row_place")
    same = Window.partitionBy(key).orderBy(key)
    return (docs.withColumn(key, row_key()).withColumn(place, F.row_number().over(same)).where(F.col(place) == 1)
            .join(keep.withColumnRenamed("key", key), key, "left_semi").select(*docs.columns))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
