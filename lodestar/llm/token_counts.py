"""Token counts of documents, kept in a table so that a text is tokenized once per tokenizer version."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.packing import default_tokenizer
from lodestar.llm.rows import slices, utf8
from lodestar.llm.tokens import drops_space, encoder, version_digest
from lodestar.session import path_exists, work_path
from lodestar.sources.tables import read_table

MAX_TOKENS = 2048
_SCHEMA = "tokenizer string, content binary, n_tokens long"


def _normal(text: str, any_space: bool) -> Column:
    """Texts that surely have the same count become equal: null is empty, and space is space where it is ignored."""
    whole = F.coalesce(text, F.lit(""))
    return F.translate(whole, "\t\n\x0b\x0c\r", "     ") if any_space else whole


def token_counts(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, n_bytes, n_tokens), without special tokens.

    ``cache`` is a table folder on shared storage, made if absent.  Texts are
    looked up by the digest of their normalised content and of the tokenizer
    version; only distinct texts not found are tokenized, and their counts
    are appended.  Two runs at once may both append a text; its count is the
    same and is read once.
    """
    spark = docs.sparkSession
    version = version_digest(tokenizer)
    with open(tokenizer, encoding="utf-8") as file:
        normal = _normal("text", drops_space(file.read()))
    content = F.unhex(F.sha2(normal.cast("binary"), 256)).alias("content")
    encode = encoder(spark, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes = [len(ids) // 4 for ids in encode().encode(utf8(batch))]
            yield pa.RecordBatch.from_arrays([pa.array([version] * len(sizes), pa.string()), batch.column("content"),
                                              pa.array(sizes, pa.int64())], ["tokenizer", "content", "n_tokens"])

    missing = docs.select(content, F.col("text"))
    if path_exists(spark, cache):
        missing = missing.join(_read(spark, cache, version), "content", "left_anti")
    missing.dropDuplicates(["content"]).mapInArrow(count, _SCHEMA).write.mode("append").parquet(cache)
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), content
                       ).join(_read(spark, cache, version), "content").drop("content")


def _read(spark: SparkSession, cache: str, version: str) -> DataFrame:
    counts = spark.read.schema(_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def document_tokens(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they pass a context of 2048."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), default_tokenizer(),
                          cache or work_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
