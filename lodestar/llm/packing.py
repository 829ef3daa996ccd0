"""Harmonic packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.rows import slices, stored, utf8
from lodestar.llm.tokens import TextEncoder, encoder
from lodestar.session import work_path
from lodestar.sources.tables import read_table

CAPACITY = 4096
# A piece that fills its slot but for this share is not cut.
MOST_WASTE = 1 / 16

_PIECE = ("start long, length long, doc_tokens long, ids_crc32 long, per_sequence int, part int, place long, "
          "ids binary")


def slots(length: int, capacity: int = CAPACITY) -> int:
    """How many pieces of this length share a sequence; large numbers are cut to five binary digits."""
    most = capacity // length
    low = max(0, most.bit_length() - 5)
    return most >> low << low


def cuts(length: int, capacity: int = CAPACITY) -> Iterator[int]:
    """Piece lengths of a document: whole sequences, then few pieces that nearly fill a 1/k of one."""
    yield from [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        most = capacity // rest
        if rest * most >= capacity * (1 - MOST_WASTE) or most >= 1 / MOST_WASTE:
            yield rest
            return
        yield capacity // (most + 1)
        rest -= capacity // (most + 1)


def _pieces(batches: Iterator[pa.RecordBatch], encode: Callable[[], TextEncoder], end: bytes,
            capacity: int) -> Iterator[pa.RecordBatch]:
    part, filled = TaskContext.get().partitionId(), Counter()
    for batch in slices(batches, most=4_000_000):
        rows, columns = [], []
        for row, ids in enumerate(encode().encode(utf8(batch))):
            ids += end
            start = 0
            for length in cuts(len(ids) // 4, capacity):
                piece = ids[4 * start:4 * (start + length)]
                share = slots(length, capacity)
                rows.append(row)
                columns.append((start, length, len(ids) // 4, zlib.crc32(piece), share, part, filled[share], piece))
                filled[share] += 1
                start += length
        values = list(zip(*columns)) or [[]] * 8
        kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int32())), *map(pa.array, values, kinds)],
            ["doc_id", *(field.split()[0] for field in _PIECE.split(", "))])


def _fill(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack the few pieces left over, longest first, each into the first sequence with room."""
    tables = [b for b in batches if b.num_rows]
    if not tables:
        return
    table = pa.Table.from_batches(tables).sort_by([("length", "descending")]).combine_chunks()
    used: list[int] = []
    at = []
    for length in table["length"].to_pylist():
        place = next((i for i, u in enumerate(used) if u + length <= capacity), len(used))
        if place == len(used):
            used.append(0)
        at.append((place, used[place]))
        used[place] += length
    sequence, offset = zip(*at)
    first = table["sequence_id"][0].as_py()
    table = table.set_column(table.schema.names.index("sequence_id"), "sequence_id",
                             pa.array([first + s for s in sequence], pa.int64()))
    yield from table.append_column("offset", pa.array(offset, pa.int64())).to_batches()


def packed(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of the tokenized documents (doc_id, text) and their places in sequences.

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens (with the end id), ids_crc32, ids (little-endian unsigned
    32-bit), sequence_id and offset.

    A document is cut into whole sequences and a few pieces of about 1/k of
    one.  A sequence takes exactly k pieces of class k, so a piece's rank in
    its class fixes its sequence: tasks tokenize and rank their own pieces,
    and the counts of the tasks before shift the ranks.  The incomplete last
    sequence of each class is filled anew together with the others; these
    pieces are limited by the capacity, not by the data.  Null and empty
    texts consist of the end id.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    encode, end = encoder(spark, tokenizer), end_id.to_bytes(4, "little")
    path = work_path(spark, "token-pieces")
    schema = f"doc_id {kind}, {_PIECE}"
    (docs.select("doc_id", "text").mapInArrow(lambda b: _pieces(b, encode, end, capacity), schema)
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.schema(schema).parquet(path)

    before = Window.partitionBy("per_sequence").orderBy("part")
    counts = pieces.groupBy("per_sequence", "part").agg(F.count("*").alias("n"))
    shifts = stored(counts.select("per_sequence", "part", (F.sum("n").over(before) - F.col("n")).alias("shift")),
                    "class-shifts")
    # One row per class: a number that depends on the capacity alone.
    classes = counts.groupBy("per_sequence").agg(F.expr("sum(n) div per_sequence").alias("full"))
    classes = classes.select("per_sequence", "full", (F.sum("full").over(Window.orderBy("per_sequence")) -
                                                      F.col("full")).alias("first"))
    all_full = classes.agg(F.coalesce(F.sum("full"), F.lit(0)).alias("all_full"))
    ranked = (pieces.join(shifts, ["per_sequence", "part"]).join(F.broadcast(classes), "per_sequence")
              .crossJoin(F.broadcast(all_full)).withColumn("rank", F.col("shift") + F.col("place"))
              .withColumn("in_full", F.expr("rank < full * per_sequence")))
    columns = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids", "sequence_id"]
    full = ranked.where("in_full").withColumn("sequence_id", F.expr("first + rank div per_sequence"))
    earlier = Window.partitionBy("sequence_id").orderBy("rank")
    full = full.select(*columns, (F.sum("length").over(earlier) - F.col("length")).alias("offset"))
    left = ranked.where("not in_full").withColumn("sequence_id", F.col("all_full")).select(*columns).repartition(1)
    left = left.mapInArrow(lambda b: _fill(b, capacity), full.schema)
    return full.union(left)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Packing plan of all documents: each piece's place, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    return packed(docs, tokenizer or default_tokenizer(), end_id=2).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
