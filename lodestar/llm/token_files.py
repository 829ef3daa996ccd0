"""Token-id files compressed by a static range asymmetric numeral system (rANS).

A row of a token table is a segment of consecutive documents: a table of id
frequencies, and blocks of whole documents that are coded with it
independently.  In a block, neighbouring ids belong to different lanes with
a coder state each, so a step handles all lanes at once.  Checkpoints keep
the states every few steps; from each, the ids up to the next are decoded
and compared with a checksum without the rest of the block.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.rows import slices, stored, utf8
from lodestar.llm.tokens import TextEncoder, encoder
from lodestar.session import work_path
from lodestar.sources.tables import read_table

SEGMENT_IDS = 4_000_000
BLOCK_IDS = 262_144
LANES = 1024
CHECKPOINT_STEPS = 128
PRECISION = 20  # frequencies add up to 2 ** PRECISION
_LOW = np.uint64(1 << 31)

_BLOCK = "lanes int, n_ids int, words binary, states binary, word_starts binary, checksums binary"
_SCHEMA = (f"part int, segment int, start long, doc_ids array<%s>, sizes array<int>, doc_counts array<int>, "
           f"symbols binary, frequencies binary, blocks array<struct<{_BLOCK}>>")


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their shares of 2 ** PRECISION, at least one each."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << PRECISION
    if len(symbols) > total // 2:
        raise ValueError(f"more than {total // 2} different ids in a segment")
    shares = np.maximum(1, counts * (total - len(symbols)) // counts.sum())
    shares[np.argmax(shares)] += total - shares.sum()
    return symbols.astype("<u4"), shares.astype("<u4")


def encode_block(ids: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> dict:
    """Code ids with a frequency table; the result has the fields of a block."""
    lanes = min(LANES, 1 << max(0, len(ids) // 64).bit_length())
    steps = -(-len(ids) // lanes)
    if symbols[-1] < 1 << 20:  # a table is faster than a search, and small for the ids of usual vocabularies
        places = np.zeros(int(symbols[-1]) + 1, np.int32)
        places[symbols] = np.arange(len(symbols))
        code = places[ids]
    else:
        code = np.searchsorted(symbols, ids)
    code = np.concatenate([code, np.full(steps * lanes - len(ids), np.argmax(shares))]).reshape(steps, lanes)
    share = shares.astype(np.uint64)
    begin = np.cumsum(share) - share
    others = np.uint64(1 << PRECISION) - share
    limit = share << np.uint64(63 - PRECISION)
    state = np.full(lanes, _LOW)
    words, states = [], []
    for step in range(steps - 1, -1, -1):
        now = code[step]
        full = np.flatnonzero(state >= limit[now])
        high = state[full]
        words.append(high.astype("<u4"))  # the lower half
        state[full] = high >> np.uint64(32)
        # The quotient moves up by PRECISION bits, and the remainder and the beginning are added.
        state = state + state // share[now] * others[now] + begin[now]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    words, states = words[::-1], states[::-1]
    starts = np.cumsum([0, *map(len, words)])[:-1:CHECKPOINT_STEPS]
    size = CHECKPOINT_STEPS * lanes
    sums = [zlib.crc32(ids[i:i + size].astype("<u4")) for i in range(0, len(ids), size)]
    return {"lanes": lanes, "n_ids": len(ids), "words": np.concatenate(words).tobytes(),
            "states": np.concatenate(states).astype("<u8").tobytes(), "word_starts": starts.astype("<u4").tobytes(),
            "checksums": np.array(sums, "<u4").tobytes()}


def decode_block(block: dict, symbols: np.ndarray, shares: np.ndarray, slots: np.ndarray | None = None,
                 checkpoint: int | None = None) -> np.ndarray:
    """The ids of a block, or those from one checkpoint to the next; fails if a checksum differs."""
    slots = np.repeat(np.arange(len(shares)), shares) if slots is None else slots
    share = shares.astype(np.uint64)
    begin = np.cumsum(share) - share
    lanes, size = block["lanes"], CHECKPOINT_STEPS * block["lanes"]
    words, starts = np.frombuffer(block["words"], "<u4"), np.frombuffer(block["word_starts"], "<u4")
    states = np.frombuffer(block["states"], "<u8").reshape(-1, lanes)
    sums = np.frombuffer(block["checksums"], "<u4")
    found = []
    for at in range(len(starts)) if checkpoint is None else [checkpoint]:
        n_ids = min(size, block["n_ids"] - at * size)
        code = np.empty((-(-n_ids // lanes), lanes), np.int64)
        state, place = states[at], int(starts[at])
        for step in range(len(code)):
            slot = state & np.uint64((1 << PRECISION) - 1)
            code[step] = now = slots[slot]
            state = share[now] * (state >> np.uint64(PRECISION)) + slot - begin[now]
            empty = np.flatnonzero(state < _LOW)
            state[empty] = state[empty] << np.uint64(32) | words[place:place + len(empty)]
            place += len(empty)
        ids = symbols[code.ravel()[:n_ids]]
        if zlib.crc32(ids) != sums[at]:
            raise ValueError("a block of token ids does not match its checksum")
        found.append(ids)
    return np.concatenate(found)


def _segment(doc_ids: list, texts: list[bytes]) -> dict:
    """Code whole documents in blocks with one frequency table."""
    sizes = [len(t) // 4 for t in texts]
    ids = np.frombuffer(b"".join(texts), "<u4")
    symbols, shares = frequencies(ids)
    blocks, doc_counts, start, held, n_docs = [], [], 0, 0, 0
    for place, size in enumerate(sizes):
        held, n_docs = held + size, n_docs + 1
        if held >= BLOCK_IDS or place == len(sizes) - 1:
            blocks.append(encode_block(ids[start:start + held], symbols, shares))
            doc_counts.append(n_docs)
            start, held, n_docs = start + held, 0, 0
    return {"doc_ids": doc_ids, "sizes": sizes, "doc_counts": doc_counts, "symbols": symbols.tobytes(),
            "frequencies": shares.tobytes(), "blocks": blocks}


def _write(batches: Iterator[pa.RecordBatch], encode: Callable[[], TextEncoder], end: bytes,
           schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part, number, start = TaskContext.get().partitionId(), 0, 0
    doc_ids, texts, held = [], [], 0

    def row() -> pa.RecordBatch:
        values = {"part": part, "segment": number, "start": start, **_segment(doc_ids, texts)}
        return pa.RecordBatch.from_pylist([values], schema)

    for batch in slices(batches, most=4_000_000):
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode().encode(utf8(batch))):
            doc_ids.append(doc_id)
            texts.append(ids + end)
            held += len(ids) // 4 + 1
            if held >= SEGMENT_IDS:
                yield row()
                number, start = number + 1, start + held
                doc_ids, texts, held = [], [], 0
    if texts:
        yield row()


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Tokenize documents (doc_id, text) and write them to ``path`` in ascending order of doc_id.

    ``end_id`` ends each document; null and empty texts have no other id.  A
    null doc_id comes first, and rows with equal ids are ordered by their
    text's hash.  Tasks take ranges of ids and write one segment at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = _SCHEMA % docs.schema["doc_id"].dataType.simpleString()
    arrow = to_arrow_schema(_parse_datatype_string(schema))
    encode, end = encoder(docs.sparkSession, tokenizer), end_id.to_bytes(4, "little")
    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(lambda b: _write(b, encode, end, arrow), schema).write.option("compression", "none").parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            segment = batch.slice(row, 1).to_pylist()[0]
            symbols, shares = (np.frombuffer(segment[c], "<u4") for c in ("symbols", "frequencies"))
            slots = np.repeat(np.arange(len(shares)), shares)
            place, start = 0, segment["start"]
            for block, n_docs in zip(segment["blocks"], segment["doc_counts"]):
                ids = decode_block(block, symbols, shares, slots).tobytes()
                sizes = np.array(segment["sizes"][place:place + n_docs])
                stops = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment["doc_ids"][place:place + n_docs], batch.schema.field("doc_ids").type.value_type),
                     pa.array([segment["part"]] * n_docs, pa.int32()), pa.array(start + stops - sizes, pa.int64()),
                     pa.array([ids[4 * (b - a):4 * b] for a, b in zip(sizes, stops)], pa.binary())],
                    ["doc_id", "part", "start", "ids"])
                place, start = place + n_docs, start + int(stops[-1])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: doc_id, start (ids of all documents before) and ids (unsigned 32-bit)."""
    segments = spark.read.parquet(path)
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    docs = segments.mapInArrow(_read, f"doc_id {kind}, part int, start long, ids binary")
    # One row per file that was written.
    ends = segments.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    shifts = stored(ends.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("shift")), "shifts")
    return docs.join(shifts, "part").select("doc_id", (F.col("start") + F.col("shift")).alias("start"), "ids")


def document_token_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns what is read back: places, lengths and checksums."""
    import os

    path = path or work_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
