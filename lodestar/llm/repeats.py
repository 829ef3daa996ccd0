"""Removes passages that stand twice anywhere in a corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.rows import slices, stored, utf8
from lodestar.sources.tables import read_table

# A passage of this many bytes that stands anywhere else is a repeat.
LENGTH = 200
# Bytes that a gram holds; the smallest gram of a stretch marks it.
GRAM = 8
# Bytes of text that are hashed at once; longer texts are cut into overlapping pieces.
PIECE = 2_000_000

_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(factor: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count, factor, np.uint64)))


@cache
def _rising_and_falling(most: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_FACTOR, most), _powers(pow(_FACTOR, -1, 1 << 64), most)


class Stretches:
    """Hashes of any stretches of a text, from sums over its bytes."""

    def __init__(self, text: np.ndarray):
        rising, self.falling = _rising_and_falling(1 << max(22, len(text).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[text] * rising[:len(text)], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        h = (self.sums[stops] - self.sums[starts]) * self.falling[starts]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def marks(text: np.ndarray, span: int) -> np.ndarray:
    """For each place, where the smallest gram of the next ``span`` places begins (the first of equal ones)."""
    grams = np.zeros(len(text), np.uint64)
    padded = np.concatenate([text, np.zeros(GRAM + 7, np.uint8)])
    for shift in range(8):
        part = grams[shift::8]
        part[:] = padded[shift:shift + 8 * len(part)].view("<u8")
    grams *= np.uint64(0xC4CEB9FE1A85EC53)
    grams >>= np.uint64(32)
    grams *= np.uint64(_FACTOR)
    grams &= np.uint64(0xFFFFFFFF00000000)
    grams |= np.arange(len(text), dtype=np.uint64)
    width = 1
    while width < span and len(grams):
        step = min(width, span - width)
        grams = np.minimum(grams[:-step], grams[step:])
        width += step
    return (grams & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of about PIECE bytes: the bytes, each text's number and start in them, and its place there.

    A long text comes in pieces of which every passage with the same mark is in one.
    """
    some: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), PIECE):
            piece = text[max(0, start - 1):start + PIECE + 2 * length]
            some.append((number, max(0, start - 1), piece))
            size += len(piece)
            if size >= PIECE:
                yield _joined(some)
                some, size = [], 0
    if some:
        yield _joined(some)


def _joined(some: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    numbers, places, texts = zip(*some)
    sizes = np.array([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.array(numbers), np.cumsum(sizes) - sizes, np.array(places)


def marked_runs(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with the same mark: text number, start and stop of the bytes, core and whole hash.

    Passages are all stretches of ``length`` bytes.  Equal passages have
    equal marks at equal places, and all passages of a run hold its core, so
    without an equal core elsewhere none of them is repeated, and with an
    equal whole all are.
    """
    span = length // 2
    found = []
    for text, numbers, starts, places in _pieces(texts, length):
        stops = np.append(starts[1:], len(text))
        mark = marks(text, span)
        counts = np.maximum(stops - starts - length + 1, 0)
        piece = np.repeat(np.arange(len(starts)), counts)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[piece]
        new = np.flatnonzero((np.diff(mark[at], prepend=-1) != 0) | (np.diff(piece, prepend=-1) != 0))
        last = at[np.append(new[1:], len(at)) - 1] if len(at) else at
        first, piece = at[new], piece[new]
        # Runs that begin on the first byte of a later piece belong to the piece before, as do those past the end.
        inside = first - starts[piece]
        own = ((places[piece] == 0) | (inside > 0)) & (inside <= PIECE - (places[piece] == 0))
        first, last, piece = first[own], last[own], piece[own]
        hashed, core = Stretches(text), mark[first]
        whole = hashed.hashes(first, last + length) + (core - first).astype(np.uint64) * np.uint64(_FACTOR)
        move = places[piece] - starts[piece]
        found.append((numbers[piece], first + move, last + length + move,
                      hashed.hashes(core, core + length - span + 1), whole))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=2 * PIECE):
        number, start, stop, core, whole = marked_runs(utf8(batch), length)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(number)), pa.array(start), pa.array(stop),
             pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], ["doc", "start", "stop", "core", "whole"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the asked runs of each text."""
    for batch in slices(batches):
        texts, runs = utf8(batch), batch.column("runs").to_pylist()
        rows = [(run["core"], run["whole"], text[run["start"]:run["stop"]]) for text, r in zip(texts, runs) for run in r]
        core, whole, cut = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(core, pa.int64()), pa.array(whole, pa.int64()),
                                          pa.array(cut, pa.binary())], ["core", "whole", "bytes"])


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sorted by core, different runs (whole, bytes) to the stretches (from, to) of them that other runs hold too."""
    from lodestar.llm.links import runs

    for table in runs(batches, ["core"]):
        texts = table["bytes"].to_pylist()
        sizes = np.array([len(t) for t in texts], np.int64)
        starts, counts = np.cumsum(sizes) - sizes, sizes - length + 1
        row = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = starts[row] + within
        hashes = Stretches(np.frombuffer(b"".join(texts), np.uint8)).hashes(at, at + length)
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(hashes), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        hit = np.flatnonzero(again)
        new = (np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0)
        first = hit[new]
        last = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
        yield pa.RecordBatch.from_arrays(
            [table["whole"].combine_chunks().take(pa.array(row[first])), pa.array(within[first]),
             pa.array(within[last] + length)], ["whole", "from", "to"])


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents (doc, text) to (doc, spans) for those with repeats; doc identifies an id and text.

    ``spans`` are (start, stop) in bytes, in order; they may overlap.  Each
    run of passages with one mark is settled as a whole where its core is
    unique, or where all runs with its core are alike.  The others are
    compared byte by byte, one copy of each kind.
    """
    runs = docs.mapInArrow(lambda batches: _runs(batches, length), "doc long, start long, stop long, core long, whole long")
    cores = runs.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
    shared = stored(runs.join(cores.where("n > 1").drop("n"), "core"), "shared-runs")
    kinds = shared.where("mixed").groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start", "stop")).alias("one"))
    kinds = stored(kinds.select("core", "whole", "n", "one.*"), "kinds-of-runs")
    asked = kinds.groupBy("doc").agg(F.collect_set(F.struct("core", "whole", "start", "stop")).alias("runs"))
    cut = (docs.dropDuplicates(["doc"]).join(asked, "doc").select("text", "runs")
           .mapInArrow(_cut, "core long, whole long, bytes binary"))
    parts = stored(cut.repartition("core").sortWithinPartitions("core").mapInArrow(
        lambda batches: _compared(batches, length), "whole long, from long, to long"), "parts-of-runs")
    alike = shared.where("not mixed").select("doc", "start", "stop").union(
        shared.where("mixed").join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"])
        .select("doc", "start", "stop"))
    partly = shared.where("mixed").join(parts, "whole").select(
        "doc", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("stop"))
    return alike.union(partly).groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        removed, kept = [], []
        for text, spans in zip(utf8(batch), batch.column("spans").to_pylist()):
            out: list[list[int]] = []
            for span in spans or ():
                if out and span["start"] <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], span["stop"])
                else:
                    out.append([span["start"], span["stop"]])
            edges = [0, *(x for span in out for x in span), len(text)]
            removed.append([{"start": a, "stop": b} for a, b in out])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                         ["doc_id", "removed", "kept"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents (doc_id, text) to (doc_id, removed, kept): what stands twice in the corpus, and the other bytes.

    A byte goes if any ``length`` bytes around it also start at another
    place, in the same document or another; no copy stays.  ``removed`` has
    the (start, stop) of each run of such bytes.  Null texts are empty,
    repeated rows are copies of each other, and other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    spans = repeated_spans(keyed.select("doc", "text"), length)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        _without, f"doc_id {kind}, removed array<struct<start: long, stop: long>>, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a hash of the rest."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return found.select("doc_id", (F.length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
