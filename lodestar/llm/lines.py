"""Fuzzy line deduplication: of lines that are nearly the same, one occurrence in the corpus stays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.links import (TILE, connected_components, differing_bits, fingerprint_parts, near_in_buckets, runs,
                                tiled)
from lodestar.llm.rows import free_name, row_key, slices, stored, utf8
from lodestar.llm.words import features, hashes_in, min_hashes, similar_pairs, wide_simhashes
from lodestar.sources.tables import read_table

MIN_WORDS = 5
SIMILARITY = 0.8
# Fingerprints have three parts of 64 bits.  Unrelated lines are as close as MAX_BITS once in a billion pairs, so
# that even very common words do not chain them together.
PRINTS = ["fingerprint", "fingerprint2", "fingerprint3"]
MAX_BITS = 54
# Buckets in which a line meets others that share a rare word or pair of words with it.
BUCKETS = [f"bucket{i}" for i in range(8)]
# Most pairs of a family whose texts are compared in one step, beyond those of one text.
STEP = 4096

# Lower case, every digit as 0, ASCII punctuation as space.
_NORMAL = bytes(ord("0") if chr(i).isdigit() and i < 128 else i if i >= 128 else
                ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(256))
# The same, but line ends stay.
_NORMAL_LINES = _NORMAL[:10] + b"\n" + _NORMAL[11:]


def normal_words(line: bytes) -> list[bytes]:
    """The words of a line without letter case, punctuation and the values of digits."""
    return line.translate(_NORMAL).split()


def _read_lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in slices(batches, most=1_000_000):
        texts = utf8(batch)
        text = np.frombuffer(b"\n".join(texts).translate(_NORMAL_LINES), np.uint8)
        letters = np.concatenate([[False], text > 32, [False]])
        starts, stops = np.flatnonzero(letters[1:] != letters[:-1]).reshape(-1, 2).T
        ends = np.append(np.flatnonzero(text == 10), len(text))
        first, after = np.searchsorted(starts, np.append(0, ends[:-1])), np.searchsorted(starts, ends)
        sizes = after - first
        lines = np.flatnonzero(sizes >= min_words)
        counts = np.fromiter((t.count(b"\n") + 1 for t in texts), np.int64, len(texts))
        rows = np.repeat(np.arange(len(texts)), counts)[lines]
        places = lines - (np.cumsum(counts) - counts)[rows]

        # The lines' words with one space between them: each word keeps the byte after it.
        joined = text[letters[1:-1] | letters[:-2]].tobytes()
        at = np.append(0, np.cumsum(stops - starts + 1))
        normal = [joined[i:j] for i, j in zip(at[first[lines]].tolist(), (at[after[lines]] - 1).tolist())]

        used = np.repeat(sizes >= min_words, sizes)
        starts, stops, sizes = starts[used], stops[used], sizes[lines]
        hashes, lengths, sizes = features(hashes_in(text, starts, stops), stops - starts, sizes)
        buckets, prints = min_hashes(hashes, lengths, sizes, len(BUCKETS)), wide_simhashes(hashes, sizes, len(PRINTS))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(rows)) for c in ("doc_id", "key")),
             pa.array(places, pa.int32()), pa.array(map(xxhash.xxh3_128_digest, normal), pa.binary()),
             pa.array([len(n.decode("utf-8", "replace")) for n in normal], pa.int32()),
             *map(pa.array, prints.T), *map(pa.array, buckets.T)],
            ["doc_id", "key", "line", "digest", "length", *PRINTS, *BUCKETS])


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The normalised texts of the wanted lines."""
    names = ["digest", *PRINTS, "family"]
    for batch in slices(batches, most=4_000_000):
        wanted = batch.column("wanted").to_pylist()
        found = [(*(w[c] for c in names), b" ".join(normal_words(lines[w["line"]])))
                 for text, some in zip(utf8(batch), wanted) for lines in [text.split(b"\n")] for w in some]
        columns = list(zip(*found)) or [[]] * (len(names) + 1)
        kinds = [pa.binary(), *[pa.int64()] * (len(PRINTS) + 1), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*names, "normal"])


def _verified(batches: Iterator[pa.RecordBatch], bits: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Lines that are linked within their family and tile, each with the smallest digest that its links reach."""
    for table in runs(batches, ["family", "tile"]):
        families = np.flatnonzero(np.logical_or.reduce(
            [np.diff(table[k].to_numpy(), prepend=table[k][0].as_py() - 1) != 0 for k in ("family", "tile")]))
        prints = fingerprint_parts(table)
        texts = [t.decode("utf-8", "replace") for t in table["normal"].to_pylist()]
        digests = table["digest"].to_pylist()
        label = _linked(prints, texts, [*families.tolist(), table.num_rows], bits, similarity)
        linked = np.flatnonzero(np.bincount(label)[label] > 1).tolist()
        lowest: dict[int, bytes] = {}
        for i in linked:
            lowest[label[i]] = min(digests[i], lowest.get(label[i], digests[i]))
        node, component = [digests[i] for i in linked], [lowest[label[i]] for i in linked]
        yield pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(component, pa.binary())],
                                         ["digest", "component"])


def _linked(prints: list[np.ndarray], texts: list[str], edges: list[int], bits: int, similarity: float) -> np.ndarray:
    """For each text the first one of its family that it is linked to, over any number of close pairs.

    A family lies between two ``edges``.  All families take their next step
    together, so that many pairs are compared at once.  The first step takes
    one text of each, because texts that it links need no comparison later;
    the steps grow while texts are left.
    """
    label = np.arange(len(texts))
    ends = np.repeat(edges[1:], np.diff(edges))
    searches, step = edges[:-1], 1
    while searches:
        pairs, before, searches = [], searches, []
        for at in before:
            end, most = int(ends[at]), len(pairs) + step
            while at < end - 1 and len(pairs) < most:
                rest = at + 1 + np.flatnonzero(label[at + 1:end] != label[at])
                pairs += zip(repeat(at), rest[differing_bits(prints, rest, at) <= bits].tolist())
                at += 1
            if at < end - 1:
                searches.append(at)
        step = min(4 * step, STEP)
        close = similar_pairs([(texts[a], texts[b]) for a, b in pairs], similarity)
        for a, b in compress(pairs, close):
            low, high = sorted((label[a], label[b]))
            if low != high:
                family = label[high:ends[a]]
                family[family == high] = low
    return label


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row for each different line, with one place where it stands (a, b: the document's key; line)."""
    # Only whole numbers are gathered, so that Spark groups by hash instead of sorting all lines.
    return stored(lines.groupBy("digest").agg(
        *(F.min(c).alias(c) for c in ("length", *PRINTS, *BUCKETS)),
        *(F.first(c).alias(name) for c, name in (("key.a", "a"), ("key.b", "b"), ("line", "line"))),
        F.count("*").alias("size")), "distinct-lines")


def line_families(distinct: DataFrame, max_bits: int, similarity: float) -> DataFrame:
    """(fingerprint, family, texts): lines that may be similar, by fingerprint; the others have no row."""
    prints = stored(distinct.groupBy("fingerprint").agg(F.count("*").alias("texts")), "line-fingerprints")
    dealt = distinct.select(*PRINTS, "length", F.posexplode(F.array(*BUCKETS)).alias("mask", "shared"))
    near = near_in_buckets(dealt, F.col("shared"), max_bits, similarity).withColumnRenamed("node", "fingerprint")
    return stored(prints.join(near, "fingerprint", "left").where("component is not null or texts > 1").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("family"), "texts"), "line-families")


def read_lines(keyed: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Place, digest, fingerprint and buckets of every line of documents (doc_id, text, key)."""
    kind = keyed.schema["doc_id"].dataType.simpleString()
    return stored(keyed.mapInArrow(
        lambda batches: _read_lines(batches, min_words),
        f"doc_id {kind}, key struct<a: long, b: long>, line int, digest binary, length int, "
        + ", ".join([f"{c} long" for c in PRINTS] + [f"{c} int" for c in BUCKETS])), "lines")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """Line occurrences to remove from documents (doc_id, text): (key, lines), zero-based line numbers.

    Lines are compared without case, punctuation and digit values.  Equal
    ones form a group; different ones are linked when the edit similarity of
    their texts reaches ``similarity``.  Only lines are compared that share
    one of a few words or pairs of words, chosen by hash and rather long
    ones, and whose SimHash fingerprints differ in at most ``max_bits`` bits;
    this finds nearly all similar lines.  Of each connected
    group the occurrence in the smallest doc_id and first line stays.  Lines
    of fewer than ``min_words`` words always stay.
    """
    keyed = docs.select("doc_id", "text", row_key().alias("key"))
    lines = read_lines(keyed, min_words)
    distinct = distinct_lines(lines)
    families = line_families(distinct, max_bits, similarity)
    wanted = (distinct.join(families, "fingerprint")
              .groupBy(F.struct("a", "b").alias("key"))
              .agg(F.collect_list(F.struct("digest", *PRINTS, "family", "line")).alias("wanted")))
    texts = keyed.select("key", "text").join(wanted, "key").select("text", "wanted").mapInArrow(
        _read_texts, ", ".join(["digest binary", *(f"{c} long" for c in (*PRINTS, "family")), "normal binary"]))
    heavy = stored(families.groupBy("family").agg(F.sum("texts").alias("size")).where(F.col("size") > 2 * TILE),
                   "heavy-families")
    whole = heavy.isEmpty()
    texts = texts.withColumn("tile", F.lit(0).cast("long")) if whole else tiled(texts, heavy, ["family"], "digest")
    linked = texts.repartition("family", "tile").sortWithinPartitions("family", "tile").mapInArrow(
        lambda batches: _verified(batches, max_bits, similarity), "digest binary, component binary")
    if not whole:  # only groups of a family in several tiles can be incomplete
        linked = connected_components(linked.toDF("a", "b")).withColumnRenamed("node", "digest")

    groups = distinct.join(linked, "digest", "left").where("component is not null or size > 1").select(
        "digest", F.coalesce("component", "digest").alias("group"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "line")
    members = stored(lines.join(groups, "digest").select("group", place.alias("place")), "line-groups")
    firsts = members.groupBy("group").agg(F.min("place").alias("kept"))
    return (members.join(firsts, "group").where("place.key <> kept.key or place.line <> kept.line")
            .groupBy("place.key").agg(F.sort_array(F.collect_set("place.line")).alias("lines")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
                        max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, with all their columns, without lines that occur elsewhere (see ``repeated_lines``).

    A document that loses its last word here is dropped: all its lines stay
    in others.  Null and empty texts are left as they are.
    """
    key, lines = (free_name(docs, name) for name in ("row_key", "repeated_lines"))
    drop = stored(repeated_lines(docs, min_words, similarity, max_bits), "repeated-lines")
    cut = docs.withColumn(key, row_key()).join(drop.withColumnsRenamed({"key": key, "lines": lines}), key, "left")

    def left(parts: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(lines))
        return F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n")

    # The text is split inside a one-element array: as a column, Spark would split it again for every line.
    text = F.transform(F.array(F.split("text", "\n")), left)[0]
    some = F.col(lines).isNotNull()
    return (cut.withColumn("text", F.when(some, text).otherwise(F.col("text")))
            .where(~some | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat another line of the corpus."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))
