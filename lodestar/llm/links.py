"""Groups of linked things: connected components, and fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.rows import stored

# Members of a heavy bucket that meet in one task at a time.
TILE = 16_384
# Up to this length, the members of a bucket are compared by shifting whole columns.
SHORT = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges (a, b) to (node, component), where component is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Nodes
    with many edges are reduced map-side before the shuffle, and the joins
    pair each edge with one row, so adaptive execution can split them.
    Edges with a null end or between equal nodes are ignored.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    state = _state(now)
    while state[0]:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "edges")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(small.union(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
        before, state = state, _state(now)
        if state == before:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def block_masks(bits: int, count: int) -> list[int]:
    """Masks of which two fingerprints within ``bits`` bits agree on one at least.

    The 64 bits are cut into blocks; ``bits`` differences leave all but
    ``bits`` blocks equal.  With more fingerprints more blocks are used, so
    that a mask covers enough bits to tell unrelated fingerprints apart.
    """
    blocks = bits + 1
    while 2 ** (64 * (blocks - bits) // blocks) < 8 * count and comb(blocks + 1, bits) <= 100:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - bits)]


def near_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Distinct 64-bit values (fingerprint) to (node, component) for all that have a link.

    Fingerprints link when at most ``bits`` bits differ.  Each is dealt to
    one bucket per block mask, buckets are compared in sorted order, and a
    bucket gives at most one edge per member, never all its pairs.  A bucket
    of tens of thousands is cut into tiles of which every two meet in a task
    of their own.
    """
    masks = block_masks(bits, prints.count())
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    dealt = prints.select("fingerprint", F.explode(F.sequence(F.lit(1), F.lit(len(masks)))).alias("mask"))
    return near_in_buckets(dealt, F.col("fingerprint").bitwiseAND(F.element_at(signed, F.col("mask"))), bits)


def near_in_buckets(dealt: DataFrame, bucket: Column, bits: int, similarity: float = 0.0) -> DataFrame:
    """Rows (fingerprint, mask) to (node, component), linked when they share mask and bucket and at most ``bits`` bits differ.

    With a column ``length``, the shorter one must also have the share ``similarity`` of the longer one.  Columns
    ``fingerprint2`` and so on continue fingerprints of over 64 bits; the first 64 bits name the node.
    """
    # A sample by hash finds heavy buckets; it only decides how rows are dealt, and all rows are compared.
    share = 64
    sizes = (dealt.where(F.pmod(F.xxhash64("fingerprint"), F.lit(share)) == 0)
             .groupBy("mask", bucket.alias("bucket")).agg((F.count("*") * share).alias("size")))
    heavy = stored(sizes.where(F.col("size") > 2 * TILE), "heavy")
    if heavy.isEmpty():
        dealt = dealt.withColumn("place", F.xxhash64("mask", bucket))
    else:
        dealt = tiled(dealt.withColumn("bucket", bucket), heavy, ["mask", "bucket"], "fingerprint")
        dealt = dealt.withColumn("place", F.xxhash64("mask", "bucket", "tile"))
    # Rows are sorted by one number, which is fast.  Should two buckets share it, only more rows are compared.
    columns = [c for c in dealt.columns if c.startswith("fingerprint") or c == "length"]
    edges = (dealt.select("place", *columns).repartition("place").sortWithinPartitions("place")
             .mapInArrow(lambda batches: _edges(batches, bits, similarity), "a long, b long"))
    return connected_components(edges)


def tiled(rows: DataFrame, heavy: DataFrame, keys: list[str], member: str) -> DataFrame:
    """Rows with a column tile, such that any two members of a key share a tile and no tile is large.

    ``heavy`` lists the keys with too many members (keys and size); they are
    cut into parts by the hash of ``member``, and a tile holds two parts.
    """
    parts = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64(F.lit(1), member), F.col("parts")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
    tile = (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).cast("long")
    return (rows.join(heavy.select(*keys, parts.alias("parts")), keys, "left").withColumn("own", own)
            .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(others)))
            .withColumn("tile", F.coalesce(tile, F.lit(0))).drop("parts", "own", "other"))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches cut anew so that the rows of a key stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        other = np.zeros(batch.num_rows, bool)
        for column in columns:
            other |= column != column[-1]
        start = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys) or start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def fingerprint_parts(table: pa.Table) -> list[np.ndarray]:
    """The fingerprints of all rows in parts of 64 bits: the columns ``fingerprint``, ``fingerprint2`` and so on."""
    return [table[c].to_numpy().view(np.uint64) for c in table.column_names if c.startswith("fingerprint")]


def differing_bits(parts: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return sum(np.bitwise_count(part[a] ^ part[b]) for part in parts)


def _edges(batches: Iterator[pa.RecordBatch], bits: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, ["place"]):
        prints = fingerprint_parts(table)
        lengths = table["length"].to_numpy() if "length" in table.column_names else None

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            close = differing_bits(prints, a, b) <= bits
            if lengths is None:
                return close
            return close & (np.minimum(lengths[a], lengths[b]) >= similarity * np.maximum(lengths[a], lengths[b]) - 1e-9)

        new = np.ones(table.num_rows, bool)
        new[1:] = np.diff(table["place"].to_numpy()) != 0
        starts = np.flatnonzero(new)
        sizes = np.diff([*starts, table.num_rows])
        label = np.arange(table.num_rows)
        _link_short(np.repeat(np.where(sizes <= SHORT, starts, -1), sizes), label, near)
        for start, size in zip(starts[sizes > SHORT], sizes[sizes > SHORT]):
            label[start:start + size] = search(np.arange(start, start + size), near)
        linked = np.flatnonzero(label != np.arange(len(label)))
        node = prints[0].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])


def _link_short(run: np.ndarray, label: np.ndarray, near: Callable) -> None:
    """Give linked members of the short runs one label."""
    left, right = [], []
    at = np.flatnonzero(run >= 0)
    for shift in range(1, SHORT):
        at = at[at < len(run) - shift]
        at = at[run[at] == run[at + shift]]
        if not len(at):
            break
        found = at[near(at, at + shift)]
        left.append(found)
        right.append(found + shift)
    if left:
        spread(label, np.concatenate(left), np.concatenate(right))


def spread(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Lower labels along the links until linked places have the same, smallest one."""
    while True:
        low = np.minimum(label[left], label[right])
        if (label[left] == low).all() and (label[right] == low).all():
            return
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)


def search(places: np.ndarray, near: Callable) -> np.ndarray:
    """For each of the consecutive places the first one that it is linked to, over any number of links.

    Every place found is compared only with those not found yet, so a dense
    group costs little more than its size.
    """
    label = places.copy()
    rest = places
    while len(rest):
        seed, rest = rest[0], rest[1:]
        front = np.array([seed])
        while len(front) and len(rest):
            some, front = front[:32], front[32:]
            linked = near(rest[:, None], some).any(axis=1)
            found, rest = rest[linked], rest[~linked]
            label[found - places[0]] = seed
            front = np.concatenate([front, found])
    return label
