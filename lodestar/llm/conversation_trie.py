"""Prefix trie of conversations: which beginnings they share, and how much text a shared cache would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.links import runs
from lodestar.llm.rows import hashed_lists, stored

# Bytes that stand for a turn in a path.
TURN = 16
_NODES = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_chars long, ends_sha256 string")


def _digest(*values: Column) -> Column:
    """16 bytes, as text, that tell a turn from any other."""
    halves = F.xxhash64(*values), F.xxhash64(F.lit(1), *reversed(values))
    return F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) to (conv_id, path, lengths): digests and code points of the turns in order.

    A row of null turn, role and text says that its conversation exists and
    adds nothing to it.  A conversation is one path, of 20 bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    marker = F.expr("turn is null and role is null and text is null")
    item = F.when(~marker, F.struct("turn", _digest(role, text).alias("digest"), F.length(text).alias("length")))
    sequence = F.array_sort(F.collect_list(item))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(sequence.alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                    F.col("turns.length").alias("lengths")))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns that two paths begin with together."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return int(differ[0] if len(differ) else size) // TURN


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (part, first, last) to the turns that each part's ends share with the neighbouring parts."""
    parts = [row for batch in batches for row in batch.to_pylist()]
    shared = [-1, *(_shared(a["last"], b["first"]) for a, b in zip(parts, parts[1:])), -1]
    yield pa.RecordBatch.from_pydict({"part": pa.array([p["part"] for p in parts], pa.int32()),
                                      "left": pa.array(shared[:len(parts)], pa.int32()),
                                      "right": pa.array(shared[1:len(parts) + 1], pa.int32())})


def _merged(depths: list[int], lcp: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Depth, parent, first and last path of the nodes where sorted paths end or part.

    Neighbours are joined in descending order of the turns they share; each
    union of two groups is a branching node, or widens one of that depth.
    """
    depth, parent = list(depths), [-1] * len(depths)
    first, last = list(range(len(depths))), list(range(len(depths)))
    group = list(range(len(depths)))  # of a path, towards its group's first path
    top = list(range(len(depths)))  # the node that holds the whole group

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i in sorted(range(1, len(depths)), key=lambda i: -lcp[i]):
        left = find(i - 1)
        a, b = top[left], top[i]
        if depth[a] > lcp[i]:
            parent[a] = len(depth)
            depth.append(lcp[i])
            parent.append(-1)
            first.append(first[a])
            last.append(last[a])
            a = parent[a]
        parent[b] = a  # sorted paths: the right group is always deeper
        last[a] = last[b]
        group[i], top[left] = left, a
    return depth, parent, first, last


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part, one part after another."""
    for table in runs(batches, ["part"]):
        cuts = np.flatnonzero(np.diff(table["part"].to_numpy(), prepend=-1, append=-1))
        yield from (table.slice(i, j - i) for i, j in zip(cuts, cuts[1:]))


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each part's paths; those that reach into a neighbouring part are named, to be added up there."""
    for table in _parts(batches):
        paths, left, right = table["path"].to_pylist(), table["left"][0].as_py(), table["right"][0].as_py()
        lcp = [left, *(_shared(a, b) for a, b in zip(paths, paths[1:]))]
        depths = np.array([len(p) // TURN for p in paths])
        depth, parent, first, last = (np.array(x) for x in _merged(depths.tolist(), lcp))
        shared = np.array(lcp)
        n, conv = table["n"].to_numpy(), table["conv_id"].to_numpy()

        # Text before each place of each path, and sums over paths of what they add.
        before = [np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in table["lengths"].to_pylist()]
        total = np.array([x[-1] for x in before])
        new = total - np.array([x[max(k, 0)] for x, k in zip(before, lcp)])
        sums = {name: np.concatenate([[0], np.cumsum(x)]) for name, x in
                {"n": n, "text": n * total, "new": new, "leaf": np.append(shared[1:], right) < depths}.items()}
        smallest = np.full(len(depth), np.iinfo(np.int64).max)
        smallest[:len(conv)] = conv
        children = np.bincount(parent[parent >= 0], minlength=len(depth))
        for node in np.argsort(-depth):
            if parent[node] >= 0:
                smallest[parent[node]] = min(smallest[parent[node]], smallest[node])

        # A node stands for all depths below its parent's down to its own.
        above = np.where(parent >= 0, depth[parent], -1)
        node = np.repeat(np.arange(len(depth)), depth - above)
        at = np.arange(len(node)) - np.repeat(np.cumsum(depth - above) - depth, depth - above) + 1
        start, stop, own = first[node], last[node] + 1, at == depth[node]
        count = {k: x[stop] - x[start] for k, x in sums.items()}
        above_text = np.array([before[i][max(d - 1, 0)] for i, d in zip(start, at)])
        added = np.array([before[i][max(shared[i] if i == 0 else -1, d - 1, 0)] for i, d in zip(start, at)])
        saved = (count["text"] - count["n"] * above_text - (sums["new"][stop] - sums["new"][start + 1])
                 - (total[start] - added))
        kids = np.where(own, children[node], 1) - ((start == 0) & (left > at))
        is_open = lambda d, i, j: ((i == 0) & (d <= left)) | ((j == len(paths)) & (d <= right))
        up = np.where(at - 1 > above[node], node, parent[node])  # the node that stands for the parent
        open_here, open_above = is_open(at, start, stop), (at > 0) & is_open(at - 1, first[up], last[up] + 1)
        name = lambda i, d: hashlib.blake2b(paths[i][:TURN * d], digest_size=TURN).digest()
        ends = table["ends"].to_pylist()
        yield pa.RecordBatch.from_arrays([
            pa.array([name(i, d) if x else None for i, d, x in zip(start, at, open_here)], pa.binary()),
            pa.array([name(i, d - 1) if x else None for i, d, x in zip(start, at, open_above)], pa.binary()),
            pa.array(smallest[node]), pa.array(at), pa.array(smallest[up], mask=at == 0), pa.array(count["n"]),
            pa.array(kids), pa.array(count["leaf"]), pa.array(saved),
            pa.array([ends[i] if d == depths[i] else None for i, d in zip(start, at)], pa.string())],
            [column.split()[0] for column in _NODES.split(", ")])


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turn, role, text).

    Returns conv_id (its smallest member), depth (turns), parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes below or at it),
    saved_chars (code points that need not be processed again if every
    beginning is processed once) and ends_sha256 (of the comma-joined ids
    of the conversations that end there).

    Equal conversations are counted first, so the sort meets every path once.
    Sorted paths are cut into parts; each part's nodes come from unions of
    neighbours, deepest first, and nodes that reach over a part's border are
    added up.  A null role or text counts as empty, turns of equal number are
    ordered by their digests, rows without conv_id are ignored, and a row of null turn,
    role and text stands for a conversation without turns.  Without
    conversations there is no node.
    """
    paths = stored(conversation_paths(turns).withColumn("id", _digest(F.col("path"))), "paths")
    ends = hashed_lists(paths, "id", ["conv_id"], F.col("conv_id"), ",").withColumnRenamed("sha256", "ends")
    distinct = paths.groupBy("id").agg(F.first("path").alias("path"), F.first("lengths").alias("lengths"),
                                       F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).join(ends, "id")
    parts = stored(distinct.drop("id").repartitionByRange("path").withColumn("part", F.spark_partition_id()), "parts")
    # One row for each part of the sort.
    borders = (parts.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .coalesce(1).sortWithinPartitions("part").mapInArrow(_borders, "part int, left int, right int"))
    nodes = stored(parts.join(F.broadcast(borders), "part").repartition("part").sortWithinPartitions("part", "path")
                   .mapInArrow(_forest, _NODES), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    shared = stored(nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")), "shared")
    found = nodes.where("node is null").unionByName(shared)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = found.where("parent is null").unionByName(
        found.where("parent is not null").drop("parent_conv_id").join(above, "parent"))
    nobody = F.sha2(F.lit(b""), 256)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
                        F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
