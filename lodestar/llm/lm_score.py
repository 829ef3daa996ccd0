"""Language-model scoring: how much better a model of wanted texts predicts a document than one of all texts.

Both models predict a word from the one before it.  A document's own words
are taken out of the counts before it is scored, so that one which helped to
build a model is judged like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.rows import free_name, slices, stored, utf8
from lodestar.llm.words import word_hashes
from lodestar.sources.tables import read_table

# Counts that the next shorter context weighs as much as.
PRIOR = 20.0
# Up to so many labelled ids are broadcast (some 50 MB); more are joined by a shuffle.
MOST_BROADCAST_IDS = 2_000_000
# Words with a larger share of all words are dealt out by pair, not by word.
FREQUENT = 1 / 500

_START = np.uint64(0x5851F42D4C957F2D)  # stands before a text's first word
_COLUMNS = ("word", "pair", "doc", "size", "n", "own", "context")
_WIDE = "word", "pair"
_WANTED, _LEAD = 1, 2  # marks in the last bits of doc


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def word_entries(texts: list[bytes], wanted: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Distinct word pairs of each text, sorted by word and text, and the texts' numbers of words.

    ``n`` counts the pair in its text, ``own`` the word, and ``context`` how
    often another word follows it.  ``doc`` is the text's number, times four,
    with marks for wanted texts and for the first pair of each word.  Pairs
    are told apart by 48 bits among the few million that meet in a task.
    """
    lists = [text.lower().split() for text in texts]
    sizes = np.array([len(x) for x in lists], np.int64)
    words = word_hashes(list(chain.from_iterable(lists))).view(np.uint64).ravel()
    rows = np.repeat(np.arange(len(lists)), sizes)
    ends = np.cumsum(sizes)[sizes > 0]
    before = np.roll(words, 1)
    before[np.append(0, ends[:-1])[:len(ends)]] = _START
    pairs = (before * np.uint64(0x9E3779B97F4A7C15) + words) * np.uint64(0xC4CEB9FE1A85EC53)
    pairs = (pairs ^ pairs >> np.uint64(32)) & np.uint64(0xFFFFFFFFFFFF0000)
    last = np.zeros(len(words), np.int64)
    last[ends - 1] = 1
    order = np.lexsort((pairs, rows, words))
    words, rows, pairs, last = words[order], rows[order], pairs[order], last[order]
    if not len(words):
        return dict.fromkeys(_COLUMNS, np.zeros(0, np.int64)), sizes
    starts, lead = _groups(words, rows, pairs), _groups(words, rows)
    own = np.diff(lead, append=len(words))
    group = np.searchsorted(lead, starts, side="right") - 1
    context = own - np.add.reduceat(last, lead)
    doc = rows[starts] * 4 + wanted[rows[starts]] * _WANTED + np.isin(starts, lead) * _LEAD
    return {"word": words[starts].view(np.int64), "pair": pairs[starts].view(np.int64), "doc": doc,
            "size": sizes[rows[starts]], "n": np.diff(starts, append=len(words)), "own": own[group],
            "context": context[group]}, sizes


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray], np.ndarray]]:
    for batch in slices(batches, most=5_000_000):
        yield batch, *word_entries(utf8(batch), batch.column("wanted").to_numpy(zero_copy_only=False))


def _packed(values: np.ndarray, wide: bool) -> bytes:
    return pa.compress(values.astype(np.int64 if wide else np.int32).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int, wide: bool) -> np.ndarray:
    kind = np.int64 if wide else np.int32
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, "zstd"), kind)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word, and as context, in wanted and in all texts of a batch."""
    for _, found, _ in _batches(batches):
        at = np.flatnonzero(found["doc"] & _LEAD)
        word, wanted = found["word"][at], found["doc"][at] & _WANTED
        starts = _groups(word) if len(word) else at
        values = [x[at] * w for x in (found["own"], found["context"]) for w in (wanted, 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(word[starts]), *(pa.array(np.add.reduceat(v, starts) if len(starts) else v) for v in values)],
            ["word", "target", "background", "target_context", "background_context"])


def _dealt(batches: Iterator[pa.RecordBatch], buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Entries of each batch in one row for each bucket.

    One of the rows also tells the documents' ids and sizes, doubled, plus one for wanted documents.
    """
    for batch, found, sizes in _batches(batches):
        common = np.isin(found["word"], frequent)
        bucket = np.where(common, found["pair"], found["word"]).view(np.uint64) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        if not len(full):
            full = np.array([0])  # texts without words
        columns = [pa.array([_packed(found[c][order[cuts[i]:cuts[i + 1]]], c in _WIDE) for i in full], pa.binary())
                   for c in _COLUMNS]
        first = pa.array(np.append(0, np.full(len(full), batch.num_rows)), pa.int32())
        sizes = 2 * sizes + batch.column("wanted").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), pa.array(np.full(len(full), batch.column("number")[0].as_py())),
             pa.array(np.diff(cuts)[full], pa.int64()), *columns,
             pa.ListArray.from_arrays(first, batch.column("doc_id")), pa.ListArray.from_arrays(first, pa.array(sizes))],
            ["bucket", "number", "entries", *_COLUMNS, "ids", "sizes"])


def _sums(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each place the sum of ``values`` over all places with its key."""
    _, group = np.unique(keys, return_inverse=True)
    return np.bincount(group, values)[group]


def _scored(batches: Iterator[pa.RecordBatch], totals: dict, frequent: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each document's share of both losses from the words of a bucket, in one row for each batch of documents."""
    held: list[pa.RecordBatch] = []

    def score() -> pa.RecordBatch:
        lengths = [b.column("entries")[0].as_py() for b in held]
        entry = {c: np.concatenate([_unpacked(b.column(c)[0].as_py(), n, c in _WIDE) for b, n in zip(held, lengths)])
                 for c in _COLUMNS}
        wanted, lead = entry["doc"] & _WANTED, (entry["doc"] & _LEAD) > 0
        place = np.searchsorted(frequent["word"], entry["word"]).clip(max=max(len(frequent["word"]) - 1, 0))
        known = frequent["word"][place] == entry["word"] if len(frequent["word"]) else np.zeros(len(place), bool)
        losses = []
        for model in ("target", "background"):
            counted = wanted if model == "target" else np.ones(len(wanted), np.int64)
            scale = totals[f"{model}_scale"]
            pair = _sums(entry["pair"], entry["n"] * counted) - entry["n"] * counted
            word, context = (_sums(entry["word"], entry[c] * counted * lead) for c in ("own", "context"))
            if known.any():
                word[known] = frequent[model][place[known]]
                context[known] = frequent[f"{model}_context"][place[known]]
            word, context = word - entry["own"] * counted, context - entry["context"] * counted
            alone = (word * scale + PRIOR / totals["vocabulary"]) / ((totals[model] - entry["size"] * counted) * scale + PRIOR)
            losses.append(lead * entry["context"] * np.log(context * scale + PRIOR)
                          - entry["n"] * np.log(pair * scale + PRIOR * alone))
        docs = np.repeat(np.arange(len(held), dtype=np.int64) << 32, lengths) + entry["doc"] // 4
        docs, group = np.unique(docs, return_inverse=True)
        cuts = pa.array(np.searchsorted(docs >> 32, np.arange(len(held) + 1)), pa.int32())
        values = [pa.array((docs & 0xFFFFFFFF).astype(np.int32)), *(pa.array(np.bincount(group, x, len(docs))) for x in losses)]
        passed = [pa.concat_arrays([b.column(c) for b in held]) for c in ("number", "ids", "sizes")]
        return pa.RecordBatch.from_arrays([*passed, *(pa.ListArray.from_arrays(cuts, v) for v in values)],
                                          ["number", "ids", "sizes", "docs", "target", "background"])

    for batch in batches:
        for i in range(batch.num_rows):
            if held and held[-1]["bucket"][0] != batch["bucket"][i]:
                yield score()
                held = []
            held.append(batch.slice(i, 1))
    if held:
        yield score()


def _summed(batches: Iterator[pa.RecordBatch], totals: dict) -> Iterator[pa.RecordBatch]:
    """Sorted shares of batches of documents, the row with their ids first, to the losses of each document."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
    for _, parts in groupby(rows, key=lambda row: row["number"][0].as_py()):
        first = next(parts)
        sizes = first["sizes"].flatten().to_numpy()
        n_words = np.maximum(sizes // 2, 1)
        found = []
        # What precedes a first word is a context of its own: as many as there are texts with words.
        for model, counted in (("target", sizes % 2), ("background", np.ones(len(sizes)))):
            texts = totals[model] - totals[f"{model}_context"] - counted
            found.append(np.log(np.maximum(texts, 0) * totals[f"{model}_scale"] + PRIOR))
        for part in chain([first], parts):
            docs = part["docs"].flatten().to_numpy()
            for loss, model in zip(found, ("target", "background")):
                loss[docs] += part[model].flatten().to_numpy()
        yield pa.RecordBatch.from_arrays(
            [first["ids"].flatten(), pa.array(sizes // 2), *(pa.array(x / n_words, mask=sizes < 2) for x in found)],
            ["doc_id", "n_words", "target_loss", "background_loss"])


def cross_entropy_difference(docs: DataFrame, wanted: str) -> DataFrame:
    """Documents (doc_id, text) to doc_id, n_words, target_loss, background_loss and score.

    ``wanted`` names a boolean column that marks the documents of the target
    model; the background model counts all documents.  Both are word-pair
    models over one vocabulary with the same smoothing, and the background
    counts are scaled to the target's total, so that the models differ in
    their texts alone.  Each document is scored as if neither model had
    counted it.  Losses are nats per word; ``score`` is background minus
    target loss, positive for texts like the wanted ones.

    Word pairs are dealt out by word, so one task has all that a word's
    probabilities need; those of frequent words are dealt out by pair, with
    the words' counts sent along.  Null and empty texts have null losses, a
    null mark is false, repeated rows are documents of their own, and other columns are ignored.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select(F.monotonically_increasing_id().alias("number"), "doc_id", "text",
                         F.coalesce(F.col(wanted), F.lit(False)).cast("int").alias("wanted"))
    measures = "target", "background", "target_context", "background_context"
    words = stored(marked.select("text", "wanted").mapInArrow(
        _words, "word long, " + ", ".join(f"{m} long" for m in measures)).groupBy("word").agg(
        *(F.sum(m).alias(m) for m in measures)), "word-counts")
    row = words.agg(F.count("*").alias("vocabulary"), *(F.sum(m).alias(m) for m in measures)).first()
    totals = {k: float(v or 0) for k, v in row.asDict().items()} | {"target_scale": 1.0}
    totals["background_scale"] = totals["target"] / totals["background"] if totals["target"] else 1.0
    totals["vocabulary"] = max(totals["vocabulary"], 1.0)
    # At most 1 / FREQUENT words.
    common = words.where(F.col("background") > FREQUENT * totals["background"]).orderBy("word").toPandas()
    frequent = {c: common[c].to_numpy(np.int64) for c in common}

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = ", ".join(f"{c} binary" for c in _COLUMNS)
    told = f"ids array<{kind}>, sizes array<long>"
    dealt = marked.mapInArrow(lambda batches: _dealt(batches, buckets, frequent["word"]),
                              f"bucket int, number long, entries long, {packed}, {told}")
    shares = dealt.repartitionById(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda batches: _scored(batches, totals, frequent),
        f"number long, {told}, docs array<int>, target array<double>, background array<double>")
    return (shares.repartition("number").sortWithinPartitions("number", F.size("ids").desc())
            .mapInArrow(lambda batches: _summed(batches, totals),
                        f"doc_id {kind}, n_words long, target_loss double, background_loss double")
            .withColumn("score", F.col("background_loss") - F.col("target_loss")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents against those labelled as good and not toxic."""
    docs = read_table(spark, tables_dir, "documents")
    good = free_name(docs, "is_good")
    labels = read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    ids = stored(labels.select("doc_id", F.lit(True).alias(good)).distinct(), "good-ids")
    if ids.count() <= MOST_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return cross_entropy_difference(docs.join(ids, "doc_id", "left"), good)
