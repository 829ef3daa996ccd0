"""Quality rules: fixed limits on text statistics, then outliers against the usual texts of a language and source."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.rows import free_name, row_key, slices, stored, utf8
from lodestar.llm.words import window_hashes
from lodestar.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A group's estimate counts as much as that of its whole language when the group has so many documents.
PRIOR_DOCUMENTS = 100
# The covariance is taken from this share of a group, the part where it is tightest.
SUPPORT = 0.75
STEPS = 4
# Squared distance, in units in which half of a group lies below the chi-square median.
CUTOFF = 60.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks",
          "n_stutters"]
# Transformed statistics, each with the least spread that counts as variation.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "capitals": ("sqrt(n_upper / word_chars)", 0.05),
    "marks": ("sqrt(n_marks / word_chars)", 0.05),
    "same_lines": ("sqrt(n_dup_lines / n_lines)", 0.1),
    "stutters": ("sqrt(n_stutters / n_words)", 0.05),
}
CHI_SQUARE_MEDIAN = 5.3481  # for six features
# Shares in short texts vary more: a text of so many words has half the weight of a long one.
HALF_WEIGHT_WORDS = 20

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_MARKS = bytes(i for i in range(33, 127) if not chr(i).isalnum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text.

    Words are runs without ASCII white space, and ``word_chars`` their code
    points.  ``n_dup_lines`` counts lines with a word that equal an earlier
    line, ``n_repeat_words`` words inside five-word windows that occur at
    least twice, and ``n_stutters`` words that equal the one before them.
    """
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > REPEAT_WINDOW:
        windows = window_hashes(words, REPEAT_WINDOW).view(np.uint64).ravel()
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero(np.isin(windows, twice))
            change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + REPEAT_WINDOW,
                                                                             minlength=len(words) + 1)
            repeated = int(np.count_nonzero(np.cumsum(change)))

    def count(letters: bytes) -> int:
        return len(joined) - len(joined.translate(None, letters))

    return (len(words), len(joined.decode("utf-8", "replace")), count(_SYMBOLS), len(lines) - len(set(lines)),
            repeated, len(lines), count(_UPPER), count(_MARKS), sum(map(eq, words, words[1:])))


def document_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, key, lang, source) and ``COUNTS`` for every document; null has no words."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = np.array([text_counts(text) for text in utf8(batch)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ids), *(pa.array(c) for c in counts.T)], [*ids, *COUNTS])

    ids = ["doc_id", "key", "lang", "source"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", row_key().alias("key"), "lang", "source", "text").mapInArrow(
        work, f"doc_id {kind}, key struct<a: long, b: long>, lang string, source string, "
              + ", ".join(f"{c} long" for c in COUNTS)))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's features from its group's centre."""
    off = [f"({name} - centre[{i}])" for i, name in enumerate(FEATURES)]
    size = len(off)
    return F.expr(" + ".join(f"{off[i]} * {off[j]} * inverse[{i * size + j}]"
                             for i in range(size) for j in range(size)))


def _blended(groups: DataFrame, count: int, prior: float) -> DataFrame:
    """(peers, values): each group's values, drawn towards those of its language, and these towards those of all.

    ``groups`` has (peers, language, size, values), with ``count`` values
    each.  A group of ``prior`` documents has half the weight; one of a few
    documents is almost its language, and one of many is itself.
    """
    groups = stored(groups, "groups")
    mean = F.array(*[F.sum(F.col("values")[i] * F.col("size")) / F.sum("size") for i in range(count)])

    def towards(wider: str) -> Column:
        return F.zip_with("values", wider, lambda own, other: (F.col("size") * own + prior * other)
                          / (F.col("size") + prior))

    everything = groups.agg(mean.alias("wider"))
    languages = (groups.groupBy("language").agg(mean.alias("values"), F.sum("size").alias("size"))
                 .crossJoin(F.broadcast(everything)).select("language", towards("wider").alias("wider")))  # one row
    return groups.join(languages, "language").select("peers", towards("wider").alias("values"))


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means and mean products of groups to centres and inverse covariances."""
    floor = np.diag([least**2 for _, least in FEATURES.values()])
    size = len(FEATURES)
    for batch in batches:
        values = np.array(batch.column("values").to_pylist()).reshape(-1, size + size * size)
        means, products = values[:, :size], values[:, size:].reshape(-1, size, size)
        inverses = np.linalg.inv(products - means[:, :, None] * means[:, None, :] + floor)
        yield pa.RecordBatch.from_arrays(
            [batch.column("peers"), pa.array(means.tolist(), pa.list_(pa.float64())),
             pa.array(inverses.reshape(-1, size * size).tolist(), pa.list_(pa.float64()))],
            ["peers", "centre", "inverse"])


def robust_estimates(rows: DataFrame, support: float = SUPPORT, steps: int = STEPS,
                     prior: float = PRIOR_DOCUMENTS) -> DataFrame:
    """Minimum covariance determinant of the features per group: (peers, centre, inverse, scale).

    ``rows`` has the features with their group (peers) and its language.
    Starts from medians and quartile ranges.  Each step keeps the ``support``
    share of a group that lies nearest under the present estimate and takes
    mean and covariance of it, blended with those of the language and of all
    groups by size (see ``_blended``).  Groups are summed up map-side, so a
    group of any size is spread over all tasks.
    """
    names = list(FEATURES)
    size = len(names) + len(names)**2

    def estimate_of(moments: DataFrame) -> DataFrame:
        return stored(_blended(moments, size, prior).mapInArrow(
            _invert, "peers string, centre array<double>, inverse array<double>"), "estimates")

    def with_distance(estimate: DataFrame) -> DataFrame:
        return rows.join(estimate, "peers").withColumn("distance", _distance())

    keys = ["peers", "language"]
    quartiles = rows.groupBy(*keys).agg(F.count("*").alias("size"), *[
        F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in names])
    spread = " + pow(({0}[2] - {0}[0]) / 1.349, 2)"
    estimate = estimate_of(quartiles.select(*keys, "size", F.array(
        *[F.col(n)[1] for n in names],
        *[F.expr(f"{a}[1] * {b}[1]" + (spread.format(a) if a == b else "")) for a in names for b in names]
    ).alias("values")))
    for _ in range(steps):
        near = with_distance(estimate)
        limits = stored(near.groupBy("peers").agg(F.percentile_approx("distance", support).alias("limit")), "limits")
        estimate = estimate_of(near.join(limits, "peers").where("distance <= limit").groupBy(*keys).agg(
            F.count("*").alias("size"), F.array(
                *[F.avg(n) for n in names],
                *[F.avg(F.col(a) * F.col(b)) for a in names for b in names]).alias("values")))
    medians = with_distance(estimate).groupBy(*keys).agg(
        F.count("*").alias("size"), F.array(F.percentile_approx("distance", 0.5)).alias("values"))
    scale = _blended(medians, 1, prior).select("peers", (F.col("values")[0] / CHI_SQUARE_MEDIAN).alias("scale"))
    return stored(estimate.join(scale, "peers"), "estimates")


def judged_documents(docs: DataFrame, cutoff: float = CUTOFF, prior: float = PRIOR_DOCUMENTS) -> DataFrame:
    """(doc_id, key, ``COUNTS``, base_failed, distance, kept) for every document (doc_id, text, lang, source).

    A document fails the fixed limits with fewer than ten words or over 20 %
    repeated words.  The others are compared with their peers, the documents
    of the same language and source (null being a value): one whose robust
    squared distance passes ``cutoff`` is rejected.  The fewer peers there
    are, the more the other documents of the language count, and then all
    documents (``prior`` is the number of peers that count half).  Repeated
    rows are judged alike, each with a row of its own.
    """
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    counts = stored(document_counts(docs).withColumn("base_failed", F.expr(failed)), "text-counts")
    rows = stored(counts.where("not base_failed").select(
        "doc_id", "key", *COUNTS, "base_failed", F.to_json(F.struct("lang", "source")).alias("peers"),
        F.to_json(F.struct("lang")).alias("language"), *[F.expr(e).alias(n) for n, (e, _) in FEATURES.items()]),
        "text-features")
    weight = F.expr(f"n_words / (n_words + {HALF_WEIGHT_WORDS})")
    distance = rows.join(robust_estimates(rows, prior=prior), "peers").withColumn(
        "distance", _distance() / F.greatest("scale", F.lit(1.0)) * weight)
    columns = ["doc_id", "key", *COUNTS, "base_failed", "distance"]
    return distance.select(*columns, (F.col("distance") <= cutoff).alias("kept")).union(
        counts.where("base_failed").select(*columns[:-1], F.lit(None).cast("double"), F.lit(False)))


def keep_good_documents(docs: DataFrame, cutoff: float = CUTOFF, prior: float = PRIOR_DOCUMENTS) -> DataFrame:
    """The documents, with all their columns, that pass the fixed limits and are no outliers among their peers."""
    key = free_name(docs, "row_key")
    rejected = stored(judged_documents(docs, cutoff, prior).where("not kept").select(F.col("key").alias(key))
                      .distinct(), "rejected")
    return docs.withColumn(key, row_key()).join(rejected, key, "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    return judged_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "distance")
