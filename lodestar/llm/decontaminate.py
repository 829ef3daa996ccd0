"""Benchmark decontamination: word windows that documents share with test items, found by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.rows import free_name, row_key, stored
from lodestar.sources.tables import read_table

# A shared run of this many words is always found.
WINDOW_WORDS = 10
# Words per fingerprint.
GRAM_WORDS = 5
GRAMS = WINDOW_WORDS - GRAM_WORDS + 1

# ASCII characters other than digits and letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _cut(text: Column) -> Column:
    """The words of a text as they are written."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def words(text: str = "text") -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; null has none."""
    ascii_only = F.octet_length(text) == F.length(text)
    # lower() would change letters beyond A-Z too; translate() does not, but looks up every character.
    return _cut(F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def _places(count: Column, size: int) -> Column:
    """Start places of the runs of ``size`` among ``count`` things."""
    return F.when(count >= size, F.sequence(F.lit(0), count - size)).otherwise(F.array().cast("array<int>"))


def with_minima(df: DataFrame) -> DataFrame:
    """Adds to a column words: hashes (of words) and minima, the smallest gram hash of every window."""
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    grams = F.transform(_places(F.size("hashes"), GRAM_WORDS),
                        lambda i: F.xxhash64(*[F.get("hashes", i + j) for j in range(GRAM_WORDS)]))
    df = df.withColumn("grams", grams)
    minima = F.transform(_places(F.size("grams"), GRAMS), lambda i: F.least(*[F.get("grams", i + j)
                                                                              for j in range(GRAMS)]))
    return df.withColumn("minima", minima).drop("grams")


def item_windows(items: DataFrame) -> DataFrame:
    """Windows (window, size, print, items) of test items (item_id, text).

    An item shorter than a window is one window of its own; the smallest
    hash of its words is its fingerprint.
    """
    short = F.size("words") < WINDOW_WORDS
    whole = F.array(F.struct(F.array_join("words", " ").alias("window"), F.size("words").alias("size"),
                             F.array_min("hashes").alias("print")))
    runs = F.transform(_places(F.size("words"), WINDOW_WORDS), lambda i: F.struct(
        F.array_join(F.slice("words", i + 1, WINDOW_WORDS), " ").alias("window"),
        F.lit(WINDOW_WORDS).alias("size"), F.get("minima", i).alias("print")))
    return (with_minima(items.select("item_id", words().alias("words"))).where(F.size("words") > 0)
            .select("item_id", F.explode(F.when(short, whole).otherwise(runs)).alias("at")).select("item_id", "at.*")
            .groupBy("window", "size", "print").agg(F.collect_set("item_id").alias("items")))


def contaminated_spans(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that contain a window of a test item: (key, spans, items).

    Every window of a text is represented by its smallest gram hash, so that
    two texts with a common window have a common fingerprint.  Documents'
    distinct fingerprints are joined with those of the items; in documents
    with a match, the windows around it are then compared word for word.
    ``spans`` are the matching windows as sorted (start, stop) word places.
    """
    windows = stored(item_windows(items), "item-windows")
    long_prints = stored(windows.where(F.col("size") == WINDOW_WORDS).select("print").distinct(), "item-prints")
    short = windows.where(F.col("size") < WINDOW_WORDS)
    sizes = sorted(r["size"] for r in short.select("size").distinct().collect())  # nine at most
    keyed = docs.select(row_key().alias("key"), words().alias("words"))
    matched = with_minima(keyed).select("key", F.explode(F.array_distinct("minima")).alias("print")).join(
        long_prints, "print").select("key", "print", F.lit(False).alias("short"))
    if sizes:
        hashes = F.array_distinct(F.transform("words", lambda w: F.xxhash64(w)))
        matched = matched.union(keyed.select("key", F.explode(hashes).alias("print")).join(
            short.select("print").distinct(), "print").select("key", "print", F.lit(True)))
    matched = stored(matched.groupBy("key").agg(
        F.collect_set(F.when(~F.col("short"), F.col("print"))).alias("long_prints"),
        F.collect_set(F.when(F.col("short"), F.col("print"))).alias("short_prints")), "matched-prints")

    near = with_minima(docs.select(row_key().alias("key"), "text").join(matched, "key").withColumn("words", words()))
    starts = [F.transform(F.filter(_places(F.size("words"), WINDOW_WORDS),
                                   lambda i: F.array_contains("long_prints", F.get("minima", i))),
                          lambda i: F.struct(i.alias("start"), F.lit(WINDOW_WORDS).alias("size")))]
    starts += [_short_starts(size) for size in sizes]
    found = F.transform(F.concat(*starts), lambda at: F.struct(
        at["start"].alias("start"), (at["start"] + at["size"]).alias("stop"),
        F.array_join(F.slice("words", at["start"] + 1, at["size"]), " ").alias("window")))
    hits = near.select("key", F.explode(found).alias("at")).select("key", "at.*").join(
        windows.select("window", "items"), "window")
    return hits.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def _short_starts(size: int) -> Column:
    """Places of the windows of a shorter item whose smallest word hash was matched."""
    near = F.filter(_places(F.size("words"), size),
                    lambda i: F.array_contains("short_prints", F.array_min(F.slice("hashes", i + 1, size))))
    return F.transform(near, lambda i: F.struct(i.alias("start"), F.lit(size).alias("size")))


def covered_words(spans: str) -> Column:
    """Number of word places inside sorted (start, stop) spans, which may overlap."""
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    total = F.aggregate(spans, none, lambda done, at: F.struct(
        (done["words"] + F.greatest(at["stop"] - F.greatest(at["start"], done["end"]), F.lit(0))).alias("words"),
        F.greatest(at["stop"], done["end"]).alias("end")))
    return F.coalesce(total["words"], F.lit(0).cast("long"))


def checked_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document (doc_id, text) with n_words, spans and items; spans and items are null in clean ones.

    Null and empty texts have no words.  Repeated rows get the same result
    each; an item without an id marks words but is not listed.
    """
    found = contaminated_spans(docs, items)
    count = F.size(_cut(F.col("text"))).cast("long")
    return docs.select("doc_id", row_key().alias("key"), count.alias("n_words")).join(found, "key", "left").drop("key")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that share no window with a test item."""
    key = free_name(docs, "row_key")
    found = stored(contaminated_spans(docs, items).select(F.col("key").alias(key)), "contaminated")
    return docs.withColumn(key, row_key()).join(found, key, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that also stand in benchmark items, and which items."""
    found = checked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = covered_words("spans")
    ids = F.coalesce(F.sort_array(F.transform("items", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
