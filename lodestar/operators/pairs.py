"""Counts how often two things are found together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members of one basket that are paired in one row at a time.
PART = 200


def pair_counts(items: DataFrame, basket: Sequence[str], item: str, mark: str | None = None,
                part: int = PART) -> DataFrame:
    """Pairs of different items of one basket, with the baskets that hold both and each.

    Returns item_a, item_b (a before b), baskets, baskets_a, baskets_b and,
    with a boolean column ``mark``, marked, marked_a and marked_b: the
    baskets where both, or each, are marked.  An item counts once per basket
    and is marked there if any of its rows is.  Null items are left out.

    A basket of more than ``part`` items is cut by a hash of the item, and
    every two parts meet in a row of their own, so neither a long basket nor
    a common item fills one task.  ``items`` is read three times.
    """
    basket = list(basket)
    flag = F.bool_or(F.coalesce(F.col(mark), F.lit(False))) if mark else F.first(F.lit(True))
    once = items.where(F.col(item).isNotNull()).groupBy(*basket, F.col(item).alias("item")).agg(flag.alias("mark"))
    parts = F.ceil(F.count("*") / part).cast("int")
    long = once.groupBy(*basket).agg(parts.alias("parts")).where("parts > 1")
    own, other = F.col("own"), F.col("other")
    dealt = (once.join(long, basket, "left").withColumn("own", F.coalesce(F.pmod(F.xxhash64("item"), "parts").cast("int"), F.lit(0)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts") - 1, F.lit(0)))))
             .groupBy(*basket, F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
             .agg(F.collect_list(F.struct("item", "mark", "own")).alias("members")))
    later = F.filter("members", lambda x: (x["item"] > F.col("a.item")) & (
        (F.col("low") == F.col("high")) | (x["own"] != F.col("a.own"))))
    pairs = (dealt.withColumn("a", F.explode("members")).withColumn("b", F.explode(later))
             .groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
             .agg(F.count("*").alias("baskets"), F.count_if(F.col("a.mark") & F.col("b.mark")).alias("marked")))
    singles = once.groupBy("item").agg(F.count("*").alias("baskets"), F.count_if("mark").alias("marked"))
    for side in "ab":
        pairs = pairs.join(singles.select(*(F.col(c).alias(f"{c}_{side}") for c in singles.columns)), f"item_{side}")
    return pairs if mark else pairs.drop("marked", "marked_a", "marked_b")
