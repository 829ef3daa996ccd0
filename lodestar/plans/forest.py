"""Online role-playing game: who pays, how much, for what, and data checks.

A payer is a player with at least one purchase above zero in the purchase
log.  Purchases repeat a ``transaction_id`` only as exact copies, so every
job first makes them distinct by that id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.periods import with_scalars
from lodestar.operators.prep import trim_outliers
from lodestar.operators.quantiles import exact_median
from lodestar.operators.ranking import global_rank
from lodestar.session import materialize
from lodestar.sources.tables import read_table

# What the purchase log covers.
LOG_START, LOG_END = dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.dropDuplicates(["transaction_id"])


def _paid(purchases: DataFrame) -> F.Column:
    return F.col("amount") > 0


def first_purchase_delay_from(accounts: DataFrame, players: DataFrame, purchases: DataFrame,
                              log_start: dt.datetime = LOG_START, log_end: dt.datetime = LOG_END,
                              horizons: Sequence[int] = (1, 7, 30, 90)) -> DataFrame:
    """Per race and horizon in days: share of players who paid for something within it after registration.

    A player counts for a horizon only if the purchase log covers all of it,
    so those who registered late are missing from both counts.
    """
    entered = accounts.where(F.col("registered_at") >= F.lit(log_start)).select("player_id", "registered_at")
    entered = entered.join(players.select("player_id", "race"), "player_id")
    paid = purchases.where(_paid(purchases)).select("player_id", "ts")
    first = (paid.join(entered, "player_id").where("ts >= registered_at").groupBy("player_id").agg(F.min("ts").alias("ts")))
    days = F.explode(F.array(*map(F.lit, horizons))).alias("days")
    until = F.col("registered_at") + F.make_dt_interval("days")
    seen = until <= F.lit(log_end)
    counts = (entered.join(first, "player_id", "left").select("race", "registered_at", "ts", days).groupBy("race", "days")
              .agg(F.count_if(seen).alias("players"), F.count_if(seen & (F.col("ts") <= until)).alias("buyers")))
    return counts.withColumn("share", F.try_divide("buyers", "players"))


def forest_first_purchase_delay(spark: SparkSession, tables: str) -> DataFrame:
    """How soon new players make their first paid purchase, per race."""
    return first_purchase_delay_from(*(read_table(spark, tables, f"forest_{name}")
                                       for name in ("accounts", "players", "purchases")))


def player_spend(purchases: DataFrame) -> DataFrame:
    """Per player with purchases: paid purchases, their amount and zero-amount purchases."""
    return purchases.groupBy("player_id").agg(
        F.count_if(_paid(purchases)).alias("paid_purchases"),
        F.sum(F.when(_paid(purchases), F.col("amount"))).alias("spend"),
        F.count_if(F.col("amount") == 0).alias("zero_purchases"))


def payer_share_from(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Players, payers, payer share and lift per race and class value, and for all players."""
    payers = (purchases.filter(_paid(purchases)).select("player_id").distinct()
              .withColumn("is_payer", F.lit(1)))
    flagged = materialize(players.select("player_id", "race", "char_class").join(payers, "player_id", "left")
                          .withColumn("is_payer", F.coalesce(F.col("is_payer"), F.lit(0))))
    long = flagged.unpivot(["player_id", "is_payer"], ["race", "char_class"], "attribute", "value")
    per_value = long.groupBy("attribute", "value").agg(
        F.count("*").alias("players"), F.sum("is_payer").cast("long").alias("payers"))
    overall = flagged.agg(F.count("*").alias("players"), F.sum("is_payer").cast("long").alias("payers"))
    rows = per_value.unionByName(
        overall.select(F.lit("all").alias("attribute"), F.lit(None).cast("string").alias("value"), "players", "payers"))
    total = overall.select((F.col("payers") / F.col("players")).alias("overall_share"))
    share = F.col("payers") / F.col("players")
    return with_scalars(rows, total).select(
        "attribute", "value", "players", "payers", share.alias("payer_share"),
        F.when(F.col("overall_share") != 0, share / F.col("overall_share")).alias("lift"))


def forest_payer_share(spark: SparkSession, tables: str) -> DataFrame:
    """Payer share and lift per race and character class."""
    return payer_share_from(read_table(spark, tables, "forest_players"),
                            distinct_purchases(read_table(spark, tables, "forest_purchases")))


def payer_race_class_from(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Payer share per race and class together, and its surplus over what both traits alone suggest.

    Players are counted per combination first; all further sums run over
    these few rows.
    """
    payers = purchases.filter(_paid(purchases)).select("player_id").distinct().withColumn("is_payer", F.lit(1))
    counts = materialize(players.select("player_id", "race", "char_class").join(payers, "player_id", "left")
                         .groupBy("race", "char_class")
                         .agg(F.count("*").alias("players"), F.count("is_payer").alias("payers")))

    def share_over(*keys: str) -> Column:
        over = Window.partitionBy(*keys)
        return F.sum("payers").over(over) / F.sum("players").over(over)

    total = counts.agg((F.sum("payers") / F.sum("players")).alias("total"))
    rows = with_scalars(counts.withColumns({"of_race": share_over("race"), "of_class": share_over("char_class"),
                                            "payer_share": F.col("payers") / F.col("players")}), total)
    expected = F.when(F.col("total") != 0, F.col("of_race") * F.col("of_class") / F.col("total"))
    return rows.select("race", "char_class", "players", "payers", "payer_share",
                       F.when(F.col("total") != 0, F.col("payer_share") / F.col("total")).alias("lift"),
                       expected.alias("expected"), (F.col("payer_share") - expected).alias("surplus"))


def forest_payer_race_class(spark: SparkSession, tables: str) -> DataFrame:
    """Payer share of every combination of race and character class."""
    return payer_race_class_from(read_table(spark, tables, "forest_players"),
                                 read_table(spark, tables, "forest_purchases"))


def purchase_activity_from(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per race: payers, paid purchases and spend (per payer), mean and median paid amount, zero purchases."""
    # Feeds the per-race aggregate and both passes of the exact median: joined once.
    known = materialize(purchases.join(players.select("player_id", "race"), "player_id")
                        .select("race", "player_id", "amount"))
    paid = known.filter(F.col("amount") > 0)
    per_race = known.groupBy("race").agg(
        F.count_distinct(F.when(F.col("amount") > 0, F.col("player_id"))).alias("payers"),
        F.count_if(F.col("amount") > 0).alias("purchases"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("spend"),
        F.avg(F.when(F.col("amount") > 0, F.col("amount"))).alias("mean_amount"),
        F.count_if(F.col("amount") == 0).alias("zero_purchases"))
    races = players.select("race").distinct()
    out = (races.join(per_race, "race", "left")
           .join(exact_median(paid, ["race"], "amount", "median_amount"), "race", "left"))
    zero = F.lit(0).cast("long")
    payers = F.coalesce(F.col("payers"), zero)
    purchases_n = F.coalesce(F.col("purchases"), zero)
    spend = F.coalesce(F.col("spend"), F.lit(0.0))
    return out.select(
        "race", payers.alias("payers"), purchases_n.alias("purchases"),
        F.when(payers > 0, purchases_n / payers).alias("purchases_per_payer"),
        spend.alias("spend"), F.when(payers > 0, spend / payers).alias("spend_per_payer"),
        "mean_amount", "median_amount", F.coalesce(F.col("zero_purchases"), zero).alias("zero_purchases"))


def forest_purchase_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase activity per race with zero-amount purchases counted apart."""
    return purchase_activity_from(read_table(spark, tables, "forest_players"),
                                  distinct_purchases(read_table(spark, tables, "forest_purchases")))


def item_popularity_from(purchases: DataFrame) -> DataFrame:
    """Per item: paid purchases and their share, buyers and their share of all payers, rank."""
    paid = purchases.filter(F.col("amount") > 0)
    items = paid.groupBy("item_code").agg(F.count("*").alias("purchases"),
                                          F.count_distinct("player_id").alias("buyers"))
    totals = paid.agg(F.count("*").alias("all_purchases"), F.count_distinct("player_id").alias("all_payers"))
    ranked = global_rank(items, "purchases", tiebreak=[F.col("item_code").asc()], method="row_number")
    return with_scalars(ranked, totals).select(
        "item_code", "purchases", (F.col("purchases") / F.col("all_purchases")).alias("purchase_share"),
        "buyers", (F.col("buyers") / F.col("all_payers")).alias("buyer_share"), "rank")


def forest_item_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Item popularity among paid purchases."""
    return item_popularity_from(distinct_purchases(read_table(spark, tables, "forest_purchases")))


def amount_outliers_from(purchases: DataFrame, lo_q: float = 0.01, hi_q: float = 0.99) -> DataFrame:
    """Paid purchases inside the [1st, 99th] percentile of paid amounts, with the bounds."""
    paid = purchases.filter(F.col("amount") > 0)
    kept = trim_outliers(paid, ["amount"], lo_q, hi_q, bounds_as=("lo", "hi"))
    return kept.select("transaction_id", "player_id", "amount", "lo", "hi")


def forest_amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Paid purchases kept after trimming the extreme percentiles."""
    return amount_outliers_from(distinct_purchases(read_table(spark, tables, "forest_purchases")))


def payer_flag_audit_from(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Players whose stored paying flag disagrees with the purchase log."""
    spend = player_spend(purchases)
    joined = players.select("player_id", F.col("payer").alias("payer_flag")).join(spend, "player_id", "left")
    paid_n = F.coalesce(F.col("paid_purchases"), F.lit(0).cast("long"))
    log_payer = F.when(paid_n > 0, 1).otherwise(0)
    return (joined.filter(F.col("payer_flag") != log_payer)
            .select("player_id", "payer_flag", paid_n.alias("paid_purchases"),
                    F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend")))


def forest_payer_flag_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Players whose paying flag contradicts their purchases."""
    return payer_flag_audit_from(read_table(spark, tables, "forest_players"),
                                 distinct_purchases(read_table(spark, tables, "forest_purchases")))
