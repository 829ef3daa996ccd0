"""Match dashboard statistics per team or character, and which heroes win together.

Input of the dashboard: one row per (match_id, entity, won) participation;
an entity may appear more than once in a match (it counts once, and wins if
any copy won).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.pairs import pair_counts
from lodestar.operators.periods import with_scalars
from lodestar.session import materialize
from lodestar.sources.tables import read_table


def match_stats_from(participants: DataFrame) -> DataFrame:
    """Per entity: matches it appears in, wins, win rate and share of all matches."""
    pairs = participants.groupBy("match_id", "entity").agg(F.bool_or("won").alias("won"))
    per_entity = pairs.groupBy("entity").agg(F.count("*").alias("appearances"),
                                             F.count_if("won").alias("wins"))
    matches = participants.agg(F.count_distinct("match_id").alias("matches"))
    return with_scalars(per_entity, matches).select(
        "entity", "appearances", "wins", (F.col("wins") / F.col("appearances")).alias("win_rate"),
        (F.col("appearances") / F.col("matches")).alias("match_share"))


def hero_pairs_from(players: DataFrame) -> DataFrame:
    """Win rate of every two heroes on one side, against the mean of their own win rates.

    Rows of matches without a result are left out.
    """
    played = materialize(players.where("won is not null").select(
        "match_id", "side", F.lower(F.trim("hero")).alias("hero"), "won"))
    pairs = pair_counts(played, ["match_id", "side"], "hero", mark="won")
    rate = F.col("marked") / F.col("baskets")
    expected = (F.col("marked_a") / F.col("baskets_a") + F.col("marked_b") / F.col("baskets_b")) / 2
    return pairs.select(F.col("item_a").alias("hero_a"), F.col("item_b").alias("hero_b"),
                        F.col("baskets").alias("matches"), F.col("marked").alias("wins"), rate.alias("win_rate"),
                        expected.alias("expected"), (rate - expected).alias("synergy"))


def match_hero_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Which heroes win more together than apart."""
    return hero_pairs_from(read_table(spark, tables, "match_players"))
