"""Conference talks: figures per topic and year for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import lower_trim
from lodestar.operators.joins import join_on_keys
from lodestar.operators.quantiles import exact_quantiles_many
from lodestar.session import materialize
from lodestar.sources.tables import read_table


def talk_statistics_from(talks: DataFrame) -> DataFrame:
    """Talks, speakers, audience, length, discussion and the most viewed talk per topic and year.

    A talk counts once for each of its topics and once for the year as a
    whole (topic NULL), whether it has topics or not.
    """
    topics = F.array_distinct(F.filter(F.transform("tags", lower_trim), lambda t: t != ""))
    rows = talks.distinct().select(
        F.explode(F.concat(F.coalesce(topics, F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))).alias("topic"),
        F.year("published_at").alias("year"), "talk_id", lower_trim("speaker").alias("speaker"), "views",
        (F.col("duration_s") / 60).alias("minutes"), "comments")
    rows = materialize(rows)
    keys = ["topic", "year"]
    discussed = F.col("comments").isNotNull() & F.col("views").isNotNull()
    most_viewed = F.max(F.when(F.col("views").isNotNull(), F.struct("views", (-F.col("talk_id")).alias("id"))))
    figures = rows.groupBy(*keys).agg(
        F.count("*").alias("talks"), F.count_distinct("speaker").alias("speakers"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
        F.try_divide(1000 * F.sum(F.when(discussed, F.col("comments"))), F.sum(F.when(discussed, F.col("views"))))
        .alias("comments_per_1000"), (-most_viewed["id"]).alias("top_talk_id"))
    medians = exact_quantiles_many(rows, keys, [("views", 0.5, "median_views"), ("minutes", 0.5, "median_minutes")])
    return join_on_keys(figures, medians, keys, "left").select(
        *keys, "talks", "speakers", "views", "median_views", "median_minutes", "comments_per_1000", "top_talk_id")


def talk_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard data of conference talks."""
    return talk_statistics_from(read_table(spark, tables, "talks"))
