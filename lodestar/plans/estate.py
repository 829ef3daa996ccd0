"""Real-estate listings of a city and its region: quality checks and repairs,
duplicate listings, profiling, price histograms, imputation and segment ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.text import lower_trim
from lodestar.operators.joins import join_on_keys
from lodestar.operators.prep import dedupe_first, histogram, impute_by_group
from lodestar.operators.profile import profile_columns
from lodestar.operators.quantiles import exact_quantiles_many
from lodestar.session import materialize
from lodestar.sources.tables import read_table

MAIN_CITY = "Невоград"
# Inclusive plausible ranges of listing values (floor is checked against floors_total).
QUALITY_BOUNDS = {
    "ceiling_height": (2.0, 5.0),
    "total_area": (10.0, 900.0),
    "last_price": (100_000.0, 1e9),
    "rooms": (0.0, 19.0),
}
CEILING_RANGE = (2.0, 5.0)
# Left-closed bands of total area in square metres and their labels.
AREA_BANDS = [(None, 35.0, "lt35"), (35.0, 50.0, "35_50"), (50.0, 70.0, "50_70"), (70.0, 100.0, "70_100"),
              (100.0, None, "ge100")]
HISTOGRAM_BINS = 20


def _ads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "estate_ads").distinct()


def area_of(locality: F.Column) -> F.Column:
    """'city' for the main city, else 'region'."""
    return F.when(locality == F.lit(MAIN_CITY), F.lit("city")).otherwise(F.lit("region"))


def quality_check_from(ads: DataFrame) -> DataFrame:
    """Every out-of-range value as a finding; ceiling heights entered ten times too large are repaired."""
    checks = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"),
                       F.lit(lo).alias("lower"), F.lit(hi).alias("upper"))
              for c, (lo, hi) in QUALITY_BOUNDS.items()]
    checks.append(F.struct(F.lit("floor").alias("column"), F.col("floor").cast("double").alias("value"),
                           F.lit(1.0).alias("lower"), F.col("floors_total").cast("double").alias("upper")))
    rows = ads.select("ad_id", F.explode(F.array(*checks)).alias("c")).select("ad_id", "c.*")
    outside = F.col("value").isNotNull() & (
        (F.col("value") < F.col("lower")) | (F.col("upper").isNotNull() & (F.col("value") > F.col("upper"))))
    lo, hi = CEILING_RANGE
    fixable = (F.col("column") == "ceiling_height") & (F.col("value") / 10).between(lo, hi)
    return rows.filter(outside).select(
        "ad_id", "column", "value", F.when(fixable, F.lit("fixed")).otherwise(F.lit("flagged")).alias("action"),
        F.when(fixable, F.col("value") / 10).alias("fixed_value"))


def estate_quality_check(spark: SparkSession, tables: str) -> DataFrame:
    """Implausible listing values, flagged or repaired."""
    return quality_check_from(_ads(spark, tables))


def band_of(area: F.Column) -> F.Column:
    expr = None
    for lo, hi, label in AREA_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (area >= F.lit(lo))
        if hi is not None:
            cond = cond & (area < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def segment_attractiveness_from(ads: DataFrame) -> DataFrame:
    """Per (city or region, area band): ads, closed share, median days to close, median price per m², rank."""
    rows = (ads.filter(F.col("locality").isNotNull())
            .select(area_of(F.col("locality")).alias("area"), band_of(F.col("total_area")).alias("band"),
                    "days_exposition", "rooms", F.try_divide(F.col("last_price"), F.col("total_area")).alias("ppm")))
    # Feeds the counts and both passes of the medians: the whole-row dedup below it runs once.
    rows = materialize(rows)
    keys = ["area", "band"]
    base = rows.groupBy(*keys).agg(
        F.count("*").alias("ads"), (F.count("days_exposition") / F.count("*")).alias("closed_share"),
        F.avg("rooms").alias("mean_rooms"))
    medians = exact_quantiles_many(rows, keys, [("days_exposition", 0.5, "median_days"), ("ppm", 0.5, "median_ppm")])
    out = join_on_keys(base, medians, keys, "left")
    w = Window.partitionBy("area").orderBy(F.col("closed_share").desc(), F.col("median_days").asc_nulls_last())
    return out.select("area", "band", "ads", "closed_share", "median_days", "median_ppm", "mean_rooms",
                      F.dense_rank().over(w).cast("int").alias("rank"))


def estate_segment_attractiveness(spark: SparkSession, tables: str) -> DataFrame:
    """Real-estate segments ranked by how often and how fast their ads close."""
    return segment_attractiveness_from(_ads(spark, tables))


def price_trend_from(ads: DataFrame) -> DataFrame:
    """Monthly market price of new listings in the main city and in the rest of the region.

    Per area ('city' or 'region') and month of first exposition: new
    listings, the exact median price per square metre (distributed, see
    ``exact_quantiles``) and its growth over the previous calendar month
    (NULL when that month had no priced listing).  The growth window runs
    over the aggregated (area, month) rows only.
    """
    rows = (ads.filter(F.col("locality").isNotNull() & F.col("first_day_exposition").isNotNull())
            .select(area_of(F.col("locality")).alias("area"),
                    F.trunc(F.to_date("first_day_exposition"), "month").alias("month"),
                    F.try_divide(F.col("last_price"), F.col("total_area")).alias("ppm")))
    # Feeds the counts and both passes of the median: the whole-row dedup below it runs once.
    rows = materialize(rows)
    keys = ["area", "month"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("listings"))
    medians = exact_quantiles_many(rows, keys, [("ppm", 0.5, "median_ppm")])
    out = join_on_keys(counts, medians, keys, "left")
    w = Window.partitionBy("area").orderBy("month")
    prev = F.lag(F.struct("month", "median_ppm")).over(w)
    follows = prev.getField("month") == F.add_months(F.col("month"), -1)
    growth = F.when(follows, F.try_divide(F.col("median_ppm"), prev.getField("median_ppm")) - 1)
    return out.select("area", "month", "listings", "median_ppm", growth.alias("growth"))


def estate_price_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly median price per square metre of new listings, city against region."""
    return price_trend_from(_ads(spark, tables))


def estate_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of every listing column as stored."""
    return profile_columns(read_table(spark, tables, "estate_ads"))


def price_histogram_from(ads: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of price per m² per area, with empty bins (one bin for a constant area)."""
    rows = ads.filter(F.col("locality").isNotNull()).select(
        area_of(F.col("locality")).alias("area"), F.try_divide(F.col("last_price"), F.col("total_area")).alias("x"))
    # The bounds and the counts both read the rows: the whole-row dedup below them runs once.
    return histogram(materialize(rows), "x", bins, ["area"])


def estate_price_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Histogram of price per square metre for the city and the region."""
    return price_histogram_from(_ads(spark, tables))


def impute_ceiling_from(ads: DataFrame) -> DataFrame:
    """Missing or implausible ceiling heights filled with the median of buildings of the same height,
    else the overall median."""
    lo, hi = CEILING_RANGE
    # The medians and the fill all read the rows: the whole-row dedup below them runs once.
    rows = materialize(ads.select("ad_id", "floors_total", "ceiling_height"))
    filled = impute_by_group(rows, "ceiling_height", ["floors_total"], "median", F.col("ceiling_height").between(lo, hi))
    return filled.select("ad_id", "ceiling_height", "was_imputed")


def estate_impute_ceiling(spark: SparkSession, tables: str) -> DataFrame:
    """Ceiling heights with missing values imputed and marked."""
    return impute_ceiling_from(_ads(spark, tables))


def listing_dedupe_from(ads: DataFrame) -> DataFrame:
    """One listing per (normalized locality, area, rooms, floor, floors total, publication time);
    the smallest ad id speaks for the group."""
    key = [F.translate(lower_trim("locality"), "ё", "е"), F.col("total_area"), F.col("rooms"), F.col("floor"), F.col("floors_total"),
           F.col("first_day_exposition")]
    rows = ads.select("ad_id", "last_price", "days_exposition", *[c for c in ads.columns if c not in
                                                                  ("ad_id", "last_price", "days_exposition")])
    out = dedupe_first(rows, key, ["ad_id", "last_price", "days_exposition"], "copies")
    return out.select("ad_id", "last_price", "days_exposition", "copies")


def estate_listing_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Listings collapsed over exact repeats and republications of the same flat."""
    return listing_dedupe_from(read_table(spark, tables, "estate_ads"))
