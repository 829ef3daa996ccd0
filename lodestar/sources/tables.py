"""Typed scans of the stored tables.

Each table is read with a fixed schema (no inference), so a changed file
fails loudly instead of silently changing types.  Filters and column
selections applied later reach the Parquet scan (predicate pushdown and
column pruning), so callers never need to prune by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "app_visits": _schema(
        ("user_id", T.LongType()), ("region", T.StringType()), ("device", T.StringType()),
        ("channel", T.StringType()), ("session_start", _TS), ("session_end", _TS)),
    "app_orders": _schema(("user_id", T.LongType()), ("event_dt", _TS), ("revenue", _MONEY)),
    "ad_costs": _schema(
        ("dt", T.DateType()), ("channel", T.StringType()), ("costs", T.DoubleType()),
        ("loaded_at", _TS)),
    "feed_events": _schema(
        ("event_id", T.LongType()), ("user_id", T.LongType()), ("ts", _TS), ("received_at", _TS),
        ("event", T.StringType()), ("post_id", T.LongType()), ("test_name", T.StringType()),
        ("test_group", T.StringType()), ("device", T.StringType())),
    "delivery_orders": _schema(
        ("order_id", T.LongType()), ("updated_at", _TS), ("status", T.StringType()),
        ("user_id", T.LongType()), ("partner_id", T.LongType()), ("city", T.StringType()),
        ("created_at", _TS), ("amount", _MONEY), ("delivery_fee", _MONEY),
        ("commission", T.DoubleType()), ("dishes", T.ArrayType(T.StringType())),
        ("rating", T.IntegerType())),
    "eateries": _schema(
        ("venue_id", T.LongType()), ("name", T.StringType()), ("category", T.StringType()),
        ("address", T.StringType()), ("district", T.StringType()), ("chain", T.IntegerType()),
        ("rating", T.DoubleType()), ("seats", T.IntegerType()), ("avg_bill", T.StringType()),
        ("hours", T.StringType())),
    "estate_ads": _schema(
        ("ad_id", T.LongType()), ("first_day_exposition", _TS), ("days_exposition", T.DoubleType()),
        ("last_price", T.DoubleType()), ("total_area", T.DoubleType()),
        ("living_area", T.DoubleType()), ("rooms", T.IntegerType()),
        ("ceiling_height", T.DoubleType()), ("floor", T.IntegerType()),
        ("floors_total", T.IntegerType()), ("is_apartment", T.BooleanType()),
        ("locality", T.StringType()), ("airports_nearest", T.DoubleType()),
        ("parks_around", T.IntegerType())),
    "game_titles": _schema(
        ("name", T.StringType()), ("platform", T.StringType()),
        ("year_of_release", T.DoubleType()), ("genre", T.StringType()),
        ("na_sales", T.DoubleType()), ("eu_sales", T.DoubleType()), ("jp_sales", T.DoubleType()),
        ("other_sales", T.DoubleType()), ("critic_score", T.DoubleType()),
        ("user_score", T.StringType()), ("rating", T.StringType())),
    "forest_players": _schema(
        ("player_id", T.LongType()), ("nickname", T.StringType()), ("race", T.StringType()),
        ("char_class", T.StringType()), ("location", T.StringType()), ("registered_at", _TS),
        ("payer", T.IntegerType())),
    "forest_purchases": _schema(
        ("transaction_id", T.LongType()), ("player_id", T.LongType()), ("ts", _TS),
        ("item_code", T.IntegerType()), ("amount", T.DoubleType()), ("seller_id", T.StringType())),
    "forest_accounts": _schema(
        ("player_id", T.LongType()), ("registered_at", _TS), ("source", T.StringType())),
    "talks": _schema(
        ("talk_id", T.LongType()), ("title", T.StringType()), ("speaker", T.StringType()),
        ("event", T.StringType()), ("published_at", _TS), ("tags", T.ArrayType(T.StringType())),
        ("duration_s", T.IntegerType()), ("views", T.LongType()), ("comments", T.IntegerType())),
    "match_players": _schema(
        ("match_id", T.LongType()), ("started_at", _TS), ("duration_s", T.IntegerType()),
        ("player_id", T.LongType()), ("side", T.StringType()), ("hero", T.StringType()),
        ("won", T.BooleanType()), ("kills", T.IntegerType()), ("deaths", T.IntegerType())),
    "labelled_vectors": _schema(
        ("vector_id", T.LongType()), ("features", T.ArrayType(T.FloatType())), ("label", T.IntegerType())),
    "wells": _schema(
        ("well_id", T.LongType()), ("porosity", T.DoubleType()), ("permeability", T.DoubleType()),
        ("acoustic_impedance", T.DoubleType()), ("brittleness", T.DoubleType()),
        ("organic_carbon", T.DoubleType()), ("vitrinite_reflectance", T.DoubleType()),
        ("extr_per_day", T.DoubleType())),
    "book_pages": _schema(
        ("page_id", T.LongType()), ("url", T.StringType()), ("fetched_at", _TS),
        ("status", T.IntegerType()), ("html", T.StringType())),
    "orders": _schema(
        ("o_orderkey", T.LongType()), ("o_custkey", T.LongType()), ("o_orderstatus", T.StringType()),
        ("o_totalprice", T.DoubleType()), ("o_orderdate", _TS), ("o_orderpriority", T.StringType())),
    "lineitem": _schema(
        ("l_orderkey", T.LongType()), ("l_partkey", T.LongType()), ("l_suppkey", T.LongType()),
        ("l_linenumber", T.IntegerType()), ("l_quantity", T.DoubleType()),
        ("l_extendedprice", T.DoubleType()), ("l_discount", T.DoubleType()),
        ("l_tax", T.DoubleType()), ("l_returnflag", T.StringType()),
        ("l_linestatus", T.StringType()), ("l_shipdate", _TS)),
    "part": _schema(
        ("p_partkey", T.LongType()), ("p_name", T.StringType()), ("p_brand", T.StringType()),
        ("p_type", T.StringType()), ("p_size", T.IntegerType()), ("p_retailprice", T.DoubleType())),
    "documents": _schema(
        ("doc_id", T.LongType()), ("text", T.StringType()), ("lang", T.StringType()),
        ("source", T.StringType()), ("n_chars", T.LongType())),
    "embeddings": _schema(
        ("vec_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType())), ("label", T.IntegerType())),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its fixed schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder (or a glob of Parquet files) as a stream with its fixed schema.

    New files dropped into the folder become new micro-batches; a stream
    reader always needs the schema up front.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream_path(root: str, name: str) -> str:
    """A glob that a file stream source accepts for one stored table file."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Register tables as temporary views for ad hoc SQL over them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
