"""Current-value tables for prices and macro series, kept by keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.text import parse_number
from ledgerspark.operators.prices import delivery_order
from ledgerspark.sources.keyed import merge_into, read_keyed

PRICE_KEY = ["symbol", "price_date"]
PRICE_COLUMNS = ["symbol", "price_date", "close", "adj_close", "loaded_at"]
PRICE_PARTITION = "price_month"
PRICE_SCHEMA = "symbol string, price_date date, close double, adj_close double, loaded_at timestamp, price_month int"

MACRO_KEY = ["series_id", "obs_date"]
MACRO_COLUMNS = ["series_id", "obs_date", "value", "realtime_start"]
MACRO_PARTITION = "series_id"
MACRO_SCHEMA = "series_id string, obs_date date, value double, realtime_start date"


def price_rows(price_bars: DataFrame) -> DataFrame:
    """Deliveries in table form, tagged with their partition (the month of
    the price date as ``yyyyMM``)."""
    return price_bars.select(*PRICE_COLUMNS).withColumn(
        PRICE_PARTITION, (F.year("price_date") * 100 + F.month("price_date")).cast("int"))


def upsert_prices(spark: SparkSession, path: str, deliveries: DataFrame) -> None:
    """Merge price deliveries into the price table at ``path``; a delivery
    replaces the stored one only when it ranks later (latest ``loaded_at``,
    then the larger ``adj_close``, NULL last)."""
    merge_into(path, price_rows(deliveries), PRICE_KEY, delivery_order, PRICE_PARTITION)


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, PRICE_SCHEMA, PRICE_KEY, delivery_order, PRICE_COLUMNS)


def macro_rows(macro_obs: DataFrame) -> DataFrame:
    """Published vintages in table form, with the value text parsed."""
    return macro_obs.select("series_id", "obs_date", parse_number(F.col("value")).alias("value"),
                            "realtime_start")


def upsert_macro_series(spark: SparkSession, path: str, vintages: DataFrame) -> None:
    """Merge published vintages into the current-values table at ``path``;
    a vintage replaces the stored value only if it was published later."""
    merge_into(path, macro_rows(vintages), MACRO_KEY, lambda: F.col("realtime_start"), MACRO_PARTITION)


def read_macro_table(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, MACRO_SCHEMA, MACRO_KEY, lambda: F.col("realtime_start"), MACRO_COLUMNS)
