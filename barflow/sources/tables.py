"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema keeps a job from depending on whatever a
file happens to contain, and lets Catalyst prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PRICE_FIELDS = [
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
]

# Raw bars as a loader delivers them: one row per delivered bar.
BAR_LOADS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        *_PRICE_FIELDS,
        T.StructField("volume", T.DoubleType()),
    ]
)

# Clean bars: one current row per (ticker, date).
BARS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        *_PRICE_FIELDS,
        T.StructField("volume", T.LongType()),
    ]
)

LOAD_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

WATCHLISTS_SCHEMA = T.StructType(
    [
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("benchmark", T.StringType()),
        T.StructField("risk_free_rate", T.DoubleType()),
        T.StructField("currency_symbol", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

WATCHLIST_MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# Splits and dividends: prices before ex_date are multiplied by the factor.
CORPORATE_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("factor", T.DoubleType()),
    ]
)

OHLCV_STRUCT = T.StructType(
    [
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

SCHEMAS = {
    "bar_loads": BAR_LOADS_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "watchlist_members": WATCHLIST_MEMBERS_SCHEMA,
    "corporate_actions": CORPORATE_ACTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (vendor frames keep the file's)."""
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_bar_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_loads")


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlists")


def read_watchlist_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist_members")


def read_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corporate_actions")


def read_vendor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_frames")
