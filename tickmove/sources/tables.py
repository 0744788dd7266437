"""Typed readers for the tables a tick folder holds.

Every reader passes an explicit schema, so a file with a drifting schema fails
loudly instead of silently changing the query, and Parquet column pruning and
filter pushdown apply from the first operator on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE = T.DecimalType(27, 8)
DIFFERENCE = T.DecimalType(38, 8)

TICKS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("ccy", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("seq", T.LongType()),
])

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

PAIRS = T.StructType([
    T.StructField("ccy", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("price_scale", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

WINDOW_SPECS = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("size_s", T.IntegerType()),
    T.StructField("advance_s", T.IntegerType()),
    T.StructField("grace_s", T.IntegerType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("close_ms", T.LongType()),
    T.StructField("price", PRICE),
])

RESULT_UPDATES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("difference", DIFFERENCE),
    T.StructField("batch_id", T.LongType()),
])

WINDOW_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "ticks": TICKS,
    "tick_log": MESSAGES,
    "pairs": PAIRS,
    "window_specs": WINDOW_SPECS,
    "price_history": PRICE_HISTORY,
    "result_updates": RESULT_UPDATES,
    "window_lookups": WINDOW_LOOKUPS,
    "events": EVENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticks")


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pairs")


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_log")
