"""Folders of messages and results that jobs write and read back.

Layouts:

* message log: ``<dir>/partition=<p>/`` Parquet files of ``offset, key, value``,
  each key in exactly one partition and offsets rising in arrival order;
* result table: ``<dir>/`` Parquet files of ``key, window_start_ms,
  window_end_ms, difference``, replaced as a whole;
* split log: ``<dir>/part=ticks/`` accepted decoded ticks and ``<dir>/part=quarantine/``
  rejected messages with their reason, bytes untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.operators import messages, scan

SPLIT_SCHEMA = (
    "key_bytes binary, value binary, partition int, offset bigint, key string, status string, id string, "
    "timestamp_ms bigint, ccy string, price decimal(27,8), reject_reason string, part string"
)


def publish(spark: SparkSession, encoded: DataFrame, out_dir: str, partitions: int) -> DataFrame:
    """Write ``seq, key, value`` messages to a log of ``partitions`` partitions and read them back.

    A key's partition is a hash of its bytes, so one key always lands in one
    partition.  Offsets number each partition's messages in ``seq`` order,
    computed as a bucketed scan rather than a window over a whole partition.
    """
    routed = encoded.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    numbered = scan.row_numbers(
        routed, ["partition"], ["seq"], scan.bucket_of("seq", scan.SEQ_BUCKET), out="_rn"
    ).withColumn("offset", F.col("_rn") - 1)
    (
        numbered.select("partition", "offset", "key", "value")
        .repartitionByRange("partition", "offset")
        .sortWithinPartitions("partition", "offset")
        .write.mode("errorifexists")
        .partitionBy("partition")
        .parquet(out_dir)
    )
    return read_log(spark, out_dir)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a published log folder as ``partition, offset, key, value``."""
    schema = "offset bigint, key binary, value binary, partition int"
    return spark.read.schema(schema).parquet(log_dir).select("partition", "offset", "key", "value")


def replace_table(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Replace the table at ``out_dir`` with ``rows`` and return it as read back."""
    rows.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)


def write_split(spark: SparkSession, reasoned: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted ticks and quarantined messages in one pass over the log; returns the quarantine."""
    rejected = F.col("reject_reason").isNotNull()
    part = F.when(rejected, F.lit("quarantine")).otherwise(F.lit("ticks"))
    (
        reasoned.withColumn("value", F.when(rejected, F.col("value")))
        .select("key_bytes", "value", *messages.DECODED_COLUMNS, "reject_reason", part.alias("part"))
        .write.mode("errorifexists")
        .partitionBy("part")
        .parquet(out_dir)
    )
    return read_quarantine(spark, out_dir)


def _read_split(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    return spark.read.schema(SPLIT_SCHEMA).parquet(out_dir).where(F.col("part") == part)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected messages of a split log, bytes untouched, with their reasons."""
    return _read_split(spark, out_dir, "quarantine").select(
        "partition", "offset", F.col("key_bytes").alias("key"), "value", "reject_reason"
    )


def read_accepted(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decoded ticks of a split log."""
    return _read_split(spark, out_dir, "ticks").select(*messages.TICK_COLUMNS)
