"""Keyed JSON messages: decoding, validation, encoding and publishing.

A message is ``key, value`` bytes with its log position ``partition, offset``.
The key is the grouping key exactly as sent; it is never normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmove.functions import payload
from tickmove.operators.validate import RAISING_REASONS, tick_reason, with_listed_flag

DECODED_COLUMNS = ["partition", "offset", "key", "status", "id", "timestamp_ms", "ccy", "price"]
TICK_COLUMNS = ["partition", "offset", "key", "id", "timestamp_ms", "ccy", "price"]


def decode(messages: DataFrame) -> DataFrame:
    """One typed row per message, with ``status``; fields are null unless status is ``ok``.

    ``key`` is the key bytes read as UTF-8 text; the untouched bytes stay in
    ``key_bytes`` and ``value`` for messages that must be kept as they came.
    """
    renamed = messages.select(
        *[c for c in messages.columns if c != "key"],
        F.col("key").alias("key_bytes"),
        F.col("key").cast("string").alias("key"),
    )
    return payload.decode(renamed, "value")


def with_reasons(decoded: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first of null_value, malformed, unknown_ccy,
    missing_timestamp, negative_timestamp, null_key, missing_price, else null."""
    flagged = with_listed_flag(decoded, pairs)
    reason = (
        F.when(F.col("status") != F.lit("ok"), F.col("status"))
        .otherwise(tick_reason(F.col("listed")))
    )
    return flagged.withColumn("reject_reason", reason).drop("listed")


def accepted(reasoned: DataFrame) -> DataFrame:
    return reasoned.where(F.col("reject_reason").isNull())


def strict(reasoned: DataFrame) -> DataFrame:
    """Usable messages only, failing the job on any message with a raising reason.

    Messages without a key or with a negative time are skipped.  The check is
    an expression evaluated on every row, so it runs on the executors.
    """
    failure = F.raise_error(
        F.concat(
            F.lit("strict validation: "), F.col("reject_reason"),
            F.lit(" at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"),
        )
    )
    # The failure sits inside the filter's own CASE, so it is evaluated for
    # every row and cannot be pruned or short-circuited away.
    keep = F.when(F.col("reject_reason").isin(*RAISING_REASONS), failure.cast("boolean")).otherwise(
        F.col("reject_reason").isNull()
    )
    return reasoned.where(keep)


def encode(ticks: DataFrame) -> DataFrame:
    """``seq, key, value``: UTF-8 key bytes and a JSON payload with all four fields, nulls included."""
    one_per_seq = ticks.dropDuplicates(["seq"])
    body = F.struct(
        F.col("id").alias("id"),
        F.col("timestamp_ms").alias("timestampMs"),
        F.col("ccy").alias("ccy"),
        F.col("price").alias("price"),
    )
    return one_per_seq.select(
        "seq",
        F.col("key").cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )
