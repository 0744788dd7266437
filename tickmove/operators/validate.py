"""Which tick rows and log messages can be used.

A row is usable when it has a key, an event time that is not negative and a
price, and its ``ccy`` is either absent or exactly one of the listed pair codes.
Each rejected row gets the first reason that applies, so reasons are stable
and can be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmove.operators.lookup import allowed_ccy, listed_ccy

# Reasons a typed tick row is rejected, in the order they are checked.
TICK_REASONS = ["unknown_ccy", "missing_timestamp", "negative_timestamp", "null_key", "missing_price"]

# Reasons a log message is rejected, in the order they are checked.
MESSAGE_REASONS = ["null_value", "malformed", *TICK_REASONS]

# Reasons that make strict validation fail the job; the others are skipped.
RAISING_REASONS = ["null_value", "malformed", "unknown_ccy", "missing_timestamp", "missing_price"]


def usable() -> Column:
    """Row-level checks that need no lookup; pushed down to the Parquet scan."""
    return (
        F.col("key").isNotNull()
        & F.col("timestamp_ms").isNotNull()
        & (F.col("timestamp_ms") >= 0)
        & F.col("price").isNotNull()
    )


def with_listed_flag(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``listed``: true when ``ccy`` is one of the pair codes, null otherwise."""
    return df.join(listed_ccy(pairs), on="ccy", how="left")


def valid_ticks(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the usable tick rows.  Copies sharing a ``seq`` are kept as they are.

    Callers that need one row per tick drop copies themselves, usually inside a
    shuffle they need anyway; aggregates of first and last prices are not
    changed by copies, so they skip that work.
    """
    allowed = allowed_ccy(pairs).withColumnRenamed("ccy", "_allowed_ccy")
    usable_rows = ticks.where(usable())
    return usable_rows.join(allowed, usable_rows["ccy"].eqNullSafe(allowed["_allowed_ccy"]), "left_semi")


def tick_reason(listed: Column | None = None) -> Column:
    """The first reason a typed tick row is unusable, or null (``listed`` flags a known ccy)."""
    listed = F.col("listed") if listed is None else listed
    return (
        F.when(F.col("ccy").isNotNull() & listed.isNull(), F.lit("unknown_ccy"))
        .when(F.col("timestamp_ms").isNull(), F.lit("missing_timestamp"))
        .when(F.col("timestamp_ms") < 0, F.lit("negative_timestamp"))
        .when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
    )


def tick_row_reasons(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with its ``reject_reason`` (null when usable)."""
    one_per_seq = ticks.dropDuplicates(["seq"])
    return with_listed_flag(one_per_seq, pairs).select("seq", tick_reason().alias("reject_reason"))


def drop_redelivered(valid: DataFrame, arrival: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Keep the first arrival of each non-null tick id per key.

    Arrival is ``seq`` for typed ticks, ``(partition, offset)`` for log
    messages.  Ticks without an id are all kept.  Running it twice changes
    nothing.  Grouping is by (key, id), whose groups hold one tick and its
    redeliveries, so no group grows with a hot key.
    """
    order = F.struct(*arrival)
    # a tick without an id is told apart by its arrival instead, so one grouping serves both
    own = F.when(F.col("id").isNull(), order).alias("_own")
    rest = F.struct(*[c for c in valid.columns if c not in ("key", "id")])
    first = valid.groupBy("key", "id", own).agg(F.min_by(rest, order).alias("_tick"))
    return first.select("key", "id", "_tick.*").select(*valid.columns)
