"""The continuous job: ticks in, a durable table of window results out.

``stream -> validate -> event time + watermark -> groupBy(key) ->
transformWithStateInPandas -> foreachBatch(upsert into the result table)``

A window closes once its end is at or before ``greatest event time seen -
grace``.  The watermark trails by the window size as well, since Spark drops every
row behind it, while a late tick still counts in those of its windows that are open;
the processor compares window ends with the stream clock itself.  The
checkpoint folder holds the source offsets and the per-key state; a stopped
job restarted on the same checkpoint resumes without losing or repeating
ticks, and a retried batch overwrites its own folder of the result table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmove.functions.time import event_time, floor_div
from tickmove.operators import messages, validate
from tickmove.sources import result_store
from tickmove.sources.tables import PRICE
from tickmove.spec import Hopping
from tickmove.streaming.state import (
    BLOCK_SCHEMA, INPUT_COLUMNS, OUTPUT_SCHEMA, PACKED_SCHEMA, WATERMARK_SHIFT_MS, PriceMoves, packed_blocks, unpack_blocks,
)

Consumer = Callable[[DataFrame, int], None]

#: Later ticks move the stream clock no further: the start of 2262, near the end of what Python workers can be sent.
LATEST_MS = 9_214_646_400_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def map_state(spark: SparkSession) -> Iterator[None]:
    """Let a query that starts meanwhile keep map entries as rows of their own, which only this store does."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def ticks_for_state(valid: DataFrame) -> DataFrame:
    """Typed ticks shaped for the state function: ties broken by ``seq``."""
    return valid.select(
        "key", "id", "timestamp_ms", "price", F.lit(0).cast("long").alias("tie_hi"), F.col("seq").alias("tie_lo")
    )


def messages_for_state(usable: DataFrame) -> DataFrame:
    """Decoded log messages shaped for the state function: ties broken by log position."""
    return usable.select(
        "key", "id", "timestamp_ms", "price",
        F.col("partition").cast("long").alias("tie_hi"), F.col("offset").alias("tie_lo"),
    )


def validated_ticks(stream: DataFrame, pairs: DataFrame) -> DataFrame:
    """Usable ticks of a typed tick stream, joined against the static pair list."""
    return ticks_for_state(validate.valid_ticks(stream, pairs))


def usable_messages(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Usable ticks decoded from messages (``key, value, partition, offset``), streaming or not."""
    return messages.accepted(messages.with_reasons(messages.decode(log), pairs))


def validated_messages(stream: DataFrame, pairs: DataFrame) -> DataFrame:
    """Usable ticks of a message stream, shaped for the state function."""
    return messages_for_state(usable_messages(stream, pairs))


def window_updates(ticks: DataFrame, spec: Hopping, dedupe_ids: bool = False) -> DataFrame:
    """The update stream: one row each time a window's value changes.

    With ``dedupe_ids``, a tick whose (key, id) was already seen within the
    watermark is dropped as a redelivery; ticks without an id are never dropped.
    """
    def timed(ticks: DataFrame, at: Column) -> DataFrame:
        clock = F.least(at, F.lit(LATEST_MS)) + F.lit(WATERMARK_SHIFT_MS)
        return ticks.withColumn("event_time", event_time(clock)).withWatermark(
            "event_time", f"{spec.grace_ms + spec.size_ms} milliseconds")

    if dedupe_ids:
        # The dedupe needs the watermark first; its own shuffle by (key, id)
        # already spreads a hot key, so the map-side combine is not added here.
        identity = F.coalesce(F.col("id"), F.concat(F.lit("\u0000"), F.col("tie_hi"), F.lit(":"), F.col("tie_lo")))
        shaped = timed(ticks, F.col("timestamp_ms")).withColumn("_identity", identity).dropDuplicatesWithinWatermark(
            ["key", "_identity"]).select(*INPUT_COLUMNS, "event_time")
    else:
        # Map-side combine: only each pane's first and last tick reach the shuffle, many in a row.
        # A row is as late as its last tick; the state function drops the late ones in it.
        shaped = timed(ticks.select(*INPUT_COLUMNS).mapInPandas(packed_blocks(spec), PACKED_SCHEMA), F.array_max("timestamp_ms"))
    return shaped.groupBy("key").transformWithStateInPandas(
        PriceMoves(spec), OUTPUT_SCHEMA, "Update", "EventTime"
    )


def start_to_table(
    updates: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    with_state_columns: bool = False,
    consumer: Consumer | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start writing ``updates`` into the result table at ``table_dir``.

    Every micro-batch is written to its own ``batch_id`` folder, replacing
    what a failed attempt of the same batch left there; ``consumer``, if
    given, is handed the same rows and batch id afterwards.  A table written under
    another checkpoint is refused.
    """
    columns = ["key", "window_start_ms", "window_end_ms"] + (
        ["last_id", "last_price", "difference"] if with_state_columns else ["difference"]
    )

    result_store.claim(updates.sparkSession, table_dir, checkpoint_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns)
        if consumer is None:
            result_store.write_batch(rows, table_dir, batch_id)
            return
        # Two readers of one micro-batch: keep it so the state function runs once.
        rows = rows.persist()
        try:
            result_store.write_batch(rows, table_dir, batch_id)
            consumer(rows, batch_id)
        finally:
            rows.unpersist()

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    with map_state(updates.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def state_panes(spark: SparkSession, checkpoint_dir: str, spec: Hopping) -> DataFrame:
    """What a running or stopped job keeps, read from its checkpoint.

    One row per key and kept pane (``pane_start_ms``, first and last price, id
    of the last tick), with the key's ``carry_price``: the last price of the
    panes already dropped, which later windows still use as their baseline.
    """
    def variable(name: str) -> DataFrame:
        return spark.read.format("statestore").option("stateVarName", name).load(checkpoint_dir)

    blocks = variable("blocks").select(F.col("key.key").alias("key"), *[F.col(f"user_map_value.{c}") for c in BLOCK_SCHEMA.fieldNames()])
    ticks = blocks.mapInPandas(
        unpack_blocks, f"key string, id string, timestamp_ms bigint, price {PRICE.simpleString()}, tie_hi bigint, tie_lo bigint")
    order = F.struct("timestamp_ms", "tie_hi", "tie_lo")
    panes = ticks.groupBy("key", (floor_div(F.col("timestamp_ms"), spec.pane_ms) * spec.pane_ms).alias("pane_start_ms")).agg(
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"), F.max_by("id", order).alias("last_id"))
    carry = variable("carry").select(F.col("key.key").alias("key"), F.col("value.price").alias("carry_price"))
    return panes.join(carry, "key", "full")
