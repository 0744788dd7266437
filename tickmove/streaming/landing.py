"""Landing a message stream as typed ticks, with rejected messages kept aside.

Each micro-batch is decoded and validated once, then written to two folders:
``<out>/ticks/batch_id=<n>/`` for accepted ticks and
``<out>/quarantine/batch_id=<n>/`` for rejected messages with their reason and
untouched bytes.  A retried batch overwrites its own folders, and the
checkpoint records which input files were consumed, so after a stop and
restart no message is lost or landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmove.operators import messages

TICK_SCHEMA = (
    "partition int, offset bigint, key string, id string, timestamp_ms bigint, ccy string, "
    "price decimal(27,8), batch_id bigint"
)
QUARANTINE_SCHEMA = "partition int, offset bigint, key binary, value binary, reject_reason string, batch_id bigint"


def _write(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def start_landing(stream: DataFrame, pairs: DataFrame, out_dir: str, checkpoint_dir: str,
                  trigger: dict | None = None) -> StreamingQuery:
    reasoned = messages.with_reasons(messages.decode(stream), pairs)

    def land(batch: DataFrame, batch_id: int) -> None:
        # Two writers of one micro-batch: keep what they write, and bytes of rejected messages only.
        rejection = F.col("reject_reason").isNotNull()
        batch = batch.select(
            *messages.TICK_COLUMNS, "reject_reason", *[F.when(rejection, F.col(c)).alias(c) for c in ("key_bytes", "value")]
        ).persist()
        try:
            _write(batch.where(~rejection).select(*messages.TICK_COLUMNS), f"{out_dir}/ticks", batch_id)
            rejected = batch.where(rejection).select(
                "partition", "offset", F.col("key_bytes").alias("key"), "value", "reject_reason"
            )
            _write(rejected, f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return (
        reasoned.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(land)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted ticks landed so far."""
    return spark.read.schema(TICK_SCHEMA).parquet(f"{out_dir}/ticks").drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine").drop("batch_id")
