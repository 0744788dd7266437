"""Landing a message stream: what is written, and what is kept meanwhile."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import T0, pairs
from tickmove.sources.tables import MESSAGES
from tickmove.streaming import job, landing


def test_only_rejected_messages_keep_their_bytes(spark, tmp_path, monkeypatch):
    # made up for the test: the second message is no JSON, the third has no value
    values = ['{"id": "a", "timestampMs": %d, "ccy": "BTC_USD", "price": 2.5}' % T0, "{broken", None]
    log = spark.createDataFrame([("btc_usd", value, i) for i, value in enumerate(values)], "key string, value string, offset bigint").select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit("price-ticks").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.timestamp_seconds(F.lit(0)).alias("log_time"), F.lit(0).alias("timestamp_type"))
    log.coalesce(1).write.parquet(str(tmp_path / "log"))
    kept, persist = [], type(log).persist

    def watched(batch, *level):
        kept.extend(batch.collect())
        return persist(batch, *level)

    monkeypatch.setattr(type(log), "persist", watched)
    stream = spark.readStream.schema(MESSAGES).parquet(str(tmp_path / "log"))
    out = str(tmp_path / "out")
    job.run_until_caught_up(landing.start_landing(stream, pairs(spark), out, str(tmp_path / "checkpoint")))
    assert [(r.offset, r.key, r.id, r.timestamp_ms, float(r.price)) for r in landing.read_landed(spark, out).collect()] == [(0, "btc_usd", "a", T0, 2.5)]
    rejected = sorted((r.offset, bytes(r.key), r.value and bytes(r.value), r.reject_reason) for r in landing.read_quarantine(spark, out).collect())
    assert rejected == [(1, b"btc_usd", b"{broken", "malformed"), (2, b"btc_usd", None, "null_value")]
    assert {r.offset: r.value and bytes(r.value) for r in kept} == {0: None, 1: b"{broken", 2: None}
