"""The continuous job on made-up micro-batches: late ticks, grace and restart."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from tests.builders import T0, pairs
from tickmove.sources.tables import TICKS
from tickmove.spec import Hopping
from tickmove.streaming import job


def _feed(spark, folder, index, rows, first_seq):
    data = [("btc_usd", f"id{first_seq + i}", T0 + int(sec * 1000), "BTC_USD", Decimal(str(p)), first_seq + i)
            for i, (sec, p) in enumerate(rows)]
    spark.createDataFrame(data, TICKS).coalesce(1).write.parquet(f"{folder}/part-{index:05d}")


def _run(spark, feed, table, checkpoint, spec, consumer=None):
    stream = spark.readStream.schema(TICKS).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*")
    updates = job.window_updates(job.validated_ticks(stream, pairs(spark)), spec)
    job.run_until_caught_up(job.start_to_table(updates, table, checkpoint, consumer=consumer))


def _scratch(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=os.environ.get("TMPDIR"))


def test_state_can_be_read_from_the_checkpoint(spark):
    spec = Hopping(10, 5, grace_s=5)
    feed, table, checkpoint = _scratch("feed"), _scratch("table"), _scratch("ckpt")
    _feed(spark, feed, 0, [(1, 10), (6, 12)], 0)
    _feed(spark, feed, 1, [(17, 20)], 2)
    _feed(spark, feed, 2, [(18, 21)], 3)
    _run(spark, feed, table, checkpoint, spec)
    rows = job.state_panes(spark, checkpoint, spec).collect()
    # by the last batch the watermark is 12 s: pane [0, 5) is closed and became the carry
    kept = {(r.pane_start_ms - T0) // 1000: (r.first_price, r.last_price) for r in rows}
    assert kept == {5: (Decimal(12), Decimal(12)), 15: (Decimal(20), Decimal(21))}
    assert {r.carry_price for r in rows} == {Decimal(10)}
