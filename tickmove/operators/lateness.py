"""Replaying the late-data rule of a continuous job in batch.

A continuous job tracks stream time: the greatest event time it has seen so
far.  A tick may still update a window while ``window_end > stream_time -
grace``; once that fails the window is closed and the tick is dropped from it.
In batch we replay this with a running maximum of event time in arrival order,
computed as a bucketed scan, so no series is held in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmove.operators import scan
from tickmove.operators.movement import with_windows
from tickmove.spec import Hopping


def stream_time(df: DataFrame, scope: Sequence[str], arrival: Sequence[str], bucket, out: str = "stream_time_ms") -> DataFrame:
    """Add the greatest ``timestamp_ms`` among rows of ``scope`` that arrived no later than each row."""
    return scan.running_max(df, list(scope), list(arrival), bucket, "timestamp_ms", out)


def accepted(spec: Hopping, stream_time_col: str = "stream_time_ms"):
    return F.col("window_end_ms") > F.col(stream_time_col) - F.lit(spec.grace_ms)


def late_ticks(valid: DataFrame, spec: Hopping) -> DataFrame:
    """Per tick (each ``seq`` once) and window holding it: ``accepted`` when the window was open.

    Stream time is tracked per key in ``seq`` order.
    """
    ticks = valid.dropDuplicates(["seq"]).select("key", "seq", "timestamp_ms")
    timed = stream_time(ticks, ["key"], ["seq"], scan.bucket_of("seq", scan.SEQ_BUCKET))
    pairs = with_windows(timed, spec)
    return pairs.select("key", "seq", "window_start_ms", "window_end_ms", accepted(spec).alias("accepted"))


def late_tick_report(pairs: DataFrame) -> DataFrame:
    """Per key: ``n_ticks``, ``n_rejected_pairs`` and ``n_dropped_ticks`` (no window accepted)."""
    per_tick = pairs.groupBy("key", "seq").agg(
        F.count_if(~F.col("accepted")).alias("rejected"), F.max(F.col("accepted").cast("int")).alias("kept")
    )
    return per_tick.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.sum("rejected").cast("long").alias("n_rejected_pairs"),
        F.count_if(F.col("kept") == 0).alias("n_dropped_ticks"),
    )
