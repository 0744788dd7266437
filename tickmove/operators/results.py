"""Reading a table of window results kept up to date by successive batches.

Updates arrive as rows ``key, window_start_ms, window_end_ms, difference,
batch_id``.  The current value of a window is the one from the greatest batch;
the window end is not part of a window's identity, so a later update with a
different end replaces the earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmove.functions.time import floor_div
from tickmove.operators import scan

RESULT_COLUMNS = ["key", "window_start_ms", "window_end_ms", "difference"]

# Window-start buckets for ranking a key's windows: one hour of starts.
START_BUCKET_MS = 3_600_000


def current(updates: DataFrame, values: tuple[str, ...] = ("window_end_ms", "difference")) -> DataFrame:
    """One row per ``(key, window_start_ms)``: the ``values`` of its greatest ``batch_id``.

    One ``max_by`` per column on fixed-width buffers keeps this a hash
    aggregate with a map-side partial step.  Copies within a batch agree, so
    ties on ``batch_id`` are harmless.
    """
    return updates.groupBy("key", "window_start_ms").agg(
        *[F.max_by(v, "batch_id").alias(v) for v in values]
    )


def as_of_batch(updates: DataFrame, batch_id: int) -> DataFrame:
    """The table as it stood after ``batch_id``: later batches are ignored."""
    return current(updates.where(F.col("batch_id") <= F.lit(batch_id)))


def ordered(results: DataFrame) -> DataFrame:
    """Rows by key (code point order), then window start, with their 0-based ``position``.

    The position is a global rank computed as a bucketed scan: each (key,
    hour of starts) bucket is numbered in its own task, and a small summary of
    bucket sizes supplies the offset of every bucket.
    """
    bucket = F.struct(F.col("key"), floor_div(F.col("window_start_ms"), START_BUCKET_MS))
    ranked = scan.row_numbers(results, [], ["key", "window_start_ms"], bucket, out="_rn")
    return ranked.select(*RESULT_COLUMNS, (F.col("_rn") - 1).alias("position")).orderBy("key", "window_start_ms")


def lookup(results: DataFrame, key: str, window_start_ms: int) -> DataFrame:
    """The row for exactly this key and window start, or no row."""
    return results.where((F.col("key") == F.lit(key)) & (F.col("window_start_ms") == F.lit(window_start_ms)))


def lookup_many(lookups: DataFrame, results: DataFrame) -> DataFrame:
    """One answer per lookup: ``found`` and the matching row's end and difference."""
    found = results.select("key", "window_start_ms", "window_end_ms", "difference", F.lit(True).alias("_hit"))
    joined = lookups.join(found, on=["key", "window_start_ms"], how="left")
    return joined.select(
        "lookup_id", "key", "window_start_ms", F.coalesce("_hit", F.lit(False)).alias("found"),
        "window_end_ms", "difference",
    )


def last(results: DataFrame) -> DataFrame:
    """The row with the greatest key and, within it, the greatest window start."""
    return results.orderBy(F.col("key").desc(), F.col("window_start_ms").desc()).limit(1)


def steady_windows(results: DataFrame, n: int) -> DataFrame:
    """Per key, drop the first ``n`` and the last ``n + 1`` windows by start."""
    bucket = floor_div(F.col("window_start_ms"), START_BUCKET_MS)
    ranked = scan.row_numbers(results, ["key"], ["window_start_ms"], bucket, out="_rn", count_out="_n")
    keep = (F.col("_rn") > n) & (F.col("_rn") < F.col("_n") - n)
    return ranked.where(keep).select(*[c for c in results.columns])


def largest_moves(results: DataFrame, k: int) -> DataFrame:
    """Per key, the ``k`` windows with the largest absolute move, ranked 1..k.

    Ties go to the earlier window.  Spark plans the rank filter as a
    per-group limit applied before the shuffle, so each task forwards at most
    ``k`` rows per key.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("key").orderBy(F.abs("difference").desc(), F.col("window_start_ms").asc())
    ranked = results.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)
