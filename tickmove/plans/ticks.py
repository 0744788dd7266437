"""Jobs over the typed ``ticks`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.functions.time import event_time as event_time_col
from tickmove.operators import lateness, movement, validate
from tickmove.operators import results as results_ops
from tickmove.sources.tables import read_pairs, read_table, read_ticks
from tickmove.spec import HOURLY, PRODUCTION, TEST_SETTINGS, Hopping

UNEVEN = Hopping(10_000, 3_000)


def valid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.valid_ticks(read_ticks(spark, tables_dir), read_pairs(spark, tables_dir))


def deduped_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.drop_redelivered(valid_ticks(spark, tables_dir))


def price_difference(spark: SparkSession, tables_dir: str, spec: Hopping = PRODUCTION) -> DataFrame:
    """Net price move per key and 600 s window advancing by 60 s."""
    return movement.price_difference(valid_ticks(spark, tables_dir), spec)


def price_difference_test_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price move with the short test settings: 10 s windows advancing by 1 s."""
    return price_difference(spark, tables_dir, TEST_SETTINGS)


def tumbling_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price move over tumbling one-hour windows."""
    return price_difference(spark, tables_dir, HOURLY)


def price_difference_uneven_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price move with 10,000 s windows advancing by 3,000 s (size not a multiple of advance)."""
    return price_difference(spark, tables_dir, UNEVEN)


def price_difference_range(
    spark: SparkSession, tables_dir: str, start_ms: int = 1_738_627_200_000, end_ms: int = 1_738_800_000_000
) -> DataFrame:
    """Backfill: windows starting in ``[start_ms, end_ms)``, baselines from all earlier ticks.

    The range filter applies to window starts after the baselines are known,
    never to the input ticks.  Ticks later than the range's last window cannot
    matter, so those are pruned at the scan.
    """
    if start_ms > end_ms:
        raise ValueError("need start_ms <= end_ms")
    spec = PRODUCTION
    ticks = valid_ticks(spark, tables_dir).where(F.col("timestamp_ms") < F.lit(end_ms + spec.size_ms))
    out = movement.price_difference(ticks, spec)
    return out.where((F.col("window_start_ms") >= start_ms) & (F.col("window_start_ms") < end_ms))


def price_difference_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price move after dropping redelivered ticks (first arrival of each id kept)."""
    return movement.price_difference(deduped_ticks(spark, tables_dir), PRODUCTION)


def price_difference_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price move with ticks folded in arrival order, so a late tick can close a window."""
    return movement.price_difference(valid_ticks(spark, tables_dir), PRODUCTION, order="arrival")


def price_difference_arrival_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-order net price move after dropping redeliveries, which would rewind a close."""
    return movement.price_difference(deduped_ticks(spark, tables_dir), PRODUCTION, order="arrival")


def window_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: id and price of its last tick, and the net move."""
    return movement.window_state(valid_ticks(spark, tables_dir), PRODUCTION)


def window_state_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accumulator as an arrival-order fold keeps it: the last tick to arrive closes the window."""
    return movement.window_state(valid_ticks(spark, tables_dir), PRODUCTION, order="arrival")


def window_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: the price in force before it opened, and whether it was a cold start."""
    return movement.window_baseline(valid_ticks(spark, tables_dir), PRODUCTION)


def running_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window's value right after each of its ticks (the full update history)."""
    return movement.running_difference(valid_ticks(spark, tables_dir), PRODUCTION)


def running_difference_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update history in arrival order; a late tick can rewind a window's value."""
    return movement.running_difference(valid_ticks(spark, tables_dir), PRODUCTION, order="arrival")


def tick_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick's change from the key's previous tick (zero for the first)."""
    return movement.tick_delta(valid_ticks(spark, tables_dir)).select("key", "seq", "prev_price", "delta")


def assign_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick in every 600 s window, advancing by 60 s, that holds it."""
    return movement.assign_windows(valid_ticks(spark, tables_dir), PRODUCTION)


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick stamped with its event time from the payload milliseconds."""
    ticks = read_ticks(spark, tables_dir).where(F.col("timestamp_ms").isNotNull())
    return ticks.dropDuplicates(["seq"]).select("seq", event_time_col(F.col("timestamp_ms")).alias("event_time"))


def tick_counts_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record key: number of ticks, first and last event time."""
    valid = valid_ticks(spark, tables_dir)
    per_seq = valid.groupBy("key", "seq").agg(F.min("timestamp_ms").alias("t"))
    return per_seq.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.min("t").alias("first_timestamp_ms"),
        F.max("t").alias("last_timestamp_ms"),
    )


def validate_tick_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed tick row with the reason it cannot be used, or null."""
    return validate.tick_row_reasons(read_ticks(spark, tables_dir), read_pairs(spark, tables_dir))


def drop_redelivered_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks without redeliveries: the first arrival of each id per key."""
    return deduped_ticks(spark, tables_dir)


def arrival_event_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose net move differs between event-time order and arrival order."""
    valid = valid_ticks(spark, tables_dir)
    event = movement.price_difference(valid, PRODUCTION).withColumnRenamed("difference", "difference_event")
    arrival = movement.price_difference(valid, PRODUCTION, order="arrival").select(
        "key", "window_start_ms", F.col("difference").alias("difference_arrival")
    )
    both = event.join(arrival, on=["key", "window_start_ms"])
    return both.where(F.col("difference_event") != F.col("difference_arrival")).select(
        "key", "window_start_ms", "window_end_ms", "difference_event", "difference_arrival"
    )


def steady_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-settings net moves with each key's incomplete first and last windows dropped."""
    diffs = movement.price_difference(valid_ticks(spark, tables_dir), TEST_SETTINGS)
    return results_ops.steady_windows(diffs, TEST_SETTINGS.steady_skip)


def tumbling_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, hourly tumbling moves must add up to the last price minus the first."""
    valid = valid_ticks(spark, tables_dir)
    sums = movement.price_difference(valid, HOURLY).groupBy("key").agg(F.sum("difference").alias("window_sum"))
    order = F.struct("timestamp_ms", "seq")
    ends = valid.groupBy("key").agg(
        (F.max_by("price", order) - F.min_by("price", order)).cast("decimal(38,8)").alias("last_minus_first")
    )
    out = sums.join(ends, on="key")
    return out.select(
        "key",
        F.col("window_sum").cast("decimal(38,8)").alias("window_sum"),
        "last_minus_first",
        (F.col("window_sum") == F.col("last_minus_first")).alias("balanced"),
    )


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick and window: was the window still open when the tick arrived?"""
    return lateness.late_ticks(valid_ticks(spark, tables_dir), PRODUCTION)


def late_tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: ticks, tick-window pairs that came too late, and ticks dropped entirely."""
    return lateness.late_tick_report(lateness.late_ticks(valid_ticks(spark, tables_dir), PRODUCTION))


def price_difference_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price move with cold-start baselines taken from the stored price history."""
    history = read_table(spark, tables_dir, "price_history")
    return movement.seeded_price_difference(valid_ticks(spark, tables_dir), history, PRODUCTION)


def price_difference_multi_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price move for every stored window setting, tagged with its ``spec_id``."""
    return movement.price_difference_by_spec(valid_ticks(spark, tables_dir), read_table(spark, tables_dir, "window_specs"))


def largest_moves(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per key, the five 600 s windows with the largest absolute net price move."""
    return results_ops.largest_moves(movement.price_difference(valid_ticks(spark, tables_dir), PRODUCTION), k)


def window_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key at 600/60 s: windows with a tick, cold starts, and windows measured across a gap."""
    return movement.window_coverage(valid_ticks(spark, tables_dir), PRODUCTION)
