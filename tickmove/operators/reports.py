"""Reports over ticks, log messages and stored results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmove.functions.time import floor_div
from tickmove.operators import movement, results, scan, validate
from tickmove.operators.movement import LOG_ARRIVAL, WINDOW_COLUMNS
from tickmove.sources.tables import DIFFERENCE
from tickmove.spec import Hopping

MINUTE_MS = 60_000
#: Delays in one task of a key's delay counts, one row for each millisecond that occurs.
DELAY_BUCKET_MS = 1 << 17


def window_summary(valid: DataFrame, spec: Hopping) -> DataFrame:
    """Per key and tumbling window holding a tick: the net move, ``n_ticks``, ``high`` and ``low``.

    The move is measured from the last price before the window; high and low are
    those of the window's own ticks. Ticks are counted once for each ``seq``.
    """
    if spec.advance_s != spec.size_s:
        raise ValueError("a summary needs tumbling windows")
    order = F.struct("timestamp_ms", "seq")
    windows = valid.dropDuplicates(["seq"]).groupBy("key", floor_div(F.col("timestamp_ms"), spec.size_ms).alias("pane")).agg(
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"),
        F.count(F.lit(1)).alias("n_ticks"), F.max("price").alias("high"), F.min("price").alias("low"),
    )
    known = scan.previous_values(windows, ["key"], ["pane"], scan.bucket_of("pane", scan.PANE_BUCKET), ["last_price"])
    start = F.col("pane") * spec.size_ms
    return known.select(
        "key", start.alias("window_start_ms"), (start + spec.size_ms).alias("window_end_ms"),
        (F.col("last_price") - F.coalesce("prev_last_price", "first_price")).cast(DIFFERENCE).alias("difference"),
        "n_ticks", "high", "low",
    )


def large_move_runs(valid: DataFrame, spec: Hopping, percent: int) -> DataFrame:
    """One alert per unbroken run of windows in which a key moved one way by ``percent`` of its baseline or more.

    A run is the longest stretch of such windows, each starting one advance after the
    one before. Along a run, the window's number and its rank among the key's large
    windows rise together, so their difference names the run: the ranks come from a
    bucketed scan, and a run that crosses buckets is put together by one grouping.
    """
    moved = F.abs(F.col("difference").cast("decimal(28,8)"))
    least = F.abs("baseline") * F.lit(percent).cast("decimal(3,0)") * F.lit("0.01").cast("decimal(3,2)")
    large = movement.event_windows(valid, spec).where((moved > 0) & (moved >= least)).select(
        *WINDOW_COLUMNS, "difference", F.signum("difference").cast("int").alias("way"),
        floor_div(F.col("window_start_ms"), spec.advance_ms).alias("number"),
    )
    ranked = scan.row_numbers(large, ["key", "way"], ["number"], scan.bucket_of("number", scan.PANE_BUCKET), out="rank")
    return ranked.groupBy("key", "way", (F.col("number") - F.col("rank")).alias("run")).agg(
        F.min("window_start_ms").alias("start_ms"), F.max("window_end_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("n_windows"), F.max_by("difference", F.abs("difference")).alias("peak_difference"),
    ).drop("way", "run")


def audit(updates: DataFrame, expected: DataFrame) -> DataFrame:
    """Windows on which stored results and a recomputation disagree: ``missing``, ``extra`` or ``wrong``.

    ``updates`` are the stored rows with their batches, ``expected`` the recomputed windows.
    Both are grouped by key and start already, so the full join moves neither.
    """
    stored = results.current(updates).withColumnsRenamed({"window_end_ms": "stored_end_ms", "difference": "stored_difference"})
    right = expected.select("key", "window_start_ms", F.col("window_end_ms").alias("_end"), F.col("difference").alias("expected_difference"))
    both = stored.join(right, ["key", "window_start_ms"], "full")
    agree = (F.col("stored_end_ms") == F.col("_end")) & (F.col("stored_difference") == F.col("expected_difference"))
    status = F.when(F.col("stored_end_ms").isNull(), "missing").when(F.col("_end").isNull(), "extra").when(~agree, "wrong")
    return both.withColumn("status", status).where("status is not null").select(
        "key", "window_start_ms", "status", "stored_end_ms", "stored_difference", "expected_difference")


def arrival_delays(usable: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Per key: ``n_ticks`` and, for each name in ``shares``, the least delay that so many percent of its ticks don't exceed.

    ``usable`` holds decoded messages with their ``log_time``; redeliveries are left out.
    Delays are counted first, and ranks are running sums of these counts in a bucketed
    scan, so a key with very many ticks is spread over tasks and every figure is exact.
    """
    once = validate.drop_redelivered(usable.select(*LOG_ARRIVAL, "key", "id", "timestamp_ms", "log_time"), arrival=LOG_ARRIVAL)
    delay = F.unix_millis("log_time") - F.col("timestamp_ms")
    counts = once.groupBy("key", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    ranked = scan.running_sum(counts, ["key"], ["delay"], scan.bucket_of("delay", DELAY_BUCKET_MS), "n", "rank")
    joined = ranked.join(counts.groupBy("key").agg(F.sum("n").alias("n_ticks")), "key")
    return joined.groupBy("key").agg(
        F.max("n_ticks").alias("n_ticks"),
        *[F.min(F.when(F.col("rank") * 100 >= F.col("n_ticks") * share, F.col("delay"))).alias(name) for name, share in shares.items()],
    )


def minute_closes(valid: DataFrame) -> DataFrame:
    """``key, close_ms, price``: the last price of every minute that holds a tick, under the minute's end."""
    panes = movement.event_panes(valid, MINUTE_MS)
    return panes.select("key", ((F.col("pane") + 1) * MINUTE_MS).alias("close_ms"), F.col("last_price").alias("price"))


def extended_history(history: DataFrame, closes: DataFrame) -> DataFrame:
    """``history`` with ``closes`` added; a new close replaces the stored price of its minute."""
    both = history.select("key", "close_ms", "price", F.lit(0).alias("_new")).unionByName(closes.withColumn("_new", F.lit(1)))
    latest = both.groupBy("key", "close_ms").agg(F.max_by(F.struct("price"), "_new").alias("_close"))
    return latest.select("key", "close_ms", "_close.price")


def co_movement(moves: DataFrame) -> DataFrame:
    """Correlation of every two keys' moves over the windows that both have, two at least.

    ``moves`` holds the net moves of tumbling windows of a bounded set of keys, such as the
    listed pairs: each window yields a row for every two of its keys. These are reduced to
    mergeable moments before they are shuffled.
    """
    side = moves.select("key", "window_start_ms", F.col("difference").cast("double").alias("move"))
    a, b = (side.withColumnsRenamed({"key": f"key_{s}", "move": f"move_{s}"}) for s in "ab")
    both = a.join(b, "window_start_ms").where("key_a < key_b").groupBy("key_a", "key_b").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.try_divide(F.covar_pop("move_a", "move_b"), F.stddev_pop("move_a") * F.stddev_pop("move_b")).alias("correlation"),
        *[(F.min(f"move_{s}") == F.max(f"move_{s}")).alias(f"still_{s}") for s in "ab"],
    )
    moving = F.when(~F.col("still_a") & ~F.col("still_b"), F.col("correlation"))
    return both.where("n_hours >= 2").select("key_a", "key_b", "n_hours", moving.alias("correlation"))


def snapshot(valid: DataFrame, pairs: DataFrame, at_ms: int, spans_s: dict[str, int]) -> DataFrame:
    """Every pair's latest price before ``at_ms``, and its move over each of the named spans in seconds.

    A move is measured from the price in force when the span began, else from the key's first price.
    """
    order = F.struct("timestamp_ms", "seq")

    def in_force(ms: int):
        return F.max_by("price", F.when(F.col("timestamp_ms") < ms, order))

    seen = valid.where(F.col("timestamp_ms") < at_ms).groupBy("key").agg(
        F.max("timestamp_ms").alias("last_tick_ms"), F.max_by("price", order).alias("last_price"), F.min_by("price", order).alias("_first"),
        *[in_force(at_ms - span * 1000).alias(f"_{name}") for name, span in spans_s.items()],
    )
    moves = [(F.col("last_price") - F.coalesce(f"_{name}", "_first")).cast(DIFFERENCE).alias(name) for name in spans_s]
    return pairs.select("ccy", "key").join(seen, "key", "left").select("ccy", "key", "last_tick_ms", "last_price", *moves)


def prices_at(lookups: DataFrame, valid: DataFrame, history: DataFrame) -> DataFrame:
    """For each lookup, its key's price when the asked window started, and whether a tick or the history gave it."""
    def known(df: DataFrame, time: str, tie, name: str) -> DataFrame:
        return df.select("key", F.col(time).alias("pos"), tie.alias("tie"), F.struct("price", F.col(time).alias("price_ms")).alias(name))

    data = known(valid, "timestamp_ms", F.col("seq"), "tick").unionByName(
        known(history.where("price is not null"), "close_ms", F.lit(0).cast("long"), "close"), allowMissingColumns=True)
    asked = lookups.select("lookup_id", "key", "window_start_ms", F.col("window_start_ms").alias("pos"))
    found = scan.as_of_before(data, asked, ["key"], "pos", ["tick", "close"], MINUTE_MS, ties=["tie"])
    best = F.coalesce("asof_tick", "asof_close")
    source = F.when(F.col("asof_tick").isNotNull(), "tick").when(F.col("asof_close").isNotNull(), "history")
    return found.select("lookup_id", "key", "window_start_ms", best.price.alias("price"), best.price_ms.alias("price_ms"), source.alias("source"))


def revisions(updates: DataFrame) -> DataFrame:
    """Per key: windows, their updates, windows that were revised, and the greatest error of a reported value."""
    value = F.col("difference").cast("decimal(37,8)")
    windows = updates.groupBy("key", "window_start_ms").agg(
        F.count_distinct("batch_id").alias("n"), F.max_by(value, "batch_id").alias("final"), F.min(value).alias("low"), F.max(value).alias("high"))
    error = F.greatest(F.col("high") - F.col("final"), F.col("final") - F.col("low"))
    return windows.withColumn("error", error).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_windows"), F.sum("n").alias("n_updates"), F.count_if(F.col("error") > 0).alias("n_revised"),
        F.max("error").cast(DIFFERENCE).alias("max_error"))


def misfiled(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per key and pair code: ticks whose record key isn't exactly the listed key of the pair that they name."""
    listed = pairs.select("ccy", F.col("key").alias("listed_key"))
    wrong = ticks.where(validate.usable()).join(listed, "ccy").where("key <> listed_key").dropDuplicates(["seq"])
    return wrong.groupBy("key", "ccy", "listed_key").agg(
        F.count(F.lit(1)).alias("n_ticks"), F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms"))


def old_ticks(ticks: DataFrame, pairs: DataFrame, before_ms: int, tick_columns: Sequence[str]) -> DataFrame:
    """One row for each ``seq`` with ``_old``: whether no window that starts at ``before_ms`` or later needs the tick.

    Ticks before that time are old, but for each key's last valid one: it is the
    baseline of the key's next window.
    """
    early = validate.valid_ticks(ticks, pairs).where(F.col("timestamp_ms") < before_ms)
    needed = early.groupBy("key").agg(F.max(F.struct("timestamp_ms", "seq")).alias("last")).select(F.col("last.seq").alias("seq"), F.lit(True).alias("_needed"))
    once = ticks.dropDuplicates(["seq"]).join(needed, "seq", "left")
    old = F.coalesce(F.col("timestamp_ms") < before_ms, F.lit(False)) & F.col("_needed").isNull()
    return once.select(*tick_columns, old.alias("_old"))
