"""Net price movement per key and hopping window.

Within a key, ticks are ordered by event time, ties broken by arrival.  For a
window ``W = [s, s + size)`` holding at least one tick:

    baseline(W)   = price of the key's last tick before s, else of W's first tick
    difference(W) = price of W's last tick - baseline(W)

This equals the sum of tick-to-tick price changes over the ticks in ``W``,
which is what a per-tick fold accumulates.

Plan (event order): time is cut into panes of ``gcd(size, advance)``, so every
window, whatever its size and advance, is an exact run of whole panes.

1. Per key and pane, keep the first and last price (an aggregate with a
   map-side partial step, so a hot key is reduced before any shuffle).
2. Per pane, find the last price of the key's previous non-empty pane with a
   bucketed scan (``scan.previous_values``); pane rows per key grow with
   elapsed time, never with the tick rate.
3. Expand each pane to the windows holding it and aggregate per window: the
   baseline is the first pane's carried-in price (or its first price on a
   cold start), the close is the last pane's last price.

Arrival order ("as the ticks were folded") orders by the arrival columns alone,
while window membership still follows event time.  Each tick first learns the
price of the tick that arrived just before it (a bucketed scan over the
arrival sequence); panes then keep their earliest and latest arrivals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmove.functions.time import first_window_start, floor_div, last_window_start, window_starts
from tickmove.operators import scan
from tickmove.sources.tables import DIFFERENCE
from tickmove.spec import Hopping

# Arrival order of typed ticks, and of messages read from a partitioned log.
TICK_ARRIVAL = ("seq",)
LOG_ARRIVAL = ("partition", "offset")

# Panes that wider ones are put together from: a second, a minute and an hour.
UNITS_MS = (1_000, 60_000, 3_600_000)

# Bucket of history closes in time: at most one per minute, so a few thousand rows.
CLOSE_BUCKET_MS = 3 * 86_400_000

WINDOW_COLUMNS = ["key", "window_start_ms", "window_end_ms"]


def _order_col(cols: Sequence[str]) -> Column:
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)


def arrival_bucket(arrival: Sequence[str]) -> Column:
    """Scan buckets along the arrival order: offsets per log partition, else ranges of its first column."""
    if tuple(arrival[:2]) == LOG_ARRIVAL:
        return F.struct(F.col("partition"), scan.bucket_of("offset", scan.OFFSET_BUCKET))
    return scan.bucket_of(arrival[0], scan.SEQ_BUCKET)


def with_windows(df: DataFrame, spec: Hopping, time_col: str = "timestamp_ms") -> DataFrame:
    """One row per input row and window holding it, with ``window_start_ms`` and ``window_end_ms``."""
    return df.withColumn("window_start_ms", F.explode(window_starts(F.col(time_col), spec))).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(spec.size_ms)
    )


def _pane(spec: Hopping) -> Column:
    return floor_div(F.col("timestamp_ms"), spec.pane_ms).alias("pane")


def _expand_panes(panes: DataFrame, spec: Hopping) -> DataFrame:
    start = F.col("pane") * F.lit(spec.pane_ms)
    return panes.withColumn("window_start_ms", F.explode(window_starts(start, spec)))


def _finish(windows: DataFrame, spec: Hopping, extra: Sequence[str]) -> DataFrame:
    return windows.select(
        "key",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(spec.size_ms)).alias("window_end_ms"),
        *extra,
        (F.col("last_price") - F.col("baseline")).cast(DIFFERENCE).alias("difference"),
    )


def event_panes(
    valid: DataFrame, pane_ms: int, arrival: Sequence[str] = TICK_ARRIVAL, keep_last_id: bool = False
) -> DataFrame:
    """Per key and pane of ``pane_ms``: ``first_price``, ``last_price`` (and ``last_id``) in event order."""
    order = F.struct("timestamp_ms", *arrival)
    aggs = [F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price")]
    if keep_last_id:
        aggs.append(F.max_by("id", order).alias("last_id"))
    return valid.groupBy("key", floor_div(F.col("timestamp_ms"), pane_ms).alias("pane")).agg(*aggs)


def windows_from_panes(panes: DataFrame, spec: Hopping) -> DataFrame:
    """Per key and window, from panes of exactly ``spec.pane_ms``."""
    keep_last_id = "last_id" in panes.columns
    panes = scan.previous_values(
        panes, ["key"], ["pane"], scan.bucket_of("pane", scan.PANE_BUCKET), ["last_price"]
    )
    window_aggs = [
        F.min_by(F.coalesce("prev_last_price", "first_price"), "pane").alias("baseline"),
        F.min_by(F.col("prev_last_price").isNull(), "pane").alias("cold"),
        F.max_by("last_price", "pane").alias("last_price"),
    ]
    if keep_last_id:
        window_aggs.append(F.max_by("last_id", "pane").alias("last_id"))
    windows = _expand_panes(panes, spec).groupBy("key", "window_start_ms").agg(*window_aggs)
    return _finish(windows, spec, ["baseline", "cold", "last_price"] + (["last_id"] if keep_last_id else []))


def event_windows(
    valid: DataFrame, spec: Hopping, arrival: Sequence[str] = TICK_ARRIVAL, keep_last_id: bool = False
) -> DataFrame:
    """Per key and window: ``baseline``, ``cold``, ``last_price`` (and ``last_id``), ``difference``.

    ``valid`` holds usable ticks; copies of a tick may remain, they change nothing.
    """
    return windows_from_panes(event_panes(valid, spec.pane_ms, arrival, keep_last_id), spec)


def with_pane_width(specs: DataFrame) -> DataFrame:
    """Settings (``spec_id, size_s, advance_s``) in milliseconds, with the widest pane that divides both."""
    size, advance = F.col("size_s").cast("long") * 1000, F.col("advance_s").cast("long") * 1000

    def remainder(pair: Column, _: Column) -> Column:
        return F.when(pair.b == 0, pair).otherwise(F.struct(pair.b.alias("a"), F.try_mod(pair.a, pair.b).alias("b")))

    # Euclid's algorithm needs at most 64 steps for such numbers
    divisor = F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.struct(size.alias("a"), advance.alias("b")), remainder)
    return specs.select("spec_id", size.alias("size_ms"), advance.alias("advance_ms"), divisor.a.alias("pane_ms"))


def price_difference_by_spec(valid: DataFrame, specs: DataFrame, arrival: Sequence[str] = TICK_ARRIVAL) -> DataFrame:
    """``spec_id`` plus the net price move for every row of a table of window settings.

    The settings take part as data, so one plan serves any number of them. Ticks
    are reduced to panes of one second, then to minutes and hours, and from these to the
    few pane widths that the settings use; settings with the same width share its panes.
    """
    settings = with_pane_width(specs)

    def wider(panes: DataFrame, width: Column) -> DataFrame:
        """The panes (``key, pane_ms, start_ms``) put together to panes of ``width``, a multiple of theirs."""
        start = F.col("start_ms") - F.pmod("start_ms", "width_ms")
        return panes.withColumn("width_ms", width).groupBy("key", "width_ms", start.alias("start")).agg(
            F.min_by("first_price", "start_ms").alias("first_price"), F.max_by("last_price", "start_ms").alias("last_price")
        ).withColumnsRenamed({"width_ms": "pane_ms", "start": "start_ms"})

    # each width is put together from the widest of these units that divides it, so few rows are read for the wide ones
    unit = F.lit(None)
    for ms in sorted(UNITS_MS):
        unit = F.when(F.col("pane_ms") % ms == 0, ms).otherwise(unit)
    widths = settings.select("pane_ms", unit.alias("unit")).distinct()
    narrow = event_panes(valid, UNITS_MS[0], arrival).withColumn("start_ms", F.col("pane") * UNITS_MS[0])
    parts = []
    for ms in UNITS_MS:
        narrow = wider(narrow, F.lit(ms).cast("long")) if parts else narrow
        wanted = widths.where(F.col("unit") == ms).agg(F.collect_set("pane_ms")).scalar()
        parts.append(wider(narrow, F.explode(wanted)))
    panes = reduce(DataFrame.unionByName, parts).withColumn("pane", F.call_function("div", F.col("start_ms"), F.col("pane_ms")))
    panes = scan.previous_values(
        panes, ["key", "pane_ms"], ["pane"], scan.bucket_of("pane", scan.PANE_BUCKET), ["last_price"]
    )
    start, advance = F.col("pane") * F.col("pane_ms"), F.col("advance_ms")
    after = start - F.col("size_ms")
    first = F.greatest(after - F.pmod(after, advance) + advance, F.lit(0))
    starts = F.sequence(first, start - F.pmod(start, advance), advance)
    windows = panes.join(settings, "pane_ms").withColumn("window_start_ms", F.explode(starts))
    ends = windows.groupBy("spec_id", "key", "window_start_ms", "size_ms").agg(
        F.min_by(F.coalesce("prev_last_price", "first_price"), "pane").alias("baseline"),
        F.max_by("last_price", "pane").alias("last_price"),
    )
    return ends.select(
        "spec_id",
        "key",
        "window_start_ms",
        (F.col("window_start_ms") + F.col("size_ms")).alias("window_end_ms"),
        (F.col("last_price") - F.col("baseline")).cast(DIFFERENCE).alias("difference"),
    )


def arrival_windows(
    valid: DataFrame, spec: Hopping, arrival: Sequence[str] = TICK_ARRIVAL, keep_last_id: bool = False
) -> DataFrame:
    """As ``event_windows`` with ticks folded in arrival order.

    The close is the window's last tick to arrive; the baseline is the price of
    the key's tick that arrived just before the window's first arrival, else
    that first arrival's own price.
    """
    order = _order_col(arrival)
    # Rows tying on the whole arrival order are copies of one tick: typed
    # ticks sharing a seq are identical, and other orders end in tie-breaks.
    # The scan reads its input for two branches; with only the needed columns,
    # both read one shuffle.
    needed = ["key", "timestamp_ms", "price", *arrival] + (["id"] if keep_last_id else [])
    with_prev = scan.previous_values(
        valid.select(*dict.fromkeys(needed)), ["key"], list(arrival), arrival_bucket(arrival), ["price"], drop_copies=True
    )
    pane_aggs = [
        F.min_by(F.coalesce("prev_price", "price"), order).alias("first_base"),
        F.min_by(F.col("prev_price").isNull(), order).alias("first_cold"),
        F.min(order).alias("first_arrival"),
        F.max_by("price", order).alias("last_price"),
        F.max(order).alias("last_arrival"),
    ]
    if keep_last_id:
        pane_aggs.append(F.max_by("id", order).alias("last_id"))
    panes = with_prev.groupBy("key", _pane(spec)).agg(*pane_aggs)
    window_aggs = [
        F.min_by("first_base", "first_arrival").alias("baseline"),
        F.min_by("first_cold", "first_arrival").alias("cold"),
        F.max_by("last_price", "last_arrival").alias("last_price"),
    ]
    if keep_last_id:
        window_aggs.append(F.max_by("last_id", "last_arrival").alias("last_id"))
    windows = _expand_panes(panes, spec).groupBy("key", "window_start_ms").agg(*window_aggs)
    return _finish(windows, spec, ["baseline", "cold", "last_price"] + (["last_id"] if keep_last_id else []))


def price_difference(
    valid: DataFrame, spec: Hopping, order: str = "event", arrival: Sequence[str] = TICK_ARRIVAL
) -> DataFrame:
    """``key, window_start_ms, window_end_ms, difference`` for every window holding a tick."""
    build = {"event": event_windows, "arrival": arrival_windows}[order]
    return build(valid, spec, arrival).select(*WINDOW_COLUMNS, "difference")


def window_state(
    valid: DataFrame, spec: Hopping, order: str = "event", arrival: Sequence[str] = TICK_ARRIVAL
) -> DataFrame:
    """The whole per-window accumulator: ``last_id, last_price, difference``."""
    build = {"event": event_windows, "arrival": arrival_windows}[order]
    return build(valid, spec, arrival, keep_last_id=True).select(
        *WINDOW_COLUMNS, "last_id", "last_price", "difference"
    )


def window_baseline(valid: DataFrame, spec: Hopping) -> DataFrame:
    """The price in force before each window opened (``cold`` when there was none)."""
    return event_windows(valid, spec).select(*WINDOW_COLUMNS, "baseline", "cold")


def tick_delta(valid: DataFrame, arrival: Sequence[str] = TICK_ARRIVAL) -> DataFrame:
    """Key, order and price of each tick once, with ``prev_price`` (the key's previous tick in event order,
    else its own price) and ``delta = price - prev_price``."""
    with_prev = scan.previous_values(
        valid.select("key", "timestamp_ms", *arrival, "price"),
        ["key"],
        ["timestamp_ms", *arrival],
        scan.bucket_of("timestamp_ms", scan.TIME_BUCKET_MS),
        ["price"],
        drop_copies=True,
    )
    prev = F.coalesce("prev_price", "price")
    return with_prev.withColumn("prev_price", prev).withColumn("delta", F.col("price") - F.col("prev_price"))


def running_difference(valid: DataFrame, spec: Hopping, order: str = "event") -> DataFrame:
    """One row per tick and window holding it: the window's value right after that tick.

    The value is the tick's price minus the window's baseline, so a window's
    row for its closing tick equals its final difference.  Both the baselines
    and the per-tick rows start from one de-duplicated input, so the two
    branches share a single shuffle and the ticks are read once.  Time is cut into
    spans of one window size: all windows of a tick start in its own span or the one
    before. Each span gets the list of these windows, so a tick is joined once and
    multiplied only afterwards.
    """
    build = {"event": event_windows, "arrival": arrival_windows}[order]
    ticks = valid.dropDuplicates(["seq"])
    baselines = build(ticks, spec).select("key", "window_start_ms", "baseline")
    span = floor_div(F.col("window_start_ms"), spec.size_ms)
    by_span = baselines.select(
        "key", F.explode(F.array(span, span + 1)).alias("span"), F.struct("window_start_ms", "baseline").alias("window")
    ).groupBy("key", "span").agg(F.collect_list("window").alias("windows"))
    joined = ticks.select("key", floor_div(F.col("timestamp_ms"), spec.size_ms).alias("span"), "timestamp_ms", "seq", "price").join(
        by_span, on=["key", "span"]
    )

    def holds(window: Column) -> Column:
        age = F.col("timestamp_ms") - window.window_start_ms
        return (age >= 0) & (age < spec.size_ms)

    return joined.select("key", "seq", "price", F.inline(F.filter("windows", holds))).select(
        "key",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(spec.size_ms)).alias("window_end_ms"),
        "seq",
        (F.col("price") - F.col("baseline")).cast(DIFFERENCE).alias("difference"),
    )


def assign_windows(valid: DataFrame, spec: Hopping) -> DataFrame:
    """One row per tick (each ``seq`` once) and window holding it."""
    ticks = valid.dropDuplicates(["seq"]).select("key", "seq", "timestamp_ms")
    return with_windows(ticks, spec).select("key", "seq", "window_start_ms", "window_end_ms")


def _open_windows(kept: DataFrame, closed: Column, spec: Hopping, arrival: Sequence[str]) -> DataFrame:
    """Per key and window: first and last price of the ticks that joined it, windows ending by ``closed`` being shut.

    A late tick joins the later ones of its windows only, from the start ``since`` on. So ticks are first
    reduced per pane and ``since``, and each such row, with those of smaller ``since`` put into it,
    stands for its pane in the windows up to the next one.
    """
    oldest_open = (floor_div(closed - F.lit(spec.size_ms), spec.advance_ms) + F.lit(1)) * F.lit(spec.advance_ms)
    since = F.greatest(first_window_start(F.col("timestamp_ms"), spec), oldest_open).alias("since")
    tick = F.struct("timestamp_ms", *arrival, "price")
    parts = kept.groupBy("key", _pane(spec), since).agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
    # neighbouring panes in one task, so that most of a window is put together before the next shuffle
    near = parts.withColumn("bucket", scan.bucket_of("pane", scan.PANE_BUCKET)).repartition("key", "bucket")
    later = Window.partitionBy("key", "bucket", "pane").orderBy("since")
    so_far = later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = near.select(
        "key", "pane", "since", F.lead("since").over(later).alias("next"),
        F.min("first").over(so_far)["price"].alias("first_price"), F.max("last").over(so_far)["price"].alias("last_price"),
    )
    advance = F.lit(spec.advance_ms).cast("long")
    until = F.coalesce(F.col("next") - advance, last_window_start(F.col("pane") * F.lit(spec.pane_ms), spec))
    return joined.withColumn("window_start_ms", F.explode(F.sequence("since", until, advance))).groupBy(
        "key", "window_start_ms"
    ).agg(F.min_by("first_price", "pane").alias("first_price"), F.max_by("last_price", "pane").alias("last_price"))


def price_difference_with_grace(
    timed: DataFrame, spec: Hopping, arrival: Sequence[str] = TICK_ARRIVAL, stream_time_col: str = "stream_time_ms"
) -> DataFrame:
    """Final values a continuous run keeps when late ticks count only in windows still open.

    ``timed`` holds usable ticks with the stream time at their arrival.  A
    tick joins a window only while ``window_end > stream_time - grace``; a tick
    that joins no window is ignored entirely.  The baseline is the key's last
    non-ignored tick before the window (found with a scan-based as-of lookup
    over panes), else the window's first accepted tick.
    """
    closed = F.col(stream_time_col) - F.lit(spec.grace_ms)
    kept = timed.where(last_window_start_of(spec) + F.lit(spec.size_ms) > closed)
    panes = kept.groupBy("key", _pane(spec)).agg(F.max_by("price", F.struct("timestamp_ms", *arrival)).alias("pane_last"))
    windows = _open_windows(kept, closed, spec, arrival)
    probes = windows.withColumn("pane", floor_div(F.col("window_start_ms"), spec.pane_ms))
    found = scan.as_of_before(panes, probes, ["key"], "pane", ["pane_last"], scan.PANE_BUCKET)
    windows = found.withColumn("baseline", F.coalesce("asof_pane_last", "first_price"))
    return _finish(windows, spec, []).select(*WINDOW_COLUMNS, "difference")


def last_window_start_of(spec: Hopping, time_col: str = "timestamp_ms") -> Column:
    return last_window_start(F.col(time_col), spec)


def seeded_price_difference(valid: DataFrame, history: DataFrame, spec: Hopping) -> DataFrame:
    """Net price move where a cold-start window takes its baseline from a price history.

    For a window with no earlier tick, the baseline is the key's latest
    history price closing before the window starts, else the window's first
    tick.  History rows never create windows, and only cold windows are looked up.
    """
    windows = event_windows(valid, spec)
    closes = (
        history.where(F.col("price").isNotNull())
        .select("key", F.col("close_ms").alias("pos"), F.col("price").alias("close_price"))
    )
    probes = windows.where("cold").withColumn("pos", F.col("window_start_ms"))
    seeded = scan.as_of_before(closes, probes, ["key"], "pos", ["close_price"], CLOSE_BUCKET_MS).withColumn(
        "baseline", F.coalesce("asof_close_price", "baseline")
    )
    move = (F.col("last_price") - F.col("baseline")).cast(DIFFERENCE).alias("difference")
    return windows.where("not cold").select(*WINDOW_COLUMNS, move).unionByName(seeded.select(*WINDOW_COLUMNS, move))


def window_coverage(valid: DataFrame, spec: Hopping) -> DataFrame:
    """Per key: how many windows hold a tick, how many start cold, and how many
    measure from a stale baseline (a tick more than one window size before the start).

    Stale baselines mark gaps in the feed: the move such a window reports spans
    the gap as well as the window itself.
    """
    panes = valid.groupBy("key", _pane(spec)).agg(F.max("timestamp_ms").alias("last_t"))
    panes = scan.previous_values(panes, ["key"], ["pane"], scan.bucket_of("pane", scan.PANE_BUCKET), ["last_t"])
    windows = _expand_panes(panes, spec).groupBy("key", "window_start_ms").agg(
        F.min_by("prev_last_t", "pane").alias("baseline_t")
    )
    stale = F.col("baseline_t") < F.col("window_start_ms") - F.lit(spec.size_ms)
    return windows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(F.col("baseline_t").isNull()).alias("n_cold_windows"),
        F.count_if(stale).alias("n_stale_windows"),
        F.min("window_start_ms").alias("first_window_start_ms"),
        F.max("window_start_ms").alias("last_window_start_ms"),
    )
