"""Event time and window arithmetic on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmove.spec import Hopping


def floor_div(col: Column, n: int) -> Column:
    """``floor(col / n)`` for whole numbers, exact for negative values too."""
    return F.call_function("div", col - F.pmod(col, F.lit(n)), F.lit(n))


def event_time(ms: Column | None = None) -> Column:
    """The UTC instant ``ms`` milliseconds after the epoch.

    The result is an instant, so the session time zone does not change it.
    """
    return F.timestamp_millis(F.col("timestamp_ms") if ms is None else ms)


def ntz_epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a ``timestamp_ntz`` read as UTC, truncated.

    Computed from the wall-clock value itself, so no session time zone applies.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return floor_div(F.timestamp_diff("MICROSECOND", epoch, ts), 1000)


def first_window_start(t_ms: Column, spec: Hopping) -> Column:
    """The earliest window start ``s >= 0`` with ``s <= t < s + size``."""
    k = floor_div(t_ms - F.lit(spec.size_ms), spec.advance_ms) + F.lit(1)
    return F.greatest(k, F.lit(0)) * F.lit(spec.advance_ms)


def last_window_start(t_ms: Column, spec: Hopping) -> Column:
    """The latest window start ``s <= t``."""
    return floor_div(t_ms, spec.advance_ms) * F.lit(spec.advance_ms)


def window_starts(t_ms: Column, spec: Hopping) -> Column:
    """Array of the starts of every window holding time ``t_ms`` (``t_ms >= 0``)."""
    return F.sequence(first_window_start(t_ms, spec), last_window_start(t_ms, spec), F.lit(spec.advance_ms).cast("long"))
