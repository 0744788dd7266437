"""Ordered scans within a series, spread over many tasks.

A per-key ``Window`` puts a whole series in one task, and one key may carry a
large share of all rows.  These scans cut each series into buckets (ranges of
the ordering column), scan every bucket in its own task, and then carry the
state of earlier buckets in from a small per-key summary: a parallel prefix
scan written with ordinary window functions and one join.

Rows per task are bounded by the bucket width.  The summary has one row per
non-empty bucket.  It is scanned in buckets of its own, ``FAN`` buckets wide, so
only a summary of the summary is ordered in one task for each series: one row for
every ``FAN`` buckets of rows, whatever the number of rows.

The summary is taken from the last row of each scanned bucket.  It aggregates
the whole scanned row, so the optimizer cannot prune columns on that branch, and
both branches read one shared shuffle if the input has no columns that the
result leaves out.  Keys are split into a value that is never null and a flag before
that shuffle, so the summary joins back by plain equality and the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmove.functions.time import floor_div

# Default bucket widths, in units of the ordering column.  Where that column is
# unique within a series (seq, offsets, pane numbers) the width bounds the rows
# per task; for event time it bounds one series' ticks per ten seconds.
SEQ_BUCKET = 1 << 20          # arrival sequence numbers; seq is unique per tick
TIME_BUCKET_MS = 10_000       # event time in milliseconds
OFFSET_BUCKET = 1 << 20       # log offsets; unique within a log partition
PANE_BUCKET = 4096            # pane numbers; unique per key

# Buckets of rows in each bucket of the summary.
FAN = 4096

_BUCKET, _UPPER = "_bucket", "_upper"


def bucket_of(col: str, width: int) -> Column:
    """Bucket number of ``col``: floor division, so negative values bucket correctly too."""
    return floor_div(F.col(col), width)


def _in_buckets(df: DataFrame, keys: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    """``df`` with its bucket number, and the columns that name a series without nulls."""
    named = []
    out = df.withColumn(_BUCKET, bucket)
    for k in keys:
        kind = df.schema[k].dataType
        empty = F.lit("").cast(kind) if isinstance(kind, (T.StringType, T.BinaryType)) else F.lit(0).cast(kind)
        out = out.withColumn(f"_value_{k}", F.coalesce(F.col(k), empty)).withColumn(f"_null_{k}", F.col(k).isNull())
        named += [f"_value_{k}", f"_null_{k}"]
    return out, named


def _local(series: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*series, _BUCKET).orderBy(*order)


def _bucket_tails(scanned: DataFrame, series: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last scanned row of every bucket, as struct column ``_tail``.

    ``scanned`` is already partitioned and sorted by the bucket window, so this
    needs neither a shuffle nor a sort.
    """
    everything = F.struct(*[F.col(c) for c in scanned.columns])
    return scanned.groupBy(*series, _BUCKET).agg(F.max_by(everything, F.struct(*order)).alias("_tail"))


def _upper(summary: DataFrame) -> Column:
    """Bucket of the summary that holds each bucket of rows. A bucket within a log partition keeps its partition."""
    kind = summary.schema[_BUCKET].dataType
    if not isinstance(kind, T.StructType):
        return bucket_of(_BUCKET, FAN)
    *outer, inner = [F.col(f"{_BUCKET}.{name}") for name in kind.names]
    return F.struct(*outer, floor_div(inner, FAN))


def _carries(
    tails: DataFrame, series: Sequence[str], fold: Callable[[str], Column], join: Callable[[Column, Column], Column],
    values: dict[str, Column],
) -> DataFrame:
    """Per bucket, ``_carry_<name>``: ``fold`` of each value over all earlier buckets of its series.

    ``fold`` is an aggregate that gives the same over partial results as over the values
    themselves; ``join`` puts what lies outside a bucket of the summary before what lies inside.
    """
    summary = tails.select(*series, _BUCKET, _upper(tails).alias(_UPPER), *[v.alias(name) for name, v in values.items()])
    inner = Window.partitionBy(*series, _UPPER).orderBy(_BUCKET)
    outer = Window.partitionBy(*series).orderBy(_UPPER)
    inside = summary.select(*series, _UPPER, _BUCKET, *[
        fold(name).over(inner.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_in_{name}") for name in values
    ])
    whole = summary.select(*series, _UPPER, _BUCKET, *[
        fold(name).over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(name) for name in values
    ]).groupBy(*series, _UPPER).agg(*[F.max_by(name, _BUCKET).alias(name) for name in values])
    outside = whole.select(*series, _UPPER, *[
        fold(name).over(outer.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_out_{name}") for name in values
    ])
    # every bucket has its match; an outer join keeps both sides free of filters, so that they read the same shuffle
    return inside.join(outside, [*series, _UPPER], "left").select(
        *series, _BUCKET, *[join(F.col(f"_out_{name}"), F.col(f"_in_{name}")).alias(f"_carry_{name}") for name in values]
    )


def _latest(name: str) -> Column:
    return F.last(name, ignorenulls=True)


def _later(outside: Column, inside: Column) -> Column:
    return F.coalesce(inside, outside)


def _plus(outside: Column, inside: Column) -> Column:
    return F.coalesce(outside, F.lit(0)) + F.coalesce(inside, F.lit(0))


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    prefix: str = "prev_",
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` for each ``v``: its value on the previous row in ``order``.

    The previous row is searched across the whole series of ``keys``, not only
    within the bucket; the first row of a series gets nulls.  ``bucket`` must
    be non-decreasing in ``order`` within a series, for example
    ``bucket_of(order[0], width)``.

    With ``drop_copies``, a row equal to the previous row on every ``order``
    column is dropped as a copy, so callers must only use it where rows that
    tie on the order are interchangeable.
    """
    src, series = _in_buckets(df, keys, bucket)
    local = _local(series, order)
    scanned = src.select(
        "*",
        F.lag(F.lit(1)).over(local).isNull().alias("_first"),
        *[F.lag(v).over(local).alias(f"_local_{v}") for v in values],
        *([F.lag(F.struct(*order)).over(local).alias("_prev_order")] if drop_copies else []),
    )
    if drop_copies:
        scanned = scanned.where(~F.col("_prev_order").eqNullSafe(F.struct(*order)))
    tails = _bucket_tails(scanned, series, order)
    last_row = F.struct(*[F.col(f"_tail.{v}").alias(v) for v in values])
    carries = _carries(tails, series, _latest, _later, {"row": last_row})
    joined = scanned.join(carries, [*series, _BUCKET], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_first"), F.col(f"_carry_row.{v}")).otherwise(F.col(f"_local_{v}")).alias(prefix + v)
            for v in values
        ],
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over this row and all earlier rows of its series.

    With a single ``order`` column, rows that tie on it (copies) see each other.
    """
    src, series = _in_buckets(df, keys, bucket)
    local = _local(series, order)
    frame = (
        local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if len(order) == 1
        else local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = src.withColumn("_local_max", F.max(value).over(frame))
    tails = _bucket_tails(scanned, series, order)
    carries = _carries(tails, series, F.max, F.greatest, {"max": F.col("_tail._local_max")})
    joined = scanned.join(carries, [*series, _BUCKET], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.greatest("_local_max", "_carry_max").alias(out))


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all earlier rows of its series, which ``order`` tells apart."""
    src, series = _in_buckets(df, keys, bucket)
    frame = _local(series, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = src.withColumn("_local_sum", F.sum(value).over(frame))
    tails = _bucket_tails(scanned, series, order)
    carries = _carries(tails, series, F.sum, _plus, {"sum": F.col("_tail._local_sum")})
    joined = scanned.join(carries, [*series, _BUCKET], "left")
    return joined.select(*[F.col(c) for c in df.columns], _plus(F.col("_carry_sum"), F.col("_local_sum")).alias(out))


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out: str = "row_number",
    count_out: str | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its series, ordered by ``order``.

    With ``count_out`` set, also add the number of rows in the series.  Rows
    should be unique on ``keys`` + ``order``; ties are numbered arbitrarily.
    With no ``keys`` the whole DataFrame is one series: a global rank whose
    only single-task step is the per-bucket summary.
    """
    src, series = _in_buckets(df, keys, bucket)
    scanned = src.withColumn("_local_rn", F.row_number().over(_local(series, order)))
    tails = _bucket_tails(scanned, series, order)
    carries = _carries(tails, series, F.sum, _plus, {"rn": F.col("_tail._local_rn").cast("long")})
    if count_out:
        totals = tails.groupBy(*series).agg(F.sum("_tail._local_rn").alias(count_out))
        carries = carries.join(totals, series) if series else carries.crossJoin(totals)
    joined = scanned.join(carries, [*series, _BUCKET], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        _plus(F.col("_carry_rn"), F.col("_local_rn")).alias(out),
        *([F.col(count_out)] if count_out else []),
    )


def last_known(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    prefix: str = "last_",
) -> DataFrame:
    """Add ``prefix + v``: the value of ``v`` on the latest *earlier* row where it is not null.

    This is an as-of lookup written as a scan: put the rows that carry values
    and the rows that ask for them in one series, with nulls in ``values`` on
    the asking rows, and every row learns the latest value before it.
    """
    src, series = _in_buckets(df, keys, bucket)
    before = _local(series, order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = src.select("*", *[F.last(v, ignorenulls=True).over(before).alias(f"_local_{v}") for v in values])
    tails = _bucket_tails(scanned, series, order)
    latest = {v: F.coalesce(F.col(f"_tail.{v}"), F.col(f"_tail._local_{v}")) for v in values}
    joined = scanned.join(_carries(tails, series, _latest, _later, latest), [*series, _BUCKET], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(f"_local_{v}"), F.col(f"_carry_{v}")).alias(prefix + v) for v in values],
    )


def as_of_before(
    data: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    pos: str,
    values: Sequence[str],
    bucket_width: int,
    prefix: str = "asof_",
    ties: Sequence[str] = (),
) -> DataFrame:
    """For each probe row, the ``values`` of the latest ``data`` row of its series with a smaller ``pos``.

    A backward as-of join done as one scan over the union of both inputs:
    probes sort before data rows at the same position, so equal positions do
    not match.  Each value is the latest that isn't null, and ``ties`` order data rows
    at one position.  Probes keep all their columns.  Neither side is broadcast or collected.
    """
    tagged = data.select(*keys, pos, *ties, *values, F.lit(1).alias("_kind")).unionByName(
        probes.withColumn("_kind", F.lit(0)), allowMissingColumns=True
    )
    scanned = last_known(tagged, keys, [pos, "_kind", *ties], bucket_of(pos, bucket_width), values, prefix=prefix)
    return scanned.where(F.col("_kind") == 0).select(
        *[F.col(c) for c in probes.columns], *[F.col(prefix + v) for v in values]
    )
