"""Late ticks count only in windows still open, and are reduced per pane before they are put into windows."""

from __future__ import annotations

import itertools
import random

import pytest

from tests.builders import T0, by_start, ticks
from tickmove.operators import lateness, movement, scan
from tickmove.spec import Hopping


def timed(spark, rows):
    return lateness.stream_time(ticks(spark, rows), ["key"], ["seq"], scan.bucket_of("seq", scan.SEQ_BUCKET))


def one_by_one(rows, spec: Hopping) -> dict[int, int]:
    """Net moves by window start, with each tick offered to each of its windows in turn."""
    newest, counted, joined = 0, [], {}
    for seq, (sec, price) in enumerate(rows):
        t = T0 + sec * 1000
        newest = max(newest, t)
        starts = range(t - t % spec.advance_ms, t - spec.size_ms, -spec.advance_ms)
        open_starts = [s for s in starts if s + spec.size_ms > newest - spec.grace_ms]
        counted += [(t, seq, price)] if open_starts else []
        for s in open_starts:
            joined.setdefault(s, []).append((t, seq, price))
    moves = {}
    for s, inside in joined.items():
        before = [tick for tick in counted if tick[0] < s]
        base = max(before) if before else min(inside)
        moves[(s - T0) // 1000] = max(inside)[2] - base[2]
    return moves


@pytest.mark.parametrize("spec", [Hopping(10, 5, grace_s=5), Hopping(10, 3, grace_s=4), Hopping(10, 1, grace_s=0), Hopping(10, 10, grace_s=2)])
def test_late_ticks_join_only_open_windows(spark, spec):
    rng = random.Random(3)
    # several ticks share a second, and many come up to 25 seconds late
    rows = [(max(0, i // 2 - rng.choice([0, 0, 1, 4, 9, 14, 25])), rng.randint(1, 1000)) for i in range(300)]
    got = by_start(movement.price_difference_with_grace(timed(spark, rows), spec, ["seq"]))
    assert got == one_by_one(rows, spec)


def test_ticks_are_reduced_before_they_are_expanded(spark):
    """A thousand ticks of one second are one row when windows are taken from them."""
    rows = [(5, i) for i in range(1000)]
    out = movement.price_difference_with_grace(timed(spark, rows), Hopping(10, 1, grace_s=5), ["seq"])
    plan = out._jdf.queryExecution().optimizedPlan().toString().splitlines()
    expanded = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    # what lies between the windows and the join that gives ticks their stream time
    between = itertools.takewhile(lambda line: "Join" not in line, plan[expanded:])
    assert any("Aggregate [key" in line for line in between)
