"""Net price movement on small fixtures whose answers are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.builders import T0, by_start, pairs, ticks
from tickmove.operators import movement, results, validate
from tickmove.spec import Hopping


def ramp(spark):
    """A steady ramp: 50 ticks two seconds apart, each one higher than the last."""
    return ticks(spark, [(2 * (i + 1), 11 + i) for i in range(50)])


def test_steady_ramp_gives_every_window(spark):
    spec = Hopping(10, 1)
    got = by_start(movement.price_difference(ramp(spark), spec))
    assert len(got) == 108
    assert sum(got.values()) == 490
    expected = {}
    for s in range(-7, 101):
        if s <= -6:
            v = 0
        elif s <= 2:
            v = (s + 7) // 2
        elif s <= 92:
            v = 5
        else:
            v = (102 - s) // 2
        expected[s] = Decimal(v)
    assert got == expected


def test_steady_ramp_steady_windows_are_all_five(spark):
    spec = Hopping(10, 1)
    diffs = movement.price_difference(ramp(spark), spec)
    steady = by_start(results.steady_windows(diffs, spec.steady_skip))
    assert sorted(steady) == list(range(3, 90))
    assert set(steady.values()) == {Decimal(5)}
    last = results.last(diffs).collect()[0]
    assert (last.window_start_ms - T0) // 1000 == 100


def test_steady_ramp_running_difference_has_every_update(spark):
    rows = movement.running_difference(ramp(spark), Hopping(10, 1)).collect()
    assert len(rows) == 500
    final = {}
    for r in sorted(rows, key=lambda r: r.seq):
        final[r.window_start_ms] = r.difference
    assert sum(final.values()) == 490


@pytest.mark.parametrize(
    "size, advance, rows, event, arrival",
    [
        # keys never affect each other
        (10, 5, [("a", 1, 100), ("b", 2, 5)], {"a": {-5: 0, 0: 0}, "b": {-5: 0, 0: 0}}, None),
        # tumbling: the baseline is the true previous price, also across windows
        (10, 10, [(1, 10), (5, 12), (11, 15), (15, 19), (21, 20)], {0: 2, 10: 7, 20: 1}, None),
        # a gap: the first windows after it still take the price before it
        (10, 5, [(1, 10), (2, 12), (31, 20)], {-5: 2, 0: 2, 25: 8, 30: 8}, None),
        # out of order: event order sorts it, arrival order lets it close the window
        (10, 5, [(1, 10), (4, 15), (2, 11)], {-5: 5, 0: 5}, {-5: 1, 0: 1}),
        # a redelivered older tick rewinds the close only in arrival order
        (10, 5, [(1, 10), (2, 12), (1, 10)], {-5: 2, 0: 2}, {-5: 0, 0: 0}),
        # half-open windows with an advance that does not divide the size
        (10, 3, [(0, 10), (9.999, 13), (10, 11)], {-9: 0, -6: 0, -3: 0, 0: 3, 3: 1, 6: 1, 9: 1}, None),
    ],
)
def test_edge_cases(spark, size, advance, rows, event, arrival):
    spec = Hopping(size, advance)
    df = ticks(spark, rows)
    starts = lambda d: {s: Decimal(v) for s, v in d.items() if T0 + s * 1000 >= 0}
    if all(isinstance(v, dict) for v in event.values()):
        out = movement.price_difference(df, spec)
        for key, want in event.items():
            assert by_start(out, key) == starts(want)
    else:
        assert by_start(movement.price_difference(df, spec)) == starts(event)
    if arrival is not None:
        assert by_start(movement.price_difference(df, spec, order="arrival")) == starts(arrival)


def test_window_state_and_baseline(spark):
    df = ticks(spark, [(1, 10), (4, 15), (2, 11), (12, 9)])
    spec = Hopping(10, 5)
    state = {(r.window_start_ms - T0) // 1000: r for r in movement.window_state(df, spec).collect()}
    assert state[0].last_id == "id1" and state[0].last_price == Decimal(15)
    assert state[10].last_id == "id3" and state[10].difference == Decimal(-6)
    base = {(r.window_start_ms - T0) // 1000: (r.baseline, r.cold) for r in movement.window_baseline(df, spec).collect()}
    assert base[0] == (Decimal(10), True)
    assert base[5] == (Decimal(15), False)
    assert base[10] == (Decimal(15), False)


def test_tick_delta_adds_up(spark):
    df = ticks(spark, [(1, 10), (4, 15), (2, 11), (4, 14)])
    rows = {r.seq: (r.prev_price, r.delta) for r in movement.tick_delta(df).collect()}
    assert rows[0] == (Decimal(10), Decimal(0))
    assert rows[2] == (Decimal(10), Decimal(1))
    assert rows[1] == (Decimal(11), Decimal(4))
    assert rows[3] == (Decimal(15), Decimal(-1))
    assert sum(d for _, d in rows.values()) == Decimal(14) - Decimal(10)


def test_copies_sharing_a_seq_count_once(spark):
    df = ticks(spark, [(1, 10), (2, 12)])
    doubled = df.unionByName(df)
    spec = Hopping(10, 5)
    assert by_start(movement.price_difference(doubled, spec)) == by_start(movement.price_difference(df, spec))
    assert by_start(movement.price_difference(doubled, spec, order="arrival")) == by_start(
        movement.price_difference(df, spec, order="arrival")
    )
    assert movement.running_difference(doubled, spec).count() == 4


def test_validation_rules(spark):
    from tickmove.sources.tables import TICKS

    rows = [
        ("k", "a", T0, "BTC_USD", Decimal(1), 0),
        ("k", "b", T0, "btc_usd", Decimal(1), 1),  # unlisted ccy (case matters)
        ("k", "c", None, "BTC_USD", Decimal(1), 2),
        ("k", "d", -5, None, Decimal(1), 3),
        (None, "e", T0, None, Decimal(1), 4),
        ("k", "f", T0, None, None, 5),
        ("k", "g", T0, None, Decimal(2), 6),  # a null ccy is allowed
    ]
    df = spark.createDataFrame(rows, TICKS)
    reasons = {r.seq: r.reject_reason for r in validate.tick_row_reasons(df, pairs(spark)).collect()}
    assert reasons == {0: None, 1: "unknown_ccy", 2: "missing_timestamp", 3: "negative_timestamp",
                       4: "null_key", 5: "missing_price", 6: None}
    assert sorted(r.seq for r in validate.valid_ticks(df, pairs(spark)).collect()) == [0, 6]


def test_redeliveries_keep_first_arrival(spark):
    from tickmove.sources.tables import TICKS

    rows = [("k", "x", T0, None, Decimal(1), 5), ("k", "x", T0, None, Decimal(1), 2),
            ("k", None, T0, None, Decimal(1), 7), ("k", None, T0, None, Decimal(1), 8),
            ("K", "x", T0, None, Decimal(1), 9)]
    df = spark.createDataFrame(rows, TICKS)
    once = validate.drop_redelivered(df)
    assert sorted(r.seq for r in once.collect()) == [2, 7, 8, 9]
    assert sorted(r.seq for r in validate.drop_redelivered(once).collect()) == [2, 7, 8, 9]
