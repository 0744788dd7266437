"""Random small inputs against a brute-force fold written in plain Python."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickmove.operators import movement
from tickmove.sources.tables import TICKS
from tickmove.spec import Hopping

SPECS = [Hopping(10, 1), Hopping(10, 5), Hopping(10, 10), Hopping(10, 3), Hopping(7, 2)]

tick_lists = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "A", "a "]),   # keys differing by case and a trailing space
        st.integers(min_value=0, max_value=60_000),  # event time in ms
        st.integers(min_value=-500, max_value=500),  # price in cents
    ),
    min_size=1,
    max_size=40,
)


def brute_force(rows, spec: Hopping, order: str):
    """Fold each key's ticks one by one, exactly as the definition says."""
    out = {}
    for key in {r[0] for r in rows}:
        series = [(t, seq, p) for seq, (k, t, p) in enumerate(rows) if k == key]
        ranked = sorted(series, key=(lambda x: (x[0], x[1])) if order == "event" else (lambda x: x[1]))
        starts = {s for t, _, _ in series for s in range(0, t + 1, spec.advance_ms) if s <= t < s + spec.size_ms}
        for s in starts:
            inside = [i for i, (t, _, _) in enumerate(ranked) if s <= t < s + spec.size_ms]
            first, last = inside[0], inside[-1]
            baseline = ranked[first - 1][2] if first > 0 else ranked[first][2]
            out[(key, s)] = Decimal(ranked[last][2] - baseline) / 100
    return out


def run(spark, rows, spec, order, shift=0):
    data = [(k, f"i{n}", t, None, Decimal(p + shift) / 100, n) for n, (k, t, p) in enumerate(rows)]
    df = spark.createDataFrame(data, TICKS)
    return {(r.key, r.window_start_ms): r.difference for r in movement.price_difference(df, spec, order=order).collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tick_lists, spec=st.sampled_from(SPECS), order=st.sampled_from(["event", "arrival"]))
def test_matches_brute_force(spark, rows, spec, order):
    assert run(spark, rows, spec, order) == brute_force(rows, spec, order)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tick_lists, shift=st.integers(min_value=-1000, max_value=1000))
def test_adding_a_constant_changes_nothing(spark, rows, shift):
    spec = Hopping(10, 3)
    assert run(spark, rows, spec, "event") == run(spark, rows, spec, "event", shift=shift)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tick_lists)
def test_tumbling_moves_add_up_to_last_minus_first(spark, rows):
    got = run(spark, rows, Hopping(10, 10), "event")
    for key in {r[0] for r in rows}:
        series = sorted((t, n, p) for n, (k, t, p) in enumerate(rows) if k == key)
        total = sum(v for (k, _), v in got.items() if k == key)
        assert total == Decimal(series[-1][2] - series[0][2]) / 100
