"""Bucketed scans agree with a plain per-series window, whatever the bucket width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickmove.operators import scan


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), i * 3 + rng.randint(0, 2), rng.randint(-50, 50)) for i in range(300)]
    return spark.createDataFrame(rows, "k string, pos bigint, v bigint")


@pytest.fixture(params=[2, 4096], autouse=True)
def fan(request, monkeypatch):
    """Few and many buckets of rows in each bucket of the summary."""
    monkeypatch.setattr(scan, "FAN", request.param)


@pytest.mark.parametrize("width", [1, 7, 50, 10_000])
def test_previous_values(spark, series, width):
    got = scan.previous_values(series, ["k"], ["pos"], scan.bucket_of("pos", width), ["v"])
    w = Window.partitionBy("k").orderBy("pos")
    want = series.withColumn("prev_v", F.lag("v").over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_running_max_and_row_numbers(spark, series, width):
    w = Window.partitionBy("k").orderBy("pos")
    got = scan.running_max(series, ["k"], ["pos"], scan.bucket_of("pos", width), "v", "m")
    want = series.withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    got = scan.row_numbers(series, ["k"], ["pos"], scan.bucket_of("pos", width), out="rn", count_out="n")
    want = series.withColumn("rn", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@pytest.mark.parametrize("width", [1, 10_000])
def test_running_sum(spark, series, width):
    got = scan.running_sum(series, ["k"], ["pos"], scan.bucket_of("pos", width), "v", "s")
    want = series.withColumn("s", F.sum("v").over(Window.partitionBy("k").orderBy("pos")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_rows_are_shuffled_once(spark, series):
    """With broadcasts off, the rows and the summary joined to them read one exchange of the rows."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = scan.previous_values(series, ["k"], ["pos"], scan.bucket_of("pos", 7), ["v"])
        out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffles = [line for line in plan.splitlines() if "- Exchange" in line and "_upper" not in line and "_bucket" in line]
    # one of the rows, one of what each bucket carries in
    assert plan.count("Scan ExistingRDD") == 1 and len(shuffles) == 2


@pytest.mark.parametrize("width", [1, 10, 10_000])
def test_as_of_before(spark, series, width):
    probes = spark.createDataFrame([("a", p) for p in range(0, 900, 37)] + [("b", 3), ("c", 50)], "k string, pos bigint")
    got = {(r.k, r.pos): r.asof_v for r in scan.as_of_before(series.where("k is not null"), probes, ["k"], "pos", ["v"], width).collect()}
    data = [(r.k, r.pos, r.v) for r in series.collect()]
    for (k, p), v in got.items():
        before = [(q, x) for kk, q, x in data if kk == k and q < p]
        assert v == (max(before)[1] if before else None)


def test_movement_with_tiny_buckets_matches_wide_buckets(spark, monkeypatch):
    from tests.conftest import tables_dir
    from tickmove.plans import ticks as jobs

    tables = tables_dir("sf0.001")
    wide = {name: sorted(getattr(jobs, name)(spark, tables).collect()) for name in
            ("price_difference", "price_difference_arrival", "tick_delta", "late_ticks")}
    monkeypatch.setattr(scan, "PANE_BUCKET", 3)
    monkeypatch.setattr(scan, "SEQ_BUCKET", 1000)
    monkeypatch.setattr(scan, "TIME_BUCKET_MS", 5000)
    for name, rows in wide.items():
        assert sorted(getattr(jobs, name)(spark, tables).collect()) == rows, name
