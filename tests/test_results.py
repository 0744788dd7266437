"""The result table: upserts by batch, compaction, ordering and lookups."""

from __future__ import annotations

import os
import random
import tempfile
from decimal import Decimal

import pytest

from tickmove.operators import results

SCHEMA = "key string, window_start_ms bigint, window_end_ms bigint, difference decimal(38,8), batch_id bigint"


def rows(spark, data):
    return spark.createDataFrame([(k, s, e, Decimal(str(d)), b) for k, s, e, d, b in data], SCHEMA)


def test_order_is_by_code_point_then_start(spark):
    rng = random.Random(8)
    keys = {"".join(rng.choices(" _AZaz09é\U0001F600\uFFFD", k=rng.randrange(1, 5))) for _ in range(40)}
    cells = {(key, rng.randrange(1000)) for key in keys for _ in range(3)}
    current = results.current(rows(spark, [(key, start, start + 1, 1, 0) for key, start in cells]))
    listed = results.ordered(current).collect()
    assert [r.position for r in listed] == list(range(len(cells)))
    assert [(r.key, r.window_start_ms) for r in listed] == sorted(cells)
    last = results.last(current).collect()[0]
    assert (last.key, last.window_start_ms) == max(cells)


def test_lookups_answer_every_request(spark):
    current = results.current(rows(spark, [("a", 60, 70, 1, 0), ("a", 120, 130, 2, 0)]))
    lookups = spark.createDataFrame(
        [(1, "a", 60), (2, "A", 60), (3, None, 60), (4, "a", 61), (5, " a", 120), (6, "a", 120)],
        "lookup_id bigint, key string, window_start_ms bigint",
    )
    got = {r.lookup_id: (r.found, r.difference) for r in results.lookup_many(lookups, current).collect()}
    assert got == {1: (True, Decimal(1)), 2: (False, None), 3: (False, None), 4: (False, None),
                   5: (False, None), 6: (True, Decimal(2))}
