"""Sets of keys as bitmaps."""

from __future__ import annotations

import pytest

from tickmove.llm import filters


@pytest.mark.parametrize("bits", [1, 64, 1 << 25])
def test_exactly_the_rows_of_the_set(spark, monkeypatch, bits):
    monkeypatch.setattr(filters, "BITS", bits)
    rows = spark.createDataFrame([(i % 90 if i else None, str(i)) for i in range(100)], "id bigint, text string")
    keys = spark.createDataFrame([(i,) for i in [None, *range(0, 200, 7)]], "id bigint")
    got = filters.exactly_in(rows, "id", keys)
    assert got.columns == rows.columns
    assert sorted(int(r.text) for r in got.collect()) == [i for i in range(1, 100) if i % 90 % 7 == 0]
