"""Decoding, validating and encoding keyed JSON messages."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.builders import pairs
from tickmove.operators import messages

# A well-formed payload, and cases made up for the test that each change or corrupt one
# thing in it.
GOOD = '{"id":"id0","timestampMs":1577836802000,"ccy":"BTC_USD","price":11}'

CASES = [
    ("btc_usd", GOOD, None, Decimal(11)),
    ("btc_usd", '{"id":"id0","timestampMs":1577836802000,"ccy":"BTC_USD","price":11,"venue":"x"}', None, Decimal(11)),
    ("btc_usd", '{ "price" : 11, "ccy":"BTC_USD", "timestampMs":1577836802000, "id":"id0" }', None, Decimal(11)),
    ("btc_usd", GOOD.replace('"price":11', '"price":"11.5"'), None, Decimal("11.5")),
    ("btc_usd", GOOD.replace('"price":11', '"price":0.123456785'), None, Decimal("0.12345679")),
    ("btc_usd", GOOD.replace('"price"', '"venue":"x","venue":["y"],"price"'), None, Decimal(11)),
    ("btc_usd", GOOD.replace('"price":11', '"price":12,"price":11'), None, Decimal(11)),
    ("btc_usd", f" {GOOD}\n", None, Decimal(11)),
    ("btc_usd", GOOD + " xyz", "malformed", None),
    ("btc_usd", GOOD + GOOD, "malformed", None),
    ("btc_usd", GOOD + "," + GOOD, "malformed", None),
    ("btc_usd", GOOD + "]", "malformed", None),
    ("btc_usd", f"[{GOOD}]", "malformed", None),
    ("btc_usd", "7", "malformed", None),
    ("btc_usd", GOOD.replace('"', "'"), "malformed", None),
    ("btc_usd", None, "null_value", None),
    ("btc_usd", "{bad", "malformed", None),
    ("btc_usd", "null", "malformed", None),
    ("btc_usd", "", "malformed", None),
    ("btc_usd", GOOD.replace('"price":11', '"price":1e30'), "malformed", None),
    ("btc_usd", GOOD.replace('"timestampMs":1577836802000', '"timestampMs":"12"'), "malformed", None),
    ("btc_usd", GOOD.replace('"id":"id0"', '"id":7'), "malformed", None),
    ("btc_usd", GOOD.replace('"price":11', '"price":true'), "malformed", None),
    ("btc_usd", GOOD.replace('"ccy":"BTC_USD"', '"ccy":"ETH_EUR"'), "unknown_ccy", None),
    ("btc_usd", GOOD.replace('"ccy":"BTC_USD"', '"ccy":" BTC_USD"'), "unknown_ccy", None),
    ("btc_usd", GOOD.replace('"ccy":"BTC_USD"', '"ccy":null'), None, Decimal(11)),
    ("btc_usd", GOOD.replace('"timestampMs":1577836802000,', ""), "missing_timestamp", None),
    ("btc_usd", GOOD.replace('"timestampMs":1577836802000', '"timestampMs":-1'), "negative_timestamp", None),
    (None, GOOD, "null_key", None),
    ("btc_usd", GOOD.replace(',"price":11', ""), "missing_price", None),
    ("btc_usd", GOOD.replace('"price":11', '"price":null'), "missing_price", None),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (None if k is None else k.encode(), None if v is None else v.encode(), "price-ticks", 0, i, None, 0)
        for i, (k, v, _, _) in enumerate(CASES)
    ]
    from tickmove.sources.tables import MESSAGES

    return spark.createDataFrame(rows, MESSAGES)


def test_reasons_follow_the_rules(spark, log):
    got = {r.offset: r for r in messages.with_reasons(messages.decode(log), pairs(spark)).collect()}
    for i, (_, _, reason, price) in enumerate(CASES):
        assert got[i].reject_reason == reason, (i, CASES[i])
        if reason is None:
            assert got[i].price == price
            assert got[i].timestamp_ms == 1577836802000


def test_strict_mode_fails_on_a_raising_reason(spark, log):
    reasoned = messages.with_reasons(messages.decode(log), pairs(spark))
    with pytest.raises(Exception, match="strict validation"):
        messages.strict(reasoned).collect()
    skipped_only = reasoned.where(reasoned.reject_reason.isNull() | reasoned.reject_reason.isin("null_key", "negative_timestamp"))
    assert messages.strict(skipped_only).count() == sum(1 for c in CASES if c[2] is None)


def test_encode_then_decode_gives_the_ticks_back(spark):
    from tests.builders import ticks
    from tickmove.sources.tables import MESSAGES, TICKS

    base = ticks(spark, [(1, "10.5"), (2, "0.00000001"), (3, "123456789.12345678")])
    nulls = spark.createDataFrame([("k", None, None, None, None, 9)], TICKS)
    src = base.unionByName(nulls)
    encoded = messages.encode(src)
    as_log = encoded.selectExpr("key", "value", "'t' AS topic", "0 AS partition", "seq AS offset",
                                "CAST(NULL AS TIMESTAMP) AS log_time", "0 AS timestamp_type")
    decoded = {r.offset: r for r in messages.decode(spark.createDataFrame(as_log.rdd, MESSAGES)).collect()}
    for t in src.collect():
        d = decoded[t.seq]
        assert d.status == "ok"
        assert (d.key, d.id, d.timestamp_ms, d.ccy, d.price) == (t.key, t.id, t.timestamp_ms, t.ccy, t.price)
