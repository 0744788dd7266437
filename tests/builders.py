"""Small made-up inputs for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tickmove.sources.tables import PAIRS, TICKS

# 2020-01-01T00:00:00Z, a whole multiple of every window setting used in the tests.
T0 = 1_577_836_800_000


def ticks(spark: SparkSession, rows, key: str = "btc_usd", ccy: str | None = "BTC_USD") -> DataFrame:
    """Ticks from ``(seconds after T0, price)`` or ``(key, seconds, price)`` tuples, in arrival order."""
    out = []
    for seq, r in enumerate(rows):
        k, sec, price = (key, *r) if len(r) == 2 else r
        out.append((k, f"id{seq}", T0 + int(round(sec * 1000)), ccy, Decimal(str(price)), seq))
    return spark.createDataFrame(out, TICKS)


def pairs(spark: SparkSession, codes=("BTC_USD",)) -> DataFrame:
    return spark.createDataFrame(
        [(c, c.lower(), *c.split("_"), 2, None, None) for c in codes], PAIRS
    )


def by_start(df: DataFrame, key: str | None = None) -> dict[int, Decimal]:
    """``{window start in seconds after T0: difference}``."""
    rows = df.collect() if key is None else df.where(df.key == key).collect()
    return {(r.window_start_ms - T0) // 1000: r.difference for r in rows}
