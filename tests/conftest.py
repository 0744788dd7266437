"""Shared fixtures: one local Spark session, table folders, and a DuckDB reader."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["ticks", "tick_log", "pairs", "window_specs", "price_history", "result_updates", "window_lookups", "events"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tickmove-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickmove-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A comparable form of one cell: exact decimals by value, bytes, UTC instants, rounded floats."""
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.timestamp()
    return value


def bag(rows, columns=None):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    out = []
    for r in rows:
        cells = [r[c] for c in columns] if columns is not None else list(r)
        out.append(tuple(norm(v) for v in cells))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, con, sql):
    columns = spark_df.columns
    got = bag([r.asDict() for r in spark_df.collect()], columns)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    assert names == columns, f"columns differ: {names} != {columns}"
    want = bag([dict(zip(names, r)) for r in result.fetchall()], columns)
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only ours: {sorted(g - w, key=repr)[:3]}; "
            f"only expected: {sorted(w - g, key=repr)[:3]}"
        )
