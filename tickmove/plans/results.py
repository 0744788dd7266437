"""Jobs over a stream of window results (``result_updates``) and the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.operators import results
from tickmove.sources import result_store
from tickmove.sources.tables import read_table
from tickmove.sources.workspace import fresh_dir
from tickmove.spec import PRODUCTION

# Defaults for the single-window lookup: the busiest pair, window opening 2025-02-03T00:22:00Z.
LOOKUP_KEY = "zor_usd"
LOOKUP_START_MS = 1_738_542_120_000
# Default batch for reading the table as it stood part-way through.
AS_OF_BATCH = 2_048


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_updates")


def current_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.current(_updates(spark, tables_dir))


def upsert_results(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store every update batch in a result table and read back the last value per window."""
    table_dir = table_dir or fresh_dir(spark, "results")
    result_store.write_batch(_updates(spark, tables_dir), table_dir)
    return result_store.read(spark, table_dir)


def compact_results(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store the update batches, compact them into one snapshot, and read the table after compaction."""
    table_dir = table_dir or fresh_dir(spark, "results")
    result_store.write_batch(_updates(spark, tables_dir), table_dir)
    result_store.compact(spark, table_dir)
    return result_store.read(spark, table_dir)


def results_as_of_batch(spark: SparkSession, tables_dir: str, batch_id: int = AS_OF_BATCH) -> DataFrame:
    """The result table as it stood after ``batch_id``."""
    return results.as_of_batch(_updates(spark, tables_dir), batch_id)


def ordered_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current results by key (code point order), then window start, with their position."""
    return results.ordered(current_results(spark, tables_dir))


def lookup_window(
    spark: SparkSession, tables_dir: str, key: str = LOOKUP_KEY, window_start_ms: int = LOOKUP_START_MS
) -> DataFrame:
    """The current result for one key and window start, or no row."""
    return results.lookup(current_results(spark, tables_dir), key, window_start_ms)


def lookup_windows_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per stored lookup request."""
    lookups = read_table(spark, tables_dir, "window_lookups")
    return results.lookup_many(lookups, current_results(spark, tables_dir))


def last_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest (key, window start) in the current results."""
    return results.last(current_results(spark, tables_dir))


def steady_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current results without each key's incomplete first and last windows."""
    return results.steady_windows(current_results(spark, tables_dir), PRODUCTION.steady_skip)
