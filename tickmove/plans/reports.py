"""Reports for people who watch the feed, and jobs that keep its stored tables in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.operators import movement, reports
from tickmove.plans.messages import usable_messages
from tickmove.plans.ticks import price_difference, valid_ticks
from tickmove.sources import versions
from tickmove.sources.tables import PRICE_HISTORY, TICKS, read_pairs, read_table, read_ticks
from tickmove.sources.workspace import fresh_dir
from tickmove.spec import HOURLY, PRODUCTION

#: When the archive begins by default: 2025-02-07T00:00:00Z.
ARCHIVE_BEFORE_MS = 1_738_886_400_000
#: The moment of the overview board by default: 2025-02-10T00:00:00Z.
SNAPSHOT_MS = 1_739_145_600_000


def price_move_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and hour: the net price move, the number of ticks, and the high and low price."""
    return reports.window_summary(valid_ticks(spark, tables_dir), HOURLY)


def price_move_alerts(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """One alert for each unbroken run of 600/60 s windows in which a key rose, or fell, by one percent or more."""
    return reports.large_move_runs(valid_ticks(spark, tables_dir), PRODUCTION, percent)


def audit_stored_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window on which the stored results and a full recomputation from the ticks disagree."""
    return reports.audit(read_table(spark, tables_dir, "result_updates"), price_difference(spark, tables_dir))


def arrival_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: how long half, 99 percent and all of its ticks took to reach the log at most."""
    return reports.arrival_delays(usable_messages(spark, tables_dir), {"median_ms": 50, "p99_ms": 99, "max_ms": 100})


def extend_price_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Write the price history with the ticks' minute closes as the new history table, and return it.

    ``history_dir`` keeps the table from run to run; its first run starts from the stored
    history among the tables. Running it again on the same ticks changes nothing.
    """
    history_dir = history_dir or fresh_dir(spark, "price-history")
    known = versions.current(spark, history_dir)
    history = versions.read(spark, history_dir, PRICE_HISTORY) if known else read_table(spark, tables_dir, "price_history")
    versions.replace(reports.extended_history(history, reports.minute_closes(valid_ticks(spark, tables_dir))), history_dir)
    return versions.read(spark, history_dir, PRICE_HISTORY)


def co_moving_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the hourly net price moves of every two listed pairs."""
    listed = read_pairs(spark, tables_dir).select("key")
    ticks = valid_ticks(spark, tables_dir).join(listed, "key", "left_semi")
    return reports.co_movement(movement.price_difference(ticks, HOURLY))


def market_snapshot(spark: SparkSession, tables_dir: str, at_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Every listed pair's latest price, and how far it moved over the last ten minutes, hour and day."""
    spans = {"move_10m": 600, "move_1h": 3_600, "move_24h": 86_400}
    return reports.snapshot(valid_ticks(spark, tables_dir), read_pairs(spark, tables_dir), at_ms, spans)


def price_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored request, the price that its key had when the asked window started."""
    return reports.prices_at(read_table(spark, tables_dir, "window_lookups"), valid_ticks(spark, tables_dir), read_table(spark, tables_dir, "price_history"))


def result_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: how many stored windows were revised, and how far a reported value was from the final one."""
    return reports.revisions(read_table(spark, tables_dir, "result_updates"))


def misfiled_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks filed under another key than that of the pair they name, counted by key and pair."""
    return reports.misfiled(read_ticks(spark, tables_dir), read_pairs(spark, tables_dir))


def archive_old_ticks(spark: SparkSession, tables_dir: str, before_ms: int = ARCHIVE_BEFORE_MS, store_dir: str | None = None) -> DataFrame:
    """Move ticks from before ``before_ms`` to an archive, keeping those that later windows are measured from.

    ``store_dir`` keeps the working table (``working/``) and the archive (``archive/``) from
    run to run; its first run starts from the ticks among the tables. The archive gets its
    part first, under the number of the working version to come, so a run that stops
    part-way loses no tick and its repetition archives none twice. Returns the working table.
    """
    store_dir = store_dir or fresh_dir(spark, "tick-archive")
    working = f"{store_dir}/working"
    version = versions.current(spark, working)
    ticks = versions.read(spark, working, TICKS) if version else read_ticks(spark, tables_dir)
    marked = reports.old_ticks(ticks, read_pairs(spark, tables_dir), before_ms, TICKS.fieldNames())
    marked.where("_old").drop("_old").write.mode("overwrite").parquet(f"{store_dir}/archive/part={version + 1}")
    versions.replace(marked.where(~F.col("_old")).drop("_old"), working)
    return versions.read(spark, working, TICKS)
