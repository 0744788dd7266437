"""The continuous price-move job in one call, from settings alone."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickmove.sources import message_source
from tickmove.spec import Hopping
from tickmove.streaming import job


@dataclass(frozen=True)
class MonitorSettings:
    """Windows, the source of messages, and where results and progress are kept."""

    windows: Hopping
    source_format: str
    table_dir: str
    checkpoint_dir: str
    source_options: dict[str, str] = field(default_factory=dict)
    trigger: dict | None = None


def start(spark: SparkSession, settings: MonitorSettings, pairs: DataFrame) -> StreamingQuery:
    """Start the job: read messages, validate them against ``pairs``, and keep the table of price moves.

    Started again with the same settings, it goes on from its checkpoint. Without a
    trigger it stops once it has read what is there.
    """
    stream = message_source.read(spark, settings.source_format, settings.source_options, streaming=True)
    updates = job.window_updates(job.validated_messages(stream, pairs), settings.windows)
    return job.start_to_table(updates, settings.table_dir, settings.checkpoint_dir, trigger=settings.trigger)
