"""The listed pair codes, shaped for joins.

The pair list is small, and Spark broadcasts it by its own threshold; a list beyond
that is joined by a shuffle, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_ccy(pairs: DataFrame) -> DataFrame:
    """The allowed ``ccy`` codes, one row each, with a ``listed`` flag for outer joins."""
    return pairs.select("ccy").where(F.col("ccy").isNotNull()).distinct().withColumn("listed", F.lit(True))


def allowed_ccy(pairs: DataFrame) -> DataFrame:
    """The pair codes plus one null row: a tick's ``ccy`` must match one of them null-safely.

    Used as the build side of a left-semi join, which never repeats a tick even
    if a code were listed twice, so no ``distinct`` (and no shuffle) is needed.
    """
    no_code = pairs.sparkSession.range(1).select(F.lit(None).cast("string").alias("ccy"))
    return pairs.select("ccy").unionByName(no_code)
