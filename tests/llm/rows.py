"""Small documents tables made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """One document for each text, with ids counted from ``first_id``; the other columns are null."""
    return spark.createDataFrame([(first_id + i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
