"""Tables that are replaced as a whole, without a table format.

Each new content goes to a ``version=<n>/`` folder of its own and counts only once its
number is in ``committed/``. A run that stops part-way therefore leaves the table as it
was, and the next run writes the same folder again. Readers of an older version can finish.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def current(spark: SparkSession, table_dir: str) -> int:
    """The number of the newest complete version, 0 before the first."""
    try:
        return spark.read.schema("version bigint").parquet(f"{table_dir}/committed").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def read(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The table's newest complete version."""
    return spark.read.schema(schema).parquet(f"{table_dir}/version={current(spark, table_dir)}")


def replace(rows: DataFrame, table_dir: str) -> None:
    """Make ``rows`` the table's content. They may be read from the version that they replace."""
    spark = rows.sparkSession
    version = current(spark, table_dir) + 1
    rows.write.mode("overwrite").parquet(f"{table_dir}/version={version}")
    spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(f"{table_dir}/committed")
