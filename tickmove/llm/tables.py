"""Reading corpus tables, and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.sources.tables import table_path
from tickmove.sources.workspace import fresh_dir

#: Bytes of text that a worker turns into arrays at a time.
CHUNK_BYTES = 2 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def held_out(id: Column, fold: int, folds: int = 5) -> Column:
    """Whether a row is kept from training, by a checksum of its id; false for a null id."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, rows: int, id: str) -> DataFrame:
    """All of ``df`` if it has no more than ``rows`` rows, else about that many, chosen by a hash of ``id``."""
    total = df.count()
    return df if total <= rows else df.where(F.pmod(F.xxhash64(id), F.lit(total)) < rows)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    What follows then reads finished files: a lost executor costs a re-read, not
    a recomputation, and nothing upstream runs twice.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(batches: Iterable[pa.RecordBatch], text: str, most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of record batches with about ``most`` bytes of text each (one row at least).

    Yields each slice with its text column, nulls as empty strings.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(text)).fill_null("")
        sizes = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i > start and held + size > most:
                yield batch.slice(start, i - start), texts.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start), texts.slice(start)
