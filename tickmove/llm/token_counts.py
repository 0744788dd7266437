"""Token counts of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm.tables import read_documents, text_chunks
from tickmove.llm.tokenizers import encoder

#: Tokens of the context that ``over_limit`` compares with.
CONTEXT_TOKENS = 512


def token_counts(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id``, n_bytes (UTF-8), n_tokens.

    Workers encode batches of about equal bytes and return only their lengths; a
    long text is encoded in pieces, cut where no token can cross. Null counts as
    empty: no bytes, no tokens. Other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for rows, texts in text_chunks(batches, "text"):
            lengths = pa.array([len(ids) for ids in encode(texts.to_pylist())], pa.int64())
            yield pa.record_batch([rows.column(0), pc.binary_length(texts).cast(pa.int64()), lengths], ["doc", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    out = f"doc {rows.schema['doc'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return rows.mapInArrow(count, out).withColumnRenamed("doc", id)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context. The folder defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(read_documents(spark, tables_dir), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
