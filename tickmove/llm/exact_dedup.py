"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a full hash.

Texts are compared after every run of ASCII white space has become one space. A
first light pass counts (length, hash of the first characters). Only documents
that share both with another one can have a copy, so only they get a full hash.
The surviving groups travel as a bitmap of fixed size, which lets the second pass
skip the others while scanning: texts themselves are never shuffled.

Everything here is a DataFrame function; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm.filters import bitmap_of, with_membership
from tickmove.llm.tables import read_documents, stored

#: Characters hashed in the first pass.
PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _start(body: str) -> Column:
    """Hash of a text's length and beginning."""
    return F.xxhash64(F.length(body), F.substring(body, 1, PREFIX_CHARS))


def _digest(body: str) -> Column:
    return F.sha2(F.col(body).cast("binary"), 256)


def _with_maybe(rows: DataFrame) -> DataFrame:
    """``rows``, which have a ``body``, with whether another row may have the same: some share its length and beginning."""
    sketch = rows.withColumn("start", _start("body"))
    shared = sketch.groupBy("start").count().where("count > 1")
    return with_membership(sketch, "start", stored(bitmap_of(shared, "start"), "shared-starts"), "maybe")


def copies(docs: DataFrame, id: str = "doc_id", text: str = "text", digest_all: bool = False) -> DataFrame:
    """One row per input row: ``id``, keep_id, group_size, kept, text_sha256.

    The row with the smallest id of each group of equal texts stays. A document
    whose length or beginning is unique forms its own group; its text_sha256 is
    null unless ``digest_all`` asks for every digest. A null text equals the empty
    text. Rows that repeat both id and text are all marked as kept (``without_copies``
    leaves one of them); a null id sorts last, and stays only in a group without
    other ids. Other columns are ignored, so their names can't clash.
    """
    hashed = stored(
        _with_maybe(docs.select(F.col(id).alias("doc"), normalised(F.col(text)).alias("body"))).select(
            "doc", F.length("body").alias("chars"), "maybe", F.when(F.lit(digest_all) | F.col("maybe"), _digest("body")).alias("sha")),
        "text-digests")
    # as a table of its own it joins without a shuffle while it is small, and Spark can split a large group's rows
    groups = stored(hashed.where("maybe").groupBy("chars", "sha")
                    .agg(F.min("doc").alias("keep"), F.count(F.lit(1)).alias("size")).where("size > 1"), "text-copies")
    found = hashed.join(groups, ["chars", "sha"], "left")
    keep = F.when(F.col("size").isNull(), F.col("doc")).otherwise(F.col("keep"))
    return found.select(
        F.col("doc").alias(id), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc").eqNullSafe(keep).alias("kept"), F.col("sha").alias("text_sha256"))


def without_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with their columns unchanged.

    Ids may repeat across different texts. Of rows that repeat both id and text, one stays.
    Rows whose length or beginning is unique pass without a full hash or a shuffle.
    """
    rows = _with_maybe(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                                   F.col(id).alias("doc"), normalised(F.col(text)).alias("body")))
    hashed = rows.where("maybe").withColumn("sha", _digest("body"))
    first = stored(hashed.groupBy("sha").agg(F.min("doc").alias("keep")), "kept-texts")
    # joined on both, so the rows of a large group don't meet in one task
    kept = hashed.join(first, (hashed["sha"] == first["sha"]) & hashed["doc"].eqNullSafe(first["keep"]), "left_semi").dropDuplicates(["sha"])
    return rows.where("not maybe").select("row.*").union(kept.select("row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts, and the digest of its text."""
    return copies(read_documents(spark, tables_dir), digest_all=True)


DOCUMENT_COPIES_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM digests WINDOW w AS (PARTITION BY text_sha256)
"""
