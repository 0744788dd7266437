"""A set of keys as a bitmap of fixed size, to drop most other rows before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmove.llm.tables import stored

#: Bits of a bitmap, which bounds its broadcast to 4 MB. More keys than bits let more
#: other rows pass; a row whose key is in the set always does.
BITS = 1 << 25


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def bitmap_of(keys: DataFrame, key: str) -> DataFrame:
    """(bucket, bits) rows, BITS / 32768 of them at most."""
    slots = keys.select(_slot(F.col(key)).alias("slot"))
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))


def with_membership(rows: DataFrame, key: str, bitmap: DataFrame, out: str) -> DataFrame:
    """``rows`` with a flag that is true for every key of the set, and for few others."""
    at = F.bitmap_bit_position(_slot(F.col(key)))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(_slot(F.col(key)))).join(F.broadcast(bitmap), "_bucket", "left")
            .withColumn(out, held).drop("_bucket", "_bits"))


def likely_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` occurs in ``keys``, and few others."""
    return with_membership(rows, key, bitmap_of(keys, key), "_held").where("_held").drop("_held")


def exactly_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` occurs in ``keys``, which holds that column only.

    Most rows are told apart while scanning. Only those that share a bit with a key
    outside the set are joined, so few of ``rows`` are shuffled.
    """
    keys = stored(keys, "keys")
    held = stored(bitmap_of(keys, key), "held-keys")
    others = with_membership(rows.select(key), key, held, "_held").where("_held").join(keys, key, "left_anti")
    mixed = stored(bitmap_of(others, key), "mixed-keys")
    likely = with_membership(with_membership(rows, key, held, "_held").where("_held").drop("_held"), key, mixed, "_mixed")
    joined = likely.where("_mixed").join(keys, key, "left_semi")
    return likely.where("not _mixed").unionByName(joined).drop("_mixed")
