"""Connected components of a graph whose links are rows, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmove.llm.tables import stored


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to its least neighbour (or to the node, if it is smaller).

    ``larger_only`` moves the neighbours above a node, else the node and those below it.
    """
    both = links if not larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    down = moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return down.unionByName(least.select("a", F.col("least").alias("b")))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link, and to a node without one."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has a link; component is the least node it can reach.

    Two steps alternate until all links are settled: each node's larger neighbours, then
    its smaller ones, are linked to its least neighbour. Chains shrink by a power each
    time, so a few passes are enough, and the number of links never grows.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")

    now = stored(oriented(links.select(F.col(a).alias("a"), F.col(b).alias("b"))).distinct(), "links")
    while not _is_settled(now):
        now = stored(oriented(_to_least(oriented(_to_least(now, True)), False)).distinct(), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
