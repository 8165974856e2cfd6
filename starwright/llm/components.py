"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.joins import join_skewed
from starwright.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a long, b long); the component is its smallest node.

    Alternates the large-star and small-star steps, which keep the edge count from
    growing and need a number of rounds that is logarithmic in the longest path.  Each
    round is checkpointed; only a count and a checksum reach the driver.  Edges from a
    node to itself and repeated edges change nothing; a node that has only those is
    not returned.  The edges of a node with very many are spread over all tasks.
    """
    checkpoint_root(edges.sparkSession)

    def settle(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.distinct().checkpoint()
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, mark = settle(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("edges"))
        large = join_skewed(both, lowest.checkpoint(), "a", "edges", 2 * mark[0]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.checkpoint()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("edges")).checkpoint()
        small = join_skewed(large, lowest, "a", "edges", 2 * mark[0]).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now, following = settle(small.union(lowest.select("a", F.col("low").alias("b"))))
        if following == mark:
            break
        mark = following
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
