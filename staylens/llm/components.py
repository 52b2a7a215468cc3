"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import settle


def components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """The smallest node that each node is connected with, for links (a, b) between numbered nodes.

    In every round each node links its larger neighbours to its smallest one, then its smaller
    neighbours and itself. After a few rounds each component is a star around its smallest
    node. Only that centre has many links, and rows are joined by node with its smallest
    neighbour alone, which adaptive execution can split.

    The work may be ended after a number of ``rounds``. The rows are then links that connect
    the same nodes, and a node may have several smaller neighbours.
    """
    edges = settle(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    while rounds != 0 and not _only_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = settle(edges.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
            .select("col.u", "col.v").where("u != v").distinct(), "links")
        rounds = None if rounds is None else rounds - 1
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("smaller")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("smaller")))))
    return ends.groupBy("col.node").agg(F.sum("col.smaller").alias("smaller"), F.count(F.lit(1)).alias("all")).where(
        "smaller > 1 or smaller = 1 and all > 1").count() == 0
