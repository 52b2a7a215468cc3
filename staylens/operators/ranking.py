"""Ranks, top-k and ordered positions.

Every order used here is total (ties broken by the item), so a rank is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.groups import null_safe_join
from staylens.session import checkpoint_root


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``row_number`` over ``order`` inside each group.

    Meant for tables that were aggregated first, so a group holds one row per item
    rather than one row per review, however large the group is in the raw data.
    """
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def top_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
               name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their rank.

    Spark plans the filter on the rank as a per-partition group limit before the
    shuffle, so only ``k`` rows per group and partition travel.
    """
    return rank_within(df, group, order, name).where(F.col(name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k.

    The limit runs as a take-ordered operator: each task keeps its own best ``k`` and
    only those reach the final merge. The rank is computed on at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for aggregated tables that feed two branches of a plan, where the optimizer
    would otherwise rewrite the branches differently and compute the table twice.
    The checkpoint also cuts the lineage, so a lost executor does not recompute the
    scan behind it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the position (1, 2, ...) of every row in a total ``order`` over the whole table.

    A window without partitions would move every row into one task. Instead the rows
    are range-partitioned and sorted, each partition's row count is taken, and a row's
    rank is the rows of all earlier partitions plus its place in its own. Adaptive
    execution may merge neighbouring ranges of a small input, which keeps their order.
    The sorted rows are checkpointed first, since a second range sample could cut the
    ranges differently; the table of partition offsets has one row per partition and
    is broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = ordered.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    position = F.col("_offset") + (F.col("_row") - F.col("_first")) + 1
    return ranked.withColumn(name, position.cast("int")).drop("_part", "_row", "_first", "_offset")


def rank_within_large(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the position of every row inside its group, for groups too large for one task.

    The rows get their position over the whole table, ordered by group first; a group's
    ranks then start at its own first position. ``order`` must be total within a group.
    """
    placed = global_rank(df, [*[F.asc(g) for g in group], *order], "_place")
    firsts = placed.groupBy(*group).agg(F.min("_place").alias("_start"))
    joined = null_safe_join(placed, firsts, group)
    return joined.withColumn(name, (F.col("_place") - F.col("_start") + 1).cast("int")).drop("_place", "_start")
