"""Where a running total passes a limit, without putting all rows of a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 60  # order keys lie from 0 to 2 ** 60 - 1
_DIGIT_BITS = 8


def first_beyond(rows: DataFrame, group: Sequence[str], amount: str) -> DataFrame:
    """For each group the first order key at which the total of ``amount`` exceeds the limit.

    ``rows`` has the columns ``_key``, the order within a group, and ``_limit``, the same for
    the whole group. Amounts are summed by the leading bits of the key, eight more each time,
    and only the part in which the limit is passed is looked into, so a task orders at most 256
    sums and, in the end, the keys that share their first 32 bits. Groups that stay within
    their limit are left out.
    """
    rows = rows.withColumn("_spent", F.lit(0).cast("long"))
    for digits in (1, 2, 3, 4, 0):
        part = F.shiftright("_key", KEY_BITS - digits * _DIGIT_BITS) if digits else F.col("_key")
        rows = rows.withColumn("_part", part)
        sums = rows.groupBy(*group, "_part").agg(
            F.sum(amount).alias("_sum"), F.first("_limit").alias("_limit"), F.first("_spent").alias("_spent"))
        so_far = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = sums.withColumn("_through", F.col("_spent") + F.sum("_sum").over(so_far))
        crossed = (sums.where("_through > _limit").groupBy(*group)
                   .agg(F.min(F.struct("_part", (F.col("_through") - F.col("_sum")).alias("_spent"))).alias("_at"))
                   .select(*group, "_at._part", "_at._spent"))
        rows = rows.drop("_spent").join(crossed, [*group, "_part"])
    return crossed.select(*group, F.col("_part").alias("_end"))
