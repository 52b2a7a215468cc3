"""Counts, means, shares and nested per-group lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (null is a group of its own)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def share_of_group(count: str, group: Sequence[str], name: str = "pct") -> Column:
    """``count`` as a percentage of its group's total, dividing first (count / total * 100)."""
    total = F.sum(count).over(Window.partitionBy(*group))
    return (F.col(count) / total * 100).alias(name)


def mean_with_zero_for_null(value: str) -> Column:
    """Sum of ``value`` over all rows, a null counting as 0.0, divided by the row count."""
    return F.sum(F.coalesce(F.col(value), F.lit(0.0))) / F.count(F.lit(1))


def ordered_list(group: Sequence[str], rank: str, fields: Sequence[str], name: str, df: DataFrame) -> DataFrame:
    """One row per group with the ranked items as an array in rank order.

    The rows are already aggregated and each group holds a bounded number of ranked
    items (a top-k), so collecting them into one array per group stays small.
    """
    item = F.struct(F.col(rank).alias("_rank"), *[F.col(f) for f in fields])
    collected = df.groupBy(*group).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    if len(fields) == 1:
        shaped = F.transform("_items", lambda x: x[fields[0]])
    else:
        shaped = F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return collected.select(*group, shaped.alias(name))
