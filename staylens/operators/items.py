"""Rows per array element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_items(df: DataFrame, items: Column, name: str, *keep) -> DataFrame:
    """One row per element of the array expression ``items``, with the requested columns.

    ``explode_outer`` plus a null filter instead of ``explode``: for a plain explode
    the optimizer adds a size and null check on the array below the generator, which
    evaluates the whole array expression (a regex split or parse) again for every row.
    The array expressions used here never hold null elements.
    """
    return df.select(*keep, F.explode_outer(items).alias(name)).where(F.col(name).isNotNull())
