"""Latest version of a keyed record among repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``key``, the row that is largest in ``order`` (then in the remaining columns).

    ``max`` over a struct is an ordinary aggregate, so Spark combines it inside each
    task before the shuffle: a key delivered millions of times sends one row per task,
    not all its copies to one task as a window sort would.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return best.select(F.col(key), *[F.col(f"_latest.{c}").alias(c) for c in columns if c != key]).select(*columns)
