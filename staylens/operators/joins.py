"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a side may hold to be broadcast on purpose; larger sides are left to adaptive
# execution, which broadcasts by measured size or splits skewed partitions instead.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it is measured to have at most ``max_rows`` rows and ``max_bytes`` bytes.

    Meant for small dimension-like sides (a vocabulary, a list of files). Bytes are those
    of the rows as JSON. The measurement runs once, on that side only; the big side of the
    join is not touched by it.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
