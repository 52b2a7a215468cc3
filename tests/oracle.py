"""Compare a Spark result with DuckDB running expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("hotel_reviews", "hotel_directory", "review_batches", "complaint_terms")


def tables(scale: str) -> str:
    """The folder of one table set (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return _normalize(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted((k, _normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_normalize(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_normalize(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def _round_floats(row, digits=9):
    return tuple(round(v, digits) if isinstance(v, float) else v for v in row)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> int:
    """Multiset equality of the two results, floats compared with a relative tolerance."""
    ours = spark_rows(spark_df)
    theirs = duck_rows(con, sql)
    assert len(ours) == len(theirs), f"row count {len(ours)} != {len(theirs)}"
    ours.sort(key=lambda r: _key(_round_floats(r)))
    theirs.sort(key=lambda r: _key(_round_floats(r)))
    for a, b in zip(ours, theirs):
        assert _close(a, b, rel), f"{a} != {b}"
    return len(ours)
