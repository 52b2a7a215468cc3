"""Publishing results as JSON Lines.

A result is written by its tasks in parallel, one JSON document per row, so a
publication never passes through the driver or a single task. Fields keep their
names; an ordered list is an array in rank order, a share map a JSON object, and
empty lists stay ``[]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines into the new folder ``path``; fails if it exists."""
    df.write.mode("errorifexists").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read JSON Lines written from ``like`` back with ``like``'s schema (an exact round trip)."""
    return spark.read.schema(like.schema).json(path)
