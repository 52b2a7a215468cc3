"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylens.session import fresh_folder


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder all executors share, and read it from there.

    Later steps then neither repeat the work nor depend on the executors that did it, and
    Spark knows the table's true size when it plans joins.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
