"""The tables and analyses as temporary views, for use from Spark SQL.

    register_tables(spark, "/data/reviews")
    register_analyses(spark, "/data/reviews", ["keyword_rates", "top_tags"])
    spark.sql("SELECT * FROM keyword_rates WHERE rank <= 3")
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from staylens import jobs
from staylens.sources.tables import BATCHES, DIRECTORY, REVIEWS, TERMS, read_table

# Jobs that write output folders; they are run on purpose, not behind a view.
WRITING_JOBS = frozenset({"merge_review_batches", "publish_analyses", "export_keyword_rates_json",
                          "export_hotel_tag_profiles_json", "validate_reviews", "refresh_hotel_scorecards",
                          "predict_reviewer_scores"})


def register_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the four tables of a tables folder under their own names."""
    names = [REVIEWS, DIRECTORY, BATCHES, TERMS]
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names


def register_analyses(spark: SparkSession, tables_dir: str, names: Iterable[str] | None = None) -> list[str]:
    """Register analyses as views named after them (all read-only ones when ``names`` is None).

    Views are lazy, except that fitted segments and whole-result ranks do their
    fitting or checkpointing when registered.
    """
    available = {n[: -len("_job")]: getattr(jobs, n) for n in dir(jobs) if n.endswith("_job")}
    chosen = sorted(set(available) - WRITING_JOBS) if names is None else list(names)
    for name in chosen:
        if name in WRITING_JOBS:
            raise ValueError(f"{name} writes output folders; run it directly")
        available[name](spark, tables_dir).createOrReplaceTempView(name)
    return chosen
