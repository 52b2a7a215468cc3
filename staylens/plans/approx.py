"""Estimates with bounded memory: distinct counts, quantiles and frequent tags.

All use Spark's own sketches, which are ordinary partial aggregates: the state of a group
has a bounded size however many rows it has. Sketches of distinct nationalities start
small and grow with what a hotel holds, since most hotels have few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.address import hotel_country
from staylens.operators.ranking import top_k
from staylens.plans.tags import exploded_tags


def approx_distinct_nationalities_by_hotel(reviews: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Per exact address (null included), estimated distinct non-null nationalities."""
    return reviews.groupBy("hotel_address").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_nationality", log_buckets)).cast("double")
        .alias("nationalities_estimate"))


def approx_hotels_per_country(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per derived country, estimated distinct non-null addresses, straight from the lines."""
    hotels = reviews.where(F.col("hotel_address").isNotNull())
    return hotels.groupBy(hotel_country(F.col("hotel_address")).alias("country")).agg(
        F.approx_count_distinct("hotel_address", rsd).cast("double").alias("hotels_estimate"))


def approx_score_quantiles_by_nationality(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per nationality with scores, the 10th, 50th and 90th percentile score (rank error 1/accuracy)."""
    scored = reviews.where(F.col("reviewer_score").isNotNull())
    q = F.percentile_approx("reviewer_score", [0.1, 0.5, 0.9], accuracy)
    per_group = scored.groupBy(F.col("reviewer_nationality").alias("nationality")).agg(q.alias("q"))
    return per_group.select("nationality", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                            F.col("q")[2].alias("p90"))


def approx_top_tags(reviews: DataFrame, k: int = 15, counters: int = 10_000) -> DataFrame:
    """The ``k`` tags with the largest estimated occurrences, from a sketch of at most ``counters`` tags.

    The sketch reports some more tags than asked for, so that equal estimates at the end of
    the list are ordered by tag.
    """
    listed = exploded_tags(reviews).select(F.explode(F.expr(f"approx_top_k(tag, {min(k + 100, counters)}, {counters})")))
    estimates = listed.select(F.col("col.item").alias("tag"), F.col("col.count").cast("double").alias("occurrences_estimate"))
    return top_k(estimates, [F.desc("occurrences_estimate"), F.asc("tag")], k).select("tag", "occurrences_estimate", "rank")
