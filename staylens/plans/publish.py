"""Publishing the review analyses as JSON documents.

A start-up job computes the nine review analyses once and publishes each as its own
set of JSON documents: each analysis is written, in its nested form, as JSON Lines
under its own folder. Order lives in the arrays and in ``rank`` fields, so the
writing stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import materialize
from staylens.plans import clusters, hotels, keywords, scores, tags
from staylens.sources.export import read_json_lines, write_json_lines


def start_up_analyses(reviews: DataFrame) -> dict[str, DataFrame]:
    """The nine published analyses, by document name, in nested form where one exists.

    The most frequent tags and the hotel profiles come from the same counts per hotel.
    """
    tag_counts = materialize(tags.hotel_tag_counts(reviews))
    return {
        "keyword_rates": keywords.keyword_rate_lists_all(reviews),
        "reviewer_cluster_shares": clusters.cluster_share_maps(
            reviews, clusters.fit_review_centers(reviews)[0]),
        "all_nationalities": scores.all_nationalities(reviews),
        "top_tags": tags.top_tags(reviews, counts=tag_counts),
        "hotel_tag_profiles": tags.hotel_tag_profile_lists(reviews, counts=tag_counts),
        "mean_score_by_nationality": scores.mean_score_by_nationality(reviews),
        "sorted_nationalities": scores.sorted_nationalities(reviews),
        "hotel_tier_shares": hotels.hotel_tier_shares(reviews, require_all_tiers=True),
        "top_tag_pairs": tags.top_tag_pairs(reviews),
    }


def publish_analyses(reviews: DataFrame, out_dir: str) -> DataFrame:
    """Write every start-up analysis under ``out_dir/<name>`` and return what was published.

    The result has one row per published JSON document: the analysis name and the
    document text, read back from the written files.
    """
    spark = reviews.sparkSession
    published = []
    for name, result in start_up_analyses(reviews).items():
        path = write_json_lines(result, f"{out_dir.rstrip('/')}/{name}")
        published.append(spark.read.text(path).select(F.lit(name).alias("analysis"),
                                                      F.col("value").alias("document")))
    out = published[0]
    for more in published[1:]:
        out = out.unionByName(more)
    return out


def export_keyword_rates_json(reviews: DataFrame, out_dir: str) -> DataFrame:
    """Write every nationality's ranked (keyword, rate) list, empty lists kept; return the read-back."""
    lists = keywords.keyword_rate_lists_all(reviews)
    return read_json_lines(reviews.sparkSession, write_json_lines(lists, out_dir), lists)


def export_hotel_tag_profiles_json(reviews: DataFrame, out_dir: str) -> DataFrame:
    """Write every hotel's ranked popular-tag list, empty lists kept; return the read-back."""
    lists = tags.hotel_tag_profile_lists(reviews)
    return read_json_lines(reviews.sparkSession, write_json_lines(lists, out_dir), lists)
