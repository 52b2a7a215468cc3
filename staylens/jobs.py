"""Runnable jobs: each takes a session and a tables folder and returns the result DataFrame.

These bind the analyses in ``staylens.plans`` to the Parquet tables of one folder
(see ``staylens.sources.tables``). The result is lazy; the caller decides whether to
collect, show or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans import (approx, clusters, hotels, intervals, keywords, matching, merge, opinions, prediction, publish,
                            quality, score_history, scorecard_updates, scorecards, scores, suggestions, tags)
from staylens.session import fresh_folder
from staylens.sources.tables import read_batches, read_directory, read_reviews, read_terms


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reviews(spark, tables_dir)


# Complaint keywords

def keyword_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_rates(_reviews(spark, tables_dir))


def keyword_rates_for_nationality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_rates_for_nationality(_reviews(spark, tables_dir))


def keyword_rates_by_hotel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_rates_by_hotel(_reviews(spark, tables_dir))


def keyword_rates_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_rates_by_country(_reviews(spark, tables_dir))


def keyword_rates_with_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_rates_with_variants(_reviews(spark, tables_dir), read_terms(spark, tables_dir))


def keyword_rates_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_rates_by_month(_reviews(spark, tables_dir))


def tier_keyword_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.tier_keyword_rates(_reviews(spark, tables_dir))


def hotel_keyword_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.hotel_keyword_gap(_reviews(spark, tables_dir))


def hotel_complaint_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.hotel_complaint_trend(_reviews(spark, tables_dir))


def keyword_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_totals(_reviews(spark, tables_dir))


def keyword_rates_non_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_rate_lists(_reviews(spark, tables_dir))


def word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.word_counts(_reviews(spark, tables_dir))


# Counts and scores

def reviews_per_nationality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.reviews_per_nationality(_reviews(spark, tables_dir))


def mean_score_by_nationality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.mean_score_by_nationality(_reviews(spark, tables_dir))


def mean_score_min_support_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.mean_score_min_support(_reviews(spark, tables_dir))


def mean_score_by_hotel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.mean_score_by_hotel(_reviews(spark, tables_dir))


def mean_score_by_nationality_and_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.mean_score_by_nationality_and_country(_reviews(spark, tables_dir))


def monthly_hotel_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.monthly_hotel_scores(_reviews(spark, tables_dir))


def monthly_score_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.monthly_score_change(_reviews(spark, tables_dir))


def reviews_per_hotel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.reviews_per_hotel(_reviews(spark, tables_dir))


def hotel_score_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.hotel_score_gap(_reviews(spark, tables_dir), read_directory(spark, tables_dir))


def nationality_score_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.nationality_score_gap(_reviews(spark, tables_dir), read_directory(spark, tables_dir))


def all_nationalities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.all_nationalities(_reviews(spark, tables_dir))


def sorted_nationalities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.sorted_nationalities(_reviews(spark, tables_dir))


# Tags

def tag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_counts(_reviews(spark, tables_dir))


def top_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.top_tags(_reviews(spark, tables_dir))


def tag_pair_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_pair_counts(_reviews(spark, tables_dir))


def top_tag_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.top_tag_pairs(_reviews(spark, tables_dir))


def hotel_tag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.hotel_tag_counts(_reviews(spark, tables_dir))


def hotel_tag_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.hotel_tag_profiles(_reviews(spark, tables_dir))


def top_tags_by_nationality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.top_tags_by_nationality(_reviews(spark, tables_dir))


def tag_mean_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_mean_scores(_reviews(spark, tables_dir))


def tag_pair_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_pair_lift(_reviews(spark, tables_dir))


def nationality_tag_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.nationality_tag_lift(_reviews(spark, tables_dir))


def recommend_hotels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.recommend_hotels(_reviews(spark, tables_dir))


def recommend_hotels_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.recommend_hotels_by_city(_reviews(spark, tables_dir), read_directory(spark, tables_dir))


# Hotels and tiers

def distinct_hotels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.distinct_hotels(_reviews(spark, tables_dir))


def hotel_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.hotel_countries(_reviews(spark, tables_dir))


def hotels_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.hotels_per_country(_reviews(spark, tables_dir))


def inconsistent_hotel_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.inconsistent_hotel_scores(_reviews(spark, tables_dir))


def reviews_without_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.reviews_without_listing(_reviews(spark, tables_dir), read_directory(spark, tables_dir))


def directory_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.directory_coverage(_reviews(spark, tables_dir), read_directory(spark, tables_dir))


def nearby_hotel_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.nearby_hotel_benchmark(read_directory(spark, tables_dir))


def hotel_tier_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.hotel_tier_assignments(_reviews(spark, tables_dir))


def hotel_tier_shares_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.hotel_tier_shares_fixed(_reviews(spark, tables_dir))


def hotel_tier_shares_by_listed_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.hotel_tier_shares_by_listed_country(read_directory(spark, tables_dir))


def hotel_tier_centers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.hotel_tier_centers(_reviews(spark, tables_dir))


def hotel_tier_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotels.hotel_tier_shares(_reviews(spark, tables_dir))


# Review segments

def reviewer_cluster_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.reviewer_cluster_shares(_reviews(spark, tables_dir))


def reviewer_cluster_shares_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.reviewer_cluster_shares_fixed(_reviews(spark, tables_dir))


def significant_review_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.significant_review_shares(_reviews(spark, tables_dir))


def review_cluster_centers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.review_cluster_centers(_reviews(spark, tables_dir))


def review_cluster_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.review_cluster_assignments(_reviews(spark, tables_dir))


def reviewer_segment_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.reviewer_segment_scores(_reviews(spark, tables_dir))


def cluster_shares_for_nationality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.cluster_shares_for_nationality(_reviews(spark, tables_dir))


def cluster_share_maps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.cluster_share_maps(_reviews(spark, tables_dir))


# Data quality and versions

def validate_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List broken rules, with sound and quarantined lines written to a new folder under the shared one."""
    return quality.validate_into(_reviews(spark, tables_dir), fresh_folder(spark, "validated"))


def late_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_reviews(_reviews(spark, tables_dir))


def duplicate_review_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_review_report(_reviews(spark, tables_dir))


def reconcile_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_batches(_reviews(spark, tables_dir), read_batches(spark, tables_dir))


def current_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.current_reviews(_reviews(spark, tables_dir))


def review_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.review_history(_reviews(spark, tables_dir))


def merge_review_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every review file in landing order to a new review table under the shared folder."""
    table_dir = fresh_folder(spark, "review-table")
    return merge.merge_review_batches(_reviews(spark, tables_dir), read_batches(spark, tables_dir), table_dir)


def refresh_hotel_scorecards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish scorecards, quarantine and unlisted reviews to a new folder under the shared one."""
    return scorecards.refresh_hotel_scorecards(_reviews(spark, tables_dir), read_directory(spark, tables_dir),
                                               read_terms(spark, tables_dir), fresh_folder(spark, "scorecards"))


def updated_scorecards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a new scorecard table from all but the newest month of files, then update it with that month."""
    lines, terms, table_dir = _reviews(spark, tables_dir), read_terms(spark, tables_dir), fresh_folder(spark, "scorecard-table")
    newest = lines.select(F.add_months(F.max("loaded_at"), -1).cast("timestamp")).first()[0]
    for part in (F.col("loaded_at") < F.lit(newest), F.col("loaded_at") >= F.lit(newest)):
        scorecard_updates.update_scorecards(lines.where(part), terms, table_dir)
    return scorecard_updates.read_scorecards(spark, read_directory(spark, tables_dir), table_dir)


def predict_reviewer_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict recent scores; the model and its errors go to a new folder under the shared one."""
    return prediction.predict_reviewer_scores(_reviews(spark, tables_dir), fresh_folder(spark, "score-model"))


# Further looks at hotels and guests

def address_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.address_matches(_reviews(spark, tables_dir), read_directory(spark, tables_dir))


def score_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_history.score_shifts(_reviews(spark, tables_dir))


def score_at_writing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_history.score_at_writing(_reviews(spark, tables_dir))


def tag_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_sets(_reviews(spark, tables_dir))


def mean_score_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.mean_score_intervals(_reviews(spark, tables_dir))


def word_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opinions.word_effects(_reviews(spark, tables_dir))


def misplaced_opinions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts in the wrong field; the model and its accuracy go to a new folder under the shared one."""
    return opinions.misplaced_opinions(_reviews(spark, tables_dir), fresh_folder(spark, "opinion-model"))


def complaint_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes of complaints; the model goes to a new folder under the shared one."""
    return opinions.complaint_topics(_reviews(spark, tables_dir), f"{fresh_folder(spark, 'topic-model')}/model")


def hotel_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels for guests of each nationality; the model and its errors go to a new folder under the shared one."""
    model_dir = fresh_folder(spark, "suggestion-model")
    suggestions.fit_suggestions(_reviews(spark, tables_dir), read_directory(spark, tables_dir), model_dir)
    return suggestions.suggest_hotels(spark, model_dir)


# Publishing

def publish_analyses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.publish_analyses(_reviews(spark, tables_dir), fresh_folder(spark, "published"))


def export_keyword_rates_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.export_keyword_rates_json(_reviews(spark, tables_dir), fresh_folder(spark, "keyword-rates-json"))


def export_hotel_tag_profiles_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.export_hotel_tag_profiles_json(_reviews(spark, tables_dir),
                                                  fresh_folder(spark, "hotel-tag-profiles-json"))


# Estimates

def approx_distinct_nationalities_by_hotel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_nationalities_by_hotel(_reviews(spark, tables_dir))


def approx_score_quantiles_by_nationality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_score_quantiles_by_nationality(_reviews(spark, tables_dir))


def approx_top_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_tags(_reviews(spark, tables_dir))


def approx_hotels_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_hotels_per_country(_reviews(spark, tables_dir))
