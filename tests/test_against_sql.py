"""Every analysis with an expected-result SQL statement equals DuckDB's answer on the same tables."""

import pytest

from oracle import assert_same_rows, duck, tables
from staylens import jobs
from staylens.plans import clusters, hotels, keywords, quality, scorecards, scores, tags

CASES = [
    (jobs.keyword_rates_job, keywords.KEYWORD_RATES_SQL),
    (jobs.keyword_rates_for_nationality_job, keywords.KEYWORD_RATES_FOR_UNITED_KINGDOM_SQL),
    (jobs.keyword_rates_by_hotel_job, keywords.KEYWORD_RATES_BY_HOTEL_SQL),
    (jobs.keyword_rates_by_country_job, keywords.KEYWORD_RATES_BY_COUNTRY_SQL),
    (jobs.keyword_rates_with_variants_job, keywords.KEYWORD_RATES_WITH_VARIANTS_SQL),
    (jobs.keyword_totals_job, keywords.KEYWORD_TOTALS_SQL),
    (jobs.word_counts_job, keywords.WORD_COUNTS_SQL),
    (jobs.reviews_per_nationality_job, scores.REVIEWS_PER_NATIONALITY_SQL),
    (jobs.mean_score_by_nationality_job, scores.MEAN_SCORE_BY_NATIONALITY_SQL),
    (jobs.mean_score_min_support_job, scores.MEAN_SCORE_MIN_SUPPORT_SQL),
    (jobs.mean_score_by_hotel_job, scores.MEAN_SCORE_BY_HOTEL_SQL),
    (jobs.mean_score_by_nationality_and_country_job, scores.MEAN_SCORE_BY_NATIONALITY_AND_COUNTRY_SQL),
    (jobs.monthly_hotel_scores_job, scores.MONTHLY_HOTEL_SCORES_SQL),
    (jobs.reviews_per_hotel_job, scores.REVIEWS_PER_HOTEL_SQL),
    (jobs.hotel_score_gap_job, scores.HOTEL_SCORE_GAP_SQL),
    (jobs.all_nationalities_job, scores.ALL_NATIONALITIES_SQL),
    (jobs.sorted_nationalities_job, scores.SORTED_NATIONALITIES_SQL),
    (jobs.tag_counts_job, tags.TAG_COUNTS_SQL),
    (jobs.top_tags_job, tags.TOP_TAGS_SQL),
    (jobs.tag_pair_counts_job, tags.TAG_PAIR_COUNTS_SQL),
    (jobs.top_tag_pairs_job, tags.TOP_TAG_PAIRS_SQL),
    (jobs.hotel_tag_counts_job, tags.HOTEL_TAG_COUNTS_SQL),
    (jobs.hotel_tag_profiles_job, tags.HOTEL_TAG_PROFILES_SQL),
    (jobs.top_tags_by_nationality_job, tags.TOP_TAGS_BY_NATIONALITY_SQL),
    (jobs.tag_mean_scores_job, tags.TAG_MEAN_SCORES_SQL),
    (jobs.tag_pair_lift_job, tags.TAG_PAIR_LIFT_SQL),
    (jobs.recommend_hotels_job, tags.RECOMMEND_HOTELS_SQL),
    (jobs.distinct_hotels_job, hotels.DISTINCT_HOTELS_SQL),
    (jobs.hotel_countries_job, hotels.HOTEL_COUNTRIES_SQL),
    (jobs.hotels_per_country_job, hotels.HOTELS_PER_COUNTRY_SQL),
    (jobs.inconsistent_hotel_scores_job, hotels.INCONSISTENT_HOTEL_SCORES_SQL),
    (jobs.reviews_without_listing_job, hotels.REVIEWS_WITHOUT_LISTING_SQL),
    (jobs.hotel_tier_assignments_job, hotels.HOTEL_TIER_ASSIGNMENTS_SQL),
    (jobs.hotel_tier_shares_fixed_job, hotels.HOTEL_TIER_SHARES_FIXED_SQL),
    (jobs.hotel_tier_shares_by_listed_country_job, hotels.HOTEL_TIER_SHARES_BY_LISTED_COUNTRY_SQL),
    (jobs.reviewer_cluster_shares_fixed_job, clusters.REVIEWER_CLUSTER_SHARES_FIXED_SQL),
    (jobs.cluster_shares_for_nationality_job, clusters.CLUSTER_SHARES_FOR_UNITED_KINGDOM_SQL),
    (jobs.review_cluster_assignments_job, clusters.REVIEW_CLUSTER_ASSIGNMENTS_SQL),
    (jobs.validate_reviews_job, quality.VALIDATE_REVIEWS_SQL),
    (jobs.late_reviews_job, quality.LATE_REVIEWS_SQL),
    (jobs.duplicate_review_report_job, quality.DUPLICATE_REVIEW_REPORT_SQL),
    (jobs.reconcile_batches_job, quality.RECONCILE_BATCHES_SQL),
    (jobs.current_reviews_job, quality.CURRENT_REVIEWS_SQL),
    (jobs.keyword_rates_non_empty_job, keywords.KEYWORD_RATE_LISTS_SQL),
    (jobs.export_keyword_rates_json_job, keywords.KEYWORD_RATE_LISTS_ALL_SQL),
    (jobs.export_hotel_tag_profiles_json_job, tags.HOTEL_TAG_PROFILE_LISTS_SQL),
    (jobs.cluster_share_maps_job, clusters.CLUSTER_SHARE_MAPS_SQL),
    (jobs.keyword_rates_by_month_job, keywords.KEYWORD_RATES_BY_MONTH_SQL),
    (jobs.tier_keyword_rates_job, keywords.TIER_KEYWORD_RATES_SQL),
    (jobs.reviewer_segment_scores_job, clusters.REVIEWER_SEGMENT_SCORES_SQL),
    (jobs.hotel_keyword_gap_job, keywords.HOTEL_KEYWORD_GAP_SQL),
    (jobs.nationality_tag_lift_job, tags.NATIONALITY_TAG_LIFT_SQL),
    (jobs.monthly_score_change_job, scores.MONTHLY_SCORE_CHANGE_SQL),
    (jobs.hotel_complaint_trend_job, keywords.HOTEL_COMPLAINT_TREND_SQL),
    (jobs.nationality_score_gap_job, scores.NATIONALITY_SCORE_GAP_SQL),
    (jobs.recommend_hotels_by_city_job, tags.RECOMMEND_HOTELS_BY_CITY_SQL),
    (jobs.nearby_hotel_benchmark_job, hotels.NEARBY_HOTEL_BENCHMARK_SQL),
    (jobs.review_history_job, quality.REVIEW_HISTORY_SQL),
    (jobs.refresh_hotel_scorecards_job, scorecards.HOTEL_SCORECARDS_SQL),
    (jobs.directory_coverage_job, hotels.DIRECTORY_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, scale):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
