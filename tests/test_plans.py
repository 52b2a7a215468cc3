"""Physical plans: pruned and filtered scans, no Cartesian products, no row-at-a-time Python."""

import pytest
from pyspark.sql import functions as F

from oracle import tables
from staylens import jobs
from staylens.plans import merge
from staylens.sources.tables import read_reviews

BATCH_JOBS = [
    jobs.keyword_rates_job, jobs.keyword_rates_for_nationality_job, jobs.keyword_rates_by_hotel_job,
    jobs.keyword_rates_by_country_job, jobs.keyword_rates_with_variants_job, jobs.keyword_totals_job,
    jobs.word_counts_job, jobs.reviews_per_nationality_job, jobs.mean_score_by_nationality_job,
    jobs.mean_score_by_hotel_job, jobs.monthly_hotel_scores_job, jobs.reviews_per_hotel_job,
    jobs.hotel_score_gap_job, jobs.sorted_nationalities_job, jobs.tag_counts_job, jobs.top_tags_job,
    jobs.tag_pair_counts_job, jobs.top_tag_pairs_job, jobs.hotel_tag_profiles_job, jobs.tag_mean_scores_job,
    jobs.tag_pair_lift_job, jobs.recommend_hotels_job, jobs.hotel_tier_shares_fixed_job,
    jobs.reviewer_cluster_shares_fixed_job, jobs.review_cluster_assignments_job, jobs.validate_reviews_job,
    jobs.late_reviews_job, jobs.duplicate_review_report_job, jobs.reconcile_batches_job, jobs.current_reviews_job,
    jobs.approx_distinct_nationalities_by_hotel_job, jobs.approx_score_quantiles_by_nationality_job,
    jobs.keyword_rates_by_month_job, jobs.tier_keyword_rates_job, jobs.reviewer_segment_scores_job,
    jobs.hotel_keyword_gap_job, jobs.nationality_tag_lift_job, jobs.monthly_score_change_job,
    jobs.directory_coverage_job,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_cartesian_product_or_python_rows(spark, job):
    plan = plan_text(job(spark, tables("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_one_nationality_is_filtered_in_the_scan(spark):
    plan = plan_text(jobs.keyword_rates_for_nationality_job(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(reviewer_nationality), EqualTo(reviewer_nationality, United Kingdom )]" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(jobs.mean_score_by_nationality_job(spark, tables("sf0.001")))
    assert "ReadSchema: struct<reviewer_nationality:string,reviewer_score:double>" in plan
    plan = plan_text(jobs.top_tag_pairs_job(spark, tables("sf0.001")))
    assert "ReadSchema: struct<tags:string>" in plan


def test_top_k_is_a_take_ordered(spark):
    plan = plan_text(jobs.top_tags_job(spark, tables("sf0.001")))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [jobs.keyword_rates_job, jobs.mean_score_by_nationality_job, jobs.hotel_tag_counts_job,
                                 jobs.current_reviews_job, jobs.duplicate_review_report_job,
                                 jobs.validate_reviews_job], ids=lambda j: j.__name__)
def test_hot_keys_are_combined_before_the_shuffle(spark, job):
    plan = plan_text(job(spark, tables("sf0.001")))
    # Each aggregate appears twice: once inside the tasks before the exchange, once after.
    aggregates = plan.count("HashAggregate(") + plan.count("SortAggregate(") + plan.count("ObjectHashAggregate(")
    assert aggregates >= 2 and "Exchange" in plan


def test_merge_reads_texts_of_new_files_only(spark, tmp_path):
    reviews = read_reviews(spark, tables("sf0.001"))
    ids = sorted(r[0] for r in reviews.select("batch_id").distinct().collect())
    reviews.write.partitionBy("batch_id").parquet(str(tmp_path / "lines"))
    new = spark.createDataFrame([(ids[-2], 7), (ids[-1], 8)], "batch_id long, seq long")
    stored = spark.read.parquet(str(tmp_path / "lines"))
    lines = merge.lines_to_apply(stored, new)
    assert "(batch_id#" in plan_text(lines).split("PartitionFilters: [")[1].split("]")[0]
    wanted = reviews.where(F.col("batch_id").isin(ids[-2:])).dropDuplicates(["review_id", "batch_id"])
    assert lines.count() == wanted.count() > 0
    assert "PushedFilters: [IsNotNull(batch_id), GreaterThanOrEqual(batch_id," in plan_text(merge.lines_to_apply(reviews, new))
