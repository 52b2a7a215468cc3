"""k-means fits, estimates and JSON publishing checked against exact computations."""

import math

import pytest
from pyspark.sql import functions as F

from oracle import tables
from staylens.operators.clustering import fit_centers, nearest_center, weighted_points
from staylens.plans import approx, clusters, hotels, keywords, publish, tags
from staylens.sources.tables import read_reviews


@pytest.fixture(scope="module")
def reviews(spark):
    return read_reviews(spark, tables("sf0.01"))


def assert_converged(points, features, centers):
    """Each point's nearest center is its own and each center is the mean of its points."""
    assigned = points.withColumn("c", nearest_center(features, centers))
    means = assigned.groupBy("c").agg(*[(F.sum(F.col(f) * F.col("weight")) / F.sum("weight")).alias(f)
                                       for f in features]).collect()
    for row in means:
        center = centers[row["c"]]
        for i, f in enumerate(features):
            assert math.isclose(row[f], center[i], rel_tol=1e-4, abs_tol=1e-9)


def test_review_centers_are_a_converged_fit(reviews):
    centers, sizes = clusters.fit_review_centers(reviews)
    assert centers == sorted(centers) and len(centers) == 3
    points = weighted_points(clusters.review_points(reviews), clusters.FEATURES)
    assert_converged(points, list(clusters.FEATURES), centers)
    table = clusters.review_cluster_centers(reviews).orderBy("cluster").collect()
    complete = reviews.where(F.col("negative_word_count").isNotNull() & F.col("positive_word_count").isNotNull()
                             & F.col("reviewer_review_count").isNotNull()).count()
    assert sum(r["reviews"] for r in table) == complete == sum(sizes)


def test_fitted_shares_sum_to_100(reviews):
    shares = clusters.reviewer_cluster_shares(reviews)
    totals = shares.groupBy("nationality").agg(F.sum("pct").alias("t")).collect()
    assert all(math.isclose(r["t"], 100.0, rel_tol=1e-9) for r in totals)


def test_hotel_tiers_are_a_converged_fit(reviews):
    centers, sizes = hotels.fit_tier_centers(reviews)
    assert centers == sorted(centers)
    scored = hotels.distinct_hotels(reviews).where(F.col("average_score").isNotNull())
    assert_converged(weighted_points(scored, ["average_score"]), ["average_score"], [(c,) for c in centers])
    table = hotels.hotel_tier_centers(reviews).collect()
    assert [r["tier"] for r in sorted(table, key=lambda r: r["center"])] == ["bad", "intermediate", "good"]
    assert sum(r["hotels"] for r in table) == scored.count() == sum(sizes)


def test_too_few_distinct_scores_fail(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "average_score double")
    with pytest.raises(ValueError):
        fit_centers(df, ["average_score"], k=3)


def test_well_separated_points_are_recovered(spark):
    rows = [(x + dx, y + dy) for x, y in [(0, 0), (100, 5), (300, 40)] for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    df = spark.createDataFrame(rows, "a int, b int")
    centers, _ = fit_centers(df, ["a", "b"], k=3, seed=1)
    assert centers == [pytest.approx((0.0, 0.0)), pytest.approx((100.0, 5.0)), pytest.approx((300.0, 40.0))]


def test_distinct_estimates_within_bounds(reviews):
    exact = {r["hotel_address"]: r["n"] for r in reviews.groupBy("hotel_address").agg(
        F.countDistinct("reviewer_nationality").alias("n")).collect()}
    est = {r["hotel_address"]: r["nationalities_estimate"]
           for r in approx.approx_distinct_nationalities_by_hotel(reviews).collect()}
    assert est.keys() == exact.keys()
    close = sum(1 for h, n in exact.items() if abs(est[h] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(est[h] >= 1 for h, n in exact.items() if n > 0)


def test_quantiles_are_scores_in_order(reviews):
    for r in approx.approx_score_quantiles_by_nationality(reviews).collect():
        assert r["p10"] <= r["p50"] <= r["p90"]
    sample = reviews.where(F.col("reviewer_nationality") == " United Kingdom ").where(
        F.col("reviewer_score").isNotNull()).select("reviewer_score").collect()
    scores_sorted = sorted(s[0] for s in sample)
    row = approx.approx_score_quantiles_by_nationality(reviews).where(
        F.col("nationality") == " United Kingdom ").first()
    n = len(scores_sorted)
    for q, value in ((0.1, row["p10"]), (0.5, row["p50"]), (0.9, row["p90"])):
        ranks = [i + 1 for i, s in enumerate(scores_sorted) if s == value]
        assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_frequent_tag_estimates_within_bounds(reviews):
    exact = {r["tag"]: r["occurrences"] for r in tags.tag_counts(reviews).collect()}
    total = sum(exact.values())
    fifteenth = sorted(exact.values(), reverse=True)[14]
    for r in approx.approx_top_tags(reviews, counters=50).collect():
        assert abs(r["occurrences_estimate"] - exact[r["tag"]]) <= total / 51
        assert exact[r["tag"]] >= fifteenth - total / 51


def test_json_round_trip_keeps_empty_lists_and_nulls(spark, reviews, tmp_path):
    out = publish.export_keyword_rates_json(reviews, str(tmp_path / "rates"))
    original = keywords.keyword_rate_lists_all(reviews)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, original.collect()))
    assert out.where(F.col("nationality").isNull()).count() == 1
    profiles = publish.export_hotel_tag_profiles_json(reviews, str(tmp_path / "profiles"))
    assert profiles.count() == reviews.select("hotel_address").distinct().count()


def test_listed_countries_replace_the_last_address_word(spark, reviews):
    from staylens.sources.tables import read_directory
    directory = read_directory(spark, tables("sf0.01"))
    listed = {r["hotel_address"]: r["country"] for r in directory.collect()}
    got = {r["hotel_address"]: r["country"] for r in hotels.hotel_countries(reviews, directory).collect()}
    for address, country in got.items():
        assert country == listed.get(address, address.rstrip(" ").split(" ")[-1] if address.strip() else country)
    assert "United Kingdom" in set(got.values()) and "Kingdom" not in {listed.get(a) for a in got}
    shares = hotels.hotel_tier_shares_fixed(reviews, directory=directory).collect()
    assert all(abs(r["pct_bad"] + r["pct_intermediate"] + r["pct_good"] - 100) < 1e-9 for r in shares)


def test_publish_writes_every_start_up_analysis(spark, tmp_path):
    reviews = read_reviews(spark, tables("sf0.001"))
    published = publish.publish_analyses(reviews, str(tmp_path / "published"))
    counts = {r["analysis"]: r["n"] for r in published.groupBy("analysis").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = publish.start_up_analyses(reviews)
    assert set(counts) == set(expected) and len(expected) == 9
    for name, df in expected.items():
        assert counts[name] == df.count(), name
    top = spark.read.json(str(tmp_path / "published" / "top_tags")).orderBy("rank").collect()
    assert [r["tag"] for r in top] == [r["tag"] for r in tags.top_tags(reviews).orderBy("rank").collect()]


def test_hotels_per_country_estimates_within_bounds(reviews):
    exact = {r["country"]: r["hotels"] for r in hotels.hotels_per_country(reviews).collect()}
    est = {r["country"]: r["hotels_estimate"] for r in approx.approx_hotels_per_country(reviews).collect()}
    assert est.keys() == exact.keys()
    close = sum(1 for c, n in exact.items() if abs(est[c] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
