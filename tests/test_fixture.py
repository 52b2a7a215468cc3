"""Ten invented review lines read from CSV, with expected results worked out by hand.

The lines are made up for the test. Spaces inside fields are significant: nationalities
are padded as the site pads them, one address has a trailing space, and the tags
use both the bracket-and-quote layout and a plain comma list.
"""

import pytest
from pyspark.sql import functions as F

from staylens.plans import clusters, hotels, keywords, scores, tags
from staylens.sources.csv_reviews import read_review_csv
from staylens.sources.tables import read_reviews

FIXTURE_CSV = '''Hotel_Address,Average_Score,Reviewer_Nationality,Negative_Review,Review_Total_Negative_Word_Counts,Review_Total_Positive_Word_Counts,Total_Number_of_Reviews_Reviewer_Has_Given,Reviewer_Score,Tags
1 Via Alfa Milan Italy,9.4, Italy , room dirty room ,5,5,1,8.0,"[' Leisure trip ', ' Couple ', ' Stayed 1 night ']"
1 Via Alfa Milan Italy,9.4, Italy ," Room rooms room, noisy room ",6,6,2,6.0,"[' Leisure trip ', ' Couple ']"
2 Via Beta Milan Italy,8.0, Jersey ,No Negative,0,8,1,10.0,"[' Business trip ', ' Solo traveler ']"
2 Via Beta Milan Italy,8.0, Jersey , breakfast shower ,60,45,7,7.5,"[' Leisure trip ', ' Couple ', ' Couple ']"
3 Via Gamma Milan Italy,6.1, Jersey , breakfast TV ,390,18,7,2.5,[' Leisure trip ']
4 Oak Road London United Kingdom,9.2, Liberia , nothing ,3,6,3,9.0,[]
5 Elm Road London United Kingdom,8.1, , smell ,50,50,4,5.0,"[' Leisure trip ', ' Twin - Café ']"
6 Ash Road London United Kingdom,6.3, Jersey , ,300,100,2,4.0,"Couple,Leisure trip,,"
7 Fir Road London United Kingdom,9.3, Liberia ,No Negative,0,110,5,9.5,"[' Business trip ', ' Stayed 1 night ']"
8 Rue Une Paris France ,9.5, Liberia ,No Negative,0,11,1,8.5,"[' Leisure trip ', ' Stayed 1 night ']"
'''


@pytest.fixture(scope="module")
def reviews(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("fixture") / "reviews.csv"
    path.write_text(FIXTURE_CSV, encoding="utf-8")
    return read_review_csv(spark, str(path)).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_padding_survives_the_read(reviews):
    assert rows(scores.all_nationalities(reviews), "nationality") == [(" ",), (" Italy ",), (" Jersey ",), (" Liberia ",)]


def test_keyword_rates(reviews):
    got = rows(keywords.keyword_rates(reviews), "nationality", "keyword", "occurrences", "reviews", "rate", "rank")
    assert got == sorted([
        (" Italy ", "room", 3, 2, 1.5, 1), (" Italy ", "dirty", 1, 2, 0.5, 2), (" Italy ", "noisy", 1, 2, 0.5, 3),
        (" Jersey ", "breakfast", 2, 4, 0.5, 1), (" Jersey ", "shower", 1, 4, 0.25, 2),
        (" ", "smell", 1, 1, 1.0, 1),
    ])


def test_keyword_rates_for_one_nationality(reviews):
    italy = keywords.keyword_rates_for_nationality(reviews, "Italy")
    assert rows(italy, "keyword", "rank") == [("dirty", 2), ("noisy", 3), ("room", 1)]
    assert keywords.keyword_rates_for_nationality(reviews, "Spain").count() == 0


def test_nested_keyword_lists_keep_empty_groups(reviews):
    nested = {r["nationality"]: [(k["keyword"], k["rate"]) for k in r["keywords"]]
              for r in keywords.keyword_rate_lists_all(reviews).collect()}
    assert nested[" Liberia "] == []
    assert nested[" Italy "] == [("room", 1.5), ("dirty", 0.5), ("noisy", 0.5)]
    assert " Liberia " not in {r["nationality"] for r in keywords.keyword_rate_lists(reviews).collect()}


def test_mean_score_by_nationality(reviews):
    got = rows(scores.mean_score_by_nationality(reviews), "nationality", "mean_score")
    assert got == [(" ", 5.0), (" Italy ", 7.0), (" Jersey ", 6.0), (" Liberia ", 9.0)]


def test_sorted_nationalities(reviews):
    got = rows(scores.sorted_nationalities(reviews), "rank", "nationality")
    assert got == [(1, " Italy "), (2, " Jersey "), (3, " Liberia ")]


def test_top_tags(reviews):
    got = [(r["tag"], r["occurrences"]) for r in tags.top_tags(reviews).orderBy("rank").collect()]
    assert got == [("Leisure trip", 7), ("Couple", 5), ("Stayed 1 night", 3), ("Business trip", 2),
                   ("", 1), ("Solo traveler", 1), ("Twin   Caf", 1)]


def test_top_tag_pairs(reviews):
    got = [(r["tag_a"], r["tag_b"], r["occurrences"]) for r in tags.top_tag_pairs(reviews).orderBy("rank").collect()]
    assert got == [("Couple", "Leisure trip", 5), ("Leisure trip", "Stayed 1 night", 2),
                   ("Business trip", "Solo traveler", 1), ("Business trip", "Stayed 1 night", 1),
                   ("Couple", "Stayed 1 night", 1), ("Leisure trip", "Twin   Caf", 1)]


def test_hotel_tag_profiles_filter_before_limit(reviews):
    profile = tags.hotel_tag_profiles(reviews, top_overall=3, per_hotel=2)
    got = {}
    for r in profile.orderBy("rank").collect():
        got.setdefault(r["hotel_address"].split(" ")[0], []).append(r["tag"])
    assert got == {"1": ["Couple", "Leisure trip"], "2": ["Couple", "Leisure trip"], "3": ["Leisure trip"],
                   "5": ["Leisure trip"], "6": ["Couple", "Leisure trip"], "7": ["Stayed 1 night"],
                   "8": ["Leisure trip", "Stayed 1 night"]}


def test_fitted_hotel_tiers(reviews):
    centers, _ = hotels.fit_tier_centers(reviews)
    assert centers == pytest.approx([6.2, 8.05, 9.35])
    shares = {r["country"]: (r["hotels"], r["pct_bad"], r["pct_intermediate"], r["pct_good"])
              for r in hotels.hotel_tier_shares(reviews).collect()}
    third = 100 / 3
    assert shares["Italy"][0] == 3 and shares["Italy"][1:] == pytest.approx((third, third, third))
    assert shares["Kingdom"] == (4, 25.0, 25.0, 50.0)
    assert "France" not in shares
    kept = {r["country"]: r for r in hotels.hotel_tier_shares(reviews, require_all_tiers=False).collect()}
    assert (kept["France"]["pct_bad"], kept["France"]["pct_good"]) == (0.0, 100.0)


def test_fitted_review_clusters(reviews):
    centers, _ = clusters.fit_review_centers(reviews)
    assert [c[0] for c in centers] == pytest.approx([10.0, 105.0, 404.0])
    assert [c[1] for c in centers] == pytest.approx([1.6, 16 / 3, 4.5])
    shares = clusters.shares_by_nationality(reviews, centers)
    got = {(r["nationality"], r["cluster"]): r["pct"] for r in shares.collect()}
    assert got == {(" Italy ", 0): 100.0, (" Jersey ", 0): 25.0, (" Jersey ", 1): 25.0, (" Jersey ", 2): 50.0,
                   (" Liberia ", 0): 66.66666666666666, (" Liberia ", 1): 33.33333333333333, (" ", 1): 100.0}


def test_countries_from_addresses(reviews):
    got = rows(hotels.hotels_per_country(reviews), "country", "hotels")
    assert got == [("France", 1), ("Italy", 3), ("Kingdom", 4)]


def test_word_counts_keep_case_and_punctuation(reviews):
    counts = {r["word"]: r["occurrences"] for r in keywords.word_counts(reviews).collect()}
    assert counts["room"] == 3 and counts["Room"] == 1 and counts["room,"] == 1 and counts["rooms"] == 1
    assert counts["No"] == 3 and "" not in counts


def test_strict_cast_rejects_malformed_numbers(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("Reviewer_Score,Reviewer_Nationality\nx, Italy \n", encoding="utf-8")
    lenient = read_review_csv(spark, str(path), lenient=True).collect()
    assert lenient[0]["reviewer_score"] is None and lenient[0]["reviewer_nationality"] == " Italy "
    with pytest.raises(Exception):
        read_review_csv(spark, str(path)).select(F.col("reviewer_score")).collect()


def test_jobs_read_a_review_csv_directly(spark, tmp_path):
    from staylens import jobs
    path = tmp_path / "Hotel_Reviews.csv"
    path.write_text(FIXTURE_CSV, encoding="utf-8")
    got = [(r["tag"], r["occurrences"]) for r in jobs.top_tags_job(spark, str(path)).orderBy("rank").collect()]
    assert got[:2] == [("Leisure trip", 7), ("Couple", 5)]
    assert jobs.keyword_rates_job(spark, str(path)).count() == 6


def test_null_scores_count_as_zero_unless_skipped(spark):
    # Made-up lines: one nationality with a score of 8.0 and a line without a score.
    df = spark.createDataFrame([(" Italy ", 8.0), (" Italy ", None)], "reviewer_nationality string, reviewer_score double")
    assert scores.mean_score_by_nationality(df).first()["mean_score"] == 4.0
    assert scores.mean_score_by_nationality(df, skip_null_scores=True).first()["mean_score"] == 8.0


def test_one_nationality_on_fitted_segments(reviews):
    got = {r["cluster"]: r["pct"] for r in clusters.cluster_shares_for_nationality(reviews, "Jersey", None).collect()}
    assert got == {0: 25.0, 1: 25.0, 2: 50.0}


def test_dates_of_the_site_export(spark, tmp_path):
    path = tmp_path / "dated.csv"
    path.write_text("Hotel_Address,Reviewer_Score,Review_Date\nA,8.0,8/3/2017\nA,6.0,2017-08-05T10:00:00Z\n")
    months = scores.monthly_hotel_scores(read_reviews(spark, str(path))).collect()
    assert [(str(r["month"]), r["reviews"], r["mean_score"]) for r in months] == [("2017-08-01", 2, 7.0)]


def test_a_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("Hotel_Address,Reviewer_Score\n" + "A long made-up address,8.0\n" * 200_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        lines = read_review_csv(spark, str(path))
        assert lines.select(F.spark_partition_id()).distinct().count() > 1 and lines.count() == 200_000
        assert read_review_csv(spark, str(path), multi_line=True).select(F.spark_partition_id()).distinct().count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_support_threshold_is_strict(reviews):
    got = rows(scores.mean_score_min_support(reviews, 2), "nationality", "reviews", "mean_score")
    assert got == [(" Jersey ", 4, 6.0), (" Liberia ", 3, 9.0)]
