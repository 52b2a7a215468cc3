"""Analyses of listed hotels on a few made-up hotels and reviews, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import tables
from staylens.plans import clusters, hotels, keywords, prediction, quality, scorecards
from staylens.sources.tables import REVIEW_SCHEMA, read_reviews

DIRECTORY = "hotel_address string, hotel_name string, city string, country string, lat double, lng double, average_score double"


def review(review_id, batch_id=1, day=1, address="A", score=8.0, text="room", written=dt.datetime(2024, 1, 1)):
    values = {"review_id": review_id, "batch_id": batch_id, "loaded_at": dt.datetime(2024, 2, day), "reviewed_at": written,
              "hotel_address": address, "reviewer_nationality": " Italy ", "negative_review": text,
              "negative_word_count": 1, "positive_word_count": 1, "reviewer_review_count": 1, "reviewer_score": score,
              "tags": "Couple"}
    return tuple(values.get(name) for name in REVIEW_SCHEMA.names)


def test_neighbours_across_the_date_line_and_at_one_spot(spark):
    places = [("A", 0.0, 179.999, 8.0), ("B", 0.0, -179.999, 9.0), ("C", 0.0, -179.999, 7.0), ("far", 10.0, 0.0, 5.0),
              ("pole east", 90.0, 10.0, 6.0), ("pole west", 90.0, -170.0, 6.0), ("nowhere", None, 1.0, 6.0),
              ("wrong", 91.0, 1.0, 6.0)]
    directory = spark.createDataFrame([(a, a, "x", "y", lat, lng, s) for a, lat, lng, s in places], DIRECTORY)
    got = {r[0]: tuple(r[2:]) for r in hotels.nearby_hotel_benchmark(directory).collect()}
    assert got == {"A": (2, 1, 8.0), "B": (2, 0, 7.5), "C": (2, 2, 8.5), "far": (0, 0, None),
                   "pole east": (1, 0, 6.0), "pole west": (1, 0, 6.0)}


def test_complaint_trend(spark):
    # Hotel A: one hit in two lines, then two in one; months between have no lines. B rises less.
    months = [("A", 1, "room"), ("A", 1, ""), ("A", 4, "room room"), ("B", 1, "room"), ("B", 2, "room"), ("C", 4, "room")]
    lines = [review(i, address=a, text=t, written=dt.datetime(2024, m, 5)) for i, (a, m, t) in enumerate(months)]
    got = keywords.hotel_complaint_trend(spark.createDataFrame(lines, REVIEW_SCHEMA), min_reviews=3).collect()
    assert {r["hotel_address"]: (r["occurrences"], r["reviews"], r["months"], r["rank"]) for r in got} == {
        "A": (3, 3, 2, 1), "B": (2, 2, 2, None)}
    assert {r["hotel_address"]: r["slope"] for r in got} == pytest.approx({"A": 0.5, "B": 0.0})


def test_history_returns_to_older_content(spark):
    lines = [review(1, 1, 1, score=8.0), review(1, 1, 1, score=8.0), review(1, 2, 2, score=8.0), review(1, 3, 3, score=5.0),
             review(1, 4, 4, score=8.0)]
    rows = quality.review_history(spark.createDataFrame(lines, REVIEW_SCHEMA)).orderBy("version").collect()
    assert [(r["version"], r["batch_id"], r["reviewer_score"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
            for r in rows] == [(1, 1, 8.0, 1, 3), (2, 3, 5.0, 3, 4), (3, 4, 8.0, 4, None)]


def test_scorecards_ignore_broken_corrections(spark, tmp_path):
    lines = [review(1, 1, 1, "A ", 8.0, "room room dirty"), review(1, 2, 2, "A", float("nan"), "smell"),
             review(2, 1, 1, "B", 6.0), review(3, 1, 1, "A", 6.0, "dirty")]
    directory = spark.createDataFrame([(a, a, "x", "y", 0.0, 0.0, 7.0) for a in ("A", "empty")], DIRECTORY)
    terms = spark.createDataFrame([(t, "default") for t in ("room", "dirty", "smell")], "term string, term_list string")
    out = str(tmp_path / "cards")
    cards = scorecards.refresh_hotel_scorecards(spark.createDataFrame(lines, REVIEW_SCHEMA), directory, terms, out)
    got = {r["hotel_address"]: (r["reviews"], r["mean_score"], r["top_complaint"]) for r in cards.collect()}
    assert got == {"A": (2, 7.0, "dirty"), "empty": (0, None, None)}
    assert [r["review_id"] for r in spark.read.parquet(f"{out}/unlisted").collect()] == [2]
    assert [r["rules"] for r in quality.read_quarantine(spark, f"{out}/lines").collect()] == [["bad_score"]]


def test_predictions_beat_the_constant_and_ignore_recent_scores(spark, tmp_path):
    reviews = read_reviews(spark, tables("sf0.01"))
    predicted = prediction.predict_reviewer_scores(reviews, str(tmp_path / "a"))
    errors = spark.read.parquet(str(tmp_path / "a" / "errors")).first()
    assert errors["reviews"] > 100 and errors["model_error"] < errors["constant_error"]
    newest = reviews.select(F.max("reviewed_at")).first()[0]
    recent = F.col("reviewed_at") >= F.lit(newest - dt.timedelta(days=90))
    changed = reviews.withColumn("reviewer_score", F.when(recent, F.lit(3.0)).otherwise(F.col("reviewer_score")))
    again = prediction.predict_reviewer_scores(changed, str(tmp_path / "b"))
    before, after = (dict(map(tuple, p.select("review_id", "predicted_score").collect())) for p in (predicted, again))
    assert before == pytest.approx(after) and all(2.5 <= v <= 10 for v in before.values())


def test_significance_shares_sum_to_all(spark):
    shares = clusters.significant_review_shares(read_reviews(spark, tables("sf0.01"))).collect()
    assert all(r["pct_low"] + r["pct_medium"] + r["pct_high"] == pytest.approx(100) for r in shares)
