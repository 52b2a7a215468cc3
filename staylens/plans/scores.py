"""Review counts and mean scores by nationality, hotel, country and month.

All of these are single-pass hash aggregates: each task combines its rows by key
before the shuffle, so a nationality or hotel holding a third of the lines still
sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.address import hotel_country
from staylens.functions.dates import utc_month
from staylens.operators.groups import mean_with_zero_for_null
from staylens.operators.ranking import global_rank


def nationality():
    """The raw nationality value, padding kept, named ``nationality``."""
    return F.col("reviewer_nationality").alias("nationality")


def reviews_per_nationality(reviews: DataFrame) -> DataFrame:
    """Line count per raw nationality value (padding kept, blank and null included)."""
    return reviews.groupBy(nationality()).agg(F.count(F.lit(1)).alias("reviews"))


def mean_score_by_nationality(reviews: DataFrame, skip_null_scores: bool = False) -> DataFrame:
    """Per nationality: line count and score sum / line count, a null score counting as 0.0.

    With ``skip_null_scores`` the mean is over the lines that have a score instead.
    """
    mean = F.avg("reviewer_score") if skip_null_scores else mean_with_zero_for_null("reviewer_score")
    return reviews.groupBy(nationality()).agg(F.count(F.lit(1)).alias("reviews"), mean.alias("mean_score"))


def mean_score_min_support(reviews: DataFrame, min_reviews: int = 5000) -> DataFrame:
    """``mean_score_by_nationality`` for nationalities with strictly more than ``min_reviews`` lines."""
    return mean_score_by_nationality(reviews).where(F.col("reviews") > min_reviews)


def mean_score_by_hotel(reviews: DataFrame) -> DataFrame:
    """Per exact address: lines, lines with a score, and the mean of those scores."""
    return reviews.groupBy("hotel_address").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("reviewer_score").alias("scored"),
        F.avg("reviewer_score").alias("mean_score"))


def mean_score_by_nationality_and_country(reviews: DataFrame) -> DataFrame:
    """Mean of non-null scores per (nationality, address country) pair."""
    scored = reviews.where(F.col("reviewer_score").isNotNull())
    return scored.groupBy(nationality(), hotel_country(F.col("hotel_address")).alias("country")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("reviewer_score").alias("mean_score"))


def monthly_hotel_scores(reviews: DataFrame) -> DataFrame:
    """Per hotel and UTC calendar month of writing: lines, scored lines, mean score."""
    month = utc_month(F.col("reviewed_at")).alias("month")
    return reviews.groupBy("hotel_address", month).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("reviewer_score").alias("scored"),
        F.avg("reviewer_score").alias("mean_score"))


def monthly_score_change(reviews: DataFrame) -> DataFrame:
    """Per hotel and month with scored lines: mean score and its change from the previous such month.

    The lag runs over the monthly aggregate, partitioned by hotel, so a window holds
    one row per month of one hotel whatever the hotel's share of the lines.
    """
    scored = reviews.where(F.col("reviewer_score").isNotNull())
    monthly = scored.groupBy("hotel_address", utc_month(F.col("reviewed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("scored"), F.avg("reviewer_score").alias("mean_score"))
    previous = F.lag("mean_score").over(Window.partitionBy("hotel_address").orderBy("month"))
    return monthly.select("hotel_address", "month", "scored", "mean_score",
                          (F.col("mean_score") - previous).alias("change"))


def reviews_per_hotel(reviews: DataFrame) -> DataFrame:
    """Lines per hotel, its share of all lines and its rank, busiest first.

    The total is a scalar subquery computed once; the rank over all hotels is a
    distributed global rank rather than one unpartitioned window.
    """
    total = reviews.select(F.count(F.lit(1))).scalar()
    per_hotel = reviews.groupBy("hotel_address").agg(F.count(F.lit(1)).alias("reviews"))
    shared = per_hotel.withColumn("pct", F.col("reviews") / total * 100)
    ranked = global_rank(shared, [F.desc("reviews"), F.asc_nulls_last("hotel_address")])
    return ranked.select("hotel_address", "reviews", "pct", "rank")


def hotel_score_gap(reviews: DataFrame, directory: DataFrame) -> DataFrame:
    """Listed score against the mean score guests gave, per directory hotel with scored lines.

    Lines are aggregated per address first; the directory (one row per hotel) then
    meets an aggregate of the same size, so the join never sees raw lines.
    """
    scored = reviews.where(F.col("reviewer_score").isNotNull())
    per_hotel = scored.groupBy("hotel_address").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("reviewer_score").alias("mean_reviewer_score"))
    listed = directory.select("hotel_address", F.col("average_score").alias("listed_score"))
    joined = listed.join(per_hotel, "hotel_address")
    return joined.select("hotel_address", "listed_score", "reviews", "mean_reviewer_score",
                         (F.col("mean_reviewer_score") - F.col("listed_score")).alias("gap"))


def nationality_score_gap(reviews: DataFrame, directory: DataFrame) -> DataFrame:
    """Per nationality and listed country, the mean gap between guests' scores and the hotels' listed scores.

    A hotel's gap is the nationality's mean score for it minus its listed score; every
    hotel weighs the same. Negative means guests score below the listing. Lines are
    averaged per hotel and nationality before they meet the directory.
    """
    scored = reviews.where(F.col("reviewer_score").isNotNull() & F.col("hotel_address").isNotNull())
    per_hotel = scored.groupBy("hotel_address", nationality()).agg(
        F.count(F.lit(1)).alias("n"), F.avg("reviewer_score").alias("mean_score"))
    listed = directory.select("hotel_address", "country", "average_score")
    return per_hotel.join(listed, "hotel_address").groupBy("nationality", "country").agg(
        F.count(F.lit(1)).alias("hotels"), F.sum("n").alias("reviews"),
        F.avg(F.col("mean_score") - F.col("average_score")).alias("mean_gap"))


def all_nationalities(reviews: DataFrame) -> DataFrame:
    """Every distinct nationality value as stored, null included."""
    return reviews.select(nationality()).distinct()


def sorted_nationalities(reviews: DataFrame) -> DataFrame:
    """Distinct nationalities in ascending binary order, without null and the one-space blank."""
    present = reviews.select(nationality()).where(F.col("nationality") != " ").distinct()
    return global_rank(present, [F.asc("nationality")]).select("nationality", "rank")


_COUNTRY = """CASE WHEN regexp_full_match(hotel_address, ' +') THEN ' '
     ELSE string_split(rtrim(hotel_address, ' '), ' ')[-1] END"""

REVIEWS_PER_NATIONALITY_SQL = """
SELECT reviewer_nationality AS nationality, count(*) AS reviews FROM hotel_reviews GROUP BY 1
"""

MEAN_SCORE_BY_NATIONALITY_SQL = """
SELECT reviewer_nationality AS nationality, count(*) AS reviews,
       sum(coalesce(reviewer_score, 0.0)) / count(*) AS mean_score
FROM hotel_reviews GROUP BY 1
"""

MEAN_SCORE_MIN_SUPPORT_SQL = """
SELECT reviewer_nationality AS nationality, count(*) AS reviews,
       sum(coalesce(reviewer_score, 0.0)) / count(*) AS mean_score
FROM hotel_reviews GROUP BY 1 HAVING count(*) > 5000
"""

MEAN_SCORE_BY_HOTEL_SQL = """
SELECT hotel_address, count(*) AS reviews, count(reviewer_score) AS scored, avg(reviewer_score) AS mean_score
FROM hotel_reviews GROUP BY 1
"""

MEAN_SCORE_BY_NATIONALITY_AND_COUNTRY_SQL = f"""
SELECT reviewer_nationality AS nationality, {_COUNTRY} AS country,
       count(*) AS reviews, avg(reviewer_score) AS mean_score
FROM hotel_reviews WHERE reviewer_score IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_HOTEL_SCORES_SQL = """
SELECT hotel_address, CAST(date_trunc('month', timezone('UTC', reviewed_at)) AS DATE) AS month,
       count(*) AS reviews, count(reviewer_score) AS scored, avg(reviewer_score) AS mean_score
FROM hotel_reviews GROUP BY 1, 2
"""

REVIEWS_PER_HOTEL_SQL = """
SELECT hotel_address, count(*) AS reviews,
       count(*) / (SELECT count(*) FROM hotel_reviews) * 100 AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, hotel_address ASC NULLS LAST) AS INTEGER) AS rank
FROM hotel_reviews GROUP BY hotel_address
"""

HOTEL_SCORE_GAP_SQL = """
WITH g AS (SELECT hotel_address, count(*) AS reviews, avg(reviewer_score) AS mean_reviewer_score
           FROM hotel_reviews WHERE reviewer_score IS NOT NULL GROUP BY 1)
SELECT d.hotel_address, d.average_score AS listed_score, g.reviews, g.mean_reviewer_score,
       g.mean_reviewer_score - d.average_score AS gap
FROM hotel_directory d JOIN g ON d.hotel_address = g.hotel_address
"""

ALL_NATIONALITIES_SQL = """
SELECT DISTINCT reviewer_nationality AS nationality FROM hotel_reviews
"""

SORTED_NATIONALITIES_SQL = """
SELECT nationality, CAST(row_number() OVER (ORDER BY nationality) AS INTEGER) AS rank
FROM (SELECT DISTINCT reviewer_nationality AS nationality FROM hotel_reviews
      WHERE reviewer_nationality <> ' ')
"""

MONTHLY_SCORE_CHANGE_SQL = """
WITH m AS (SELECT hotel_address, CAST(date_trunc('month', timezone('UTC', reviewed_at)) AS DATE) AS month,
                  count(*) AS scored, avg(reviewer_score) AS mean_score
           FROM hotel_reviews WHERE reviewer_score IS NOT NULL GROUP BY 1, 2)
SELECT hotel_address, month, scored, mean_score,
       mean_score - lag(mean_score) OVER (PARTITION BY hotel_address ORDER BY month) AS change
FROM m
"""

NATIONALITY_SCORE_GAP_SQL = """
WITH h AS (SELECT r.reviewer_nationality AS nationality, d.country, d.hotel_address, count(*) AS n,
                  avg(r.reviewer_score) - any_value(d.average_score) AS gap
           FROM hotel_reviews r JOIN hotel_directory d ON r.hotel_address = d.hotel_address
           WHERE r.reviewer_score IS NOT NULL GROUP BY ALL)
SELECT nationality, country, count(*) AS hotels, CAST(sum(n) AS BIGINT) AS reviews, avg(gap) AS mean_gap
FROM h GROUP BY ALL
"""
