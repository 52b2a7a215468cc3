"""One scorecard per listed hotel, from the sound current version of every review.

A refresh writes below a folder the caller names: ``lines`` (all delivered lines, split
into sound and quarantined ones), ``unlisted`` (current reviews of hotels without a
listing) and ``scorecards``. It works from all delivered lines, so running it after each
new file, into a new folder each time, ends with what one run over all files gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import tokens
from staylens.operators.items import explode_items
from staylens.operators.ranking import materialize
from staylens.plans.quality import current_reviews, read_sound, split_by_rules


def _place() -> Column:
    """The address without its outer spaces, by which reviews and listings meet."""
    return F.trim("hotel_address").alias("place")


def scorecards(current: DataFrame, directory: DataFrame, terms: DataFrame) -> DataFrame:
    """Per listed hotel: its current reviews, their mean score, the latest one and the most frequent complaint.

    Reviews are aggregated per address before they meet the directory, so a busy hotel
    adds one row to the join. The most frequent complaint is the default term with most
    tokens in the negative reviews, ties by term.
    """
    totals = current.groupBy(_place()).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("reviewer_score").alias("mean_score"),
        F.max("reviewed_at").alias("latest_review"))
    words = explode_items(current, tokens(F.col("negative_review")), "term", _place())
    defaults = terms.where(F.col("term_list") == "default").select("term")
    counts = words.groupBy("place", "term").agg(F.count(F.lit(1)).alias("n")).join(defaults, "term", "left_semi")
    # The smallest pair of negated count and term is the most frequent term, ties by term.
    top = counts.groupBy("place").agg(F.min(F.struct(-F.col("n"), "term"))["term"].alias("top_complaint"))
    listed = directory.select("hotel_address", "hotel_name", "city", F.col("average_score").alias("listed_score"),
                              _place())
    return listed.join(totals, "place", "left").join(top, "place", "left").select(
        "hotel_address", "hotel_name", "city", "listed_score", F.coalesce("reviews", F.lit(0)).alias("reviews"),
        "mean_score", "latest_review", "top_complaint")


def refresh_hotel_scorecards(reviews: DataFrame, directory: DataFrame, terms: DataFrame, out_dir: str) -> DataFrame:
    """Write quarantine, unlisted reviews and scorecards below the new folder ``out_dir``; return the scorecards.

    Broken lines are set aside first, so a broken correction leaves the earlier sound
    version of its review standing.
    """
    spark, out_dir = reviews.sparkSession, out_dir.rstrip("/")
    split_by_rules(reviews, f"{out_dir}/lines")
    current = materialize(current_reviews(read_sound(spark, f"{out_dir}/lines")))
    listed = directory.select(_place()).distinct()
    current.join(listed, F.trim(current["hotel_address"]) == listed["place"], "left_anti") \
        .write.mode("errorifexists").parquet(f"{out_dir}/unlisted")
    result = scorecards(current, directory, terms)
    result.write.mode("errorifexists").parquet(f"{out_dir}/scorecards")
    return spark.read.schema(result.schema).parquet(f"{out_dir}/scorecards")


HOTEL_SCORECARDS_SQL = """
WITH sound AS (
  SELECT * FROM hotel_reviews WHERE trim(hotel_address, ' ') <> '' AND reviewer_nationality IS NOT NULL
     AND reviewer_score BETWEEN 2.5 AND 10 AND negative_word_count >= 0 AND positive_word_count >= 0
     AND reviewer_review_count >= 1 AND tags IS NOT NULL),
cur AS (SELECT DISTINCT ON (review_id) *, trim(hotel_address, ' ') AS place
        FROM sound ORDER BY review_id, loaded_at DESC, batch_id DESC),
tot AS (SELECT place, count(*) AS reviews, avg(reviewer_score) AS mean_score, max(reviewed_at) AS latest_review
        FROM cur GROUP BY place),
words AS (SELECT place, unnest(regexp_split_to_array(negative_review, '[ \\t\\n\\x0B\\f\\r]+')) AS term FROM cur),
n AS (SELECT place, term, count(*) AS n FROM words
      WHERE term IN (SELECT term FROM complaint_terms WHERE term_list = 'default') GROUP BY ALL),
top AS (SELECT DISTINCT ON (place) place, term FROM n ORDER BY place, n DESC, term)
SELECT d.hotel_address, d.hotel_name, d.city, d.average_score AS listed_score, coalesce(tot.reviews, 0) AS reviews,
       tot.mean_score, tot.latest_review, top.term AS top_complaint
FROM hotel_directory d LEFT JOIN tot ON tot.place = trim(d.hotel_address, ' ')
LEFT JOIN top ON top.place = trim(d.hotel_address, ' ')
"""
