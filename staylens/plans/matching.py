"""Likely directory listings for hotel addresses that match none exactly.

The search widens step by step, and an address takes part only until a listing is found. So an
address that differs in case and spaces costs one join, and one with a typing error few comparisons.

Of any k + 2 pieces of a text that do not overlap, k edits leave at least two whole. So each
listing is filed under every two of k + 2 short pieces, the rarest it has, and an address looks
up its own pairs of substrings among them. Texts are compared only if they share a pair of pieces
in places that k edits can explain, and none within reach is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.ranking import materialize
from staylens.plans.hotels import reviews_without_listing

MAX_EDITS = 5
PIECE = 3  # characters of a piece, unless the address is too short for enough of them
REACH = 150  # characters from the start among which pieces are chosen


def comparable(address: Column) -> Column:
    """The address in lower case, with one space for each run of white space and none outside."""
    return F.trim(F.regexp_replace(F.lower(address), "[ \\t\\n\\x0B\\f\\r]+", " "))


def _width(length: Column, max_edits: int) -> Column:
    """Characters of a piece for a listing of ``length`` characters; 0 if it is too short for enough pieces."""
    return F.least(F.lit(PIECE), F.floor(length / (max_edits + 2)).cast("int"))


def listing_pieces(listed: DataFrame, max_edits: int) -> DataFrame:
    """For each distinct text in ``listed`` every two of its ``max_edits`` + 2 rarest pieces, with their places.

    Texts too short for so many pieces share an empty one.
    """
    sized = listed.select("listed", _width(F.length("listed"), max_edits).alias("width"))
    last = F.floor(F.least(F.length("listed"), F.lit(max(REACH, PIECE * (max_edits + 2)))) / F.col("width")).cast("int") - 1
    pieces = (sized.where(F.col("width") > 0).select("listed", "width", F.explode(F.sequence(F.lit(0), last)).alias("n"))
              .select("listed", (F.col("n") * F.col("width")).alias("at"),
                      F.substring("listed", F.col("n") * F.col("width") + 1, F.col("width")).alias("piece")))
    common = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("texts"))
    rarest = Window.partitionBy("listed").orderBy("texts", "at")
    kept = (pieces.join(common, "piece").withColumn("n", F.row_number().over(rarest)).where(F.col("n") <= max_edits + 2)
            .groupBy("listed").agg(F.collect_list(F.struct("at", "piece")).alias("kept")))
    pairs = kept.select("listed", "kept", F.explode("kept").alias("a")).select(
        "listed", "a", F.explode(F.filter("kept", lambda b: b["at"] > F.col("a.at"))).alias("b")).select(
        "listed", F.col("a.at").alias("listed_at"), F.col("b.at").alias("listed_next"), F.concat("a.piece", "b.piece").alias("pieces"))
    return pairs.union(sized.where(F.col("width") == 0).select("listed", F.lit(0), F.lit(0), F.lit("")))


def asked_pieces(asked: DataFrame, max_edits: int) -> DataFrame:
    """For each text in ``asked`` every two substrings that a listing within reach may be filed under."""
    length = F.length("asked")
    widths = F.sequence(F.greatest(F.lit(1), _width(length - max_edits, max_edits)),
                        F.greatest(F.lit(1), _width(length + max_edits, max_edits)))
    end = F.least(length, F.lit(max(REACH, PIECE * (max_edits + 2)) + max_edits))  # edits move a piece by no more
    first = (asked.select("asked", end.alias("end"), F.explode(widths).alias("width")).where(F.col("end") >= 2 * F.col("width"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("end") - 2 * F.col("width"))).alias("asked_at")))
    both = first.select("*", F.explode(F.sequence(F.col("asked_at") + F.col("width"), F.col("end") - F.col("width"))).alias("asked_next"))
    pairs = both.select("asked", "asked_at", "asked_next", F.concat(
        F.substring("asked", F.col("asked_at") + 1, F.col("width")),
        F.substring("asked", F.col("asked_next") + 1, F.col("width"))).alias("pieces"))
    short = asked.where(length <= 2 * max_edits + 1)
    return pairs.union(short.select("asked", F.lit(0), F.lit(0), F.lit("")))


def pairs_to_compare(asked: DataFrame, listed: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of texts that share two pieces, some of them repeatedly; all within ``max_edits`` edits are among them."""
    # Edits before, between and after the two pieces are different ones, so their least numbers add up.
    before = F.col("asked_at") - F.col("listed_at")
    until_next = F.col("asked_next") - F.col("listed_next")
    moved = F.abs(before) + F.abs(until_next - before) + F.abs(F.length("asked") - F.length("listed") - until_next)
    return asked_pieces(asked, max_edits).join(materialize(listing_pieces(listed, max_edits)), "pieces").where(
        moved <= max_edits).select("asked", "listed")


def close_texts(asked: DataFrame, listed: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Every pair of ``asked`` and ``listed`` texts at most ``max_edits`` edits apart, with the edits.

    Both tables hold distinct texts in a column of their own name.
    """
    if max_edits == 0:
        return asked.join(listed, F.col("asked") == F.col("listed")).select("asked", "listed", F.lit(0).alias("edits"))
    edits = pairs_to_compare(asked, listed, max_edits).withColumn("edits", F.levenshtein("asked", "listed", max_edits))
    return edits.where(F.col("edits") >= 0).distinct()


def closest_texts(asked: DataFrame, listed: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each ``asked`` text the ``listed`` ones at its smallest distance, if that is at most ``max_edits``."""
    reach, found = 0, []
    while True:
        near = close_texts(asked, listed, reach)
        least = F.min("edits").over(Window.partitionBy("asked"))
        found.append(materialize(near.withColumn("least", least).where(F.col("edits") == F.col("least")).drop("least")))
        if reach == max_edits:
            break
        asked = materialize(asked.join(found[-1], "asked", "left_anti"))
        if asked.isEmpty():
            break
        reach = min(2 * reach + 1, max_edits)
    closest = found[0]
    for further in found[1:]:
        closest = closest.union(further)
    return closest


def address_matches(reviews: DataFrame, directory: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each address in reviews without an exact listing, the closest listing within ``max_edits`` edits.

    Case and white space do not count as edits. ``candidates`` counts the listings at the smallest
    distance; the first of them by address is named. It is 0 where no listing is in reach.
    """
    unlisted = materialize(reviews_without_listing(reviews, directory).withColumn("asked", comparable(F.col("hotel_address"))))
    listings = materialize(directory.groupBy(comparable(F.col("hotel_address")).alias("listed")).agg(
        F.min("hotel_address").alias("listed_address"), F.count(F.lit(1)).alias("candidates")))
    found = closest_texts(unlisted.select("asked").distinct(), listings.select("listed").where("listed IS NOT NULL"), max_edits)
    closest = found.join(listings, "listed").groupBy("asked").agg(
        F.min("edits").alias("edits"), F.min("listed_address").alias("listed_address"), F.sum("candidates").alias("candidates"))
    return unlisted.join(closest, "asked", "left").select(
        "hotel_address", "reviews", "listed_address", "edits", F.coalesce("candidates", F.lit(0)).alias("candidates"))


ADDRESS_MATCHES_SQL = r"""
WITH unlisted AS (
  SELECT hotel_address, count(*) AS reviews FROM hotel_reviews
  WHERE hotel_address IS NOT NULL AND hotel_address NOT IN (SELECT hotel_address FROM hotel_directory) GROUP BY 1),
asked AS (SELECT *, trim(regexp_replace(lower(hotel_address), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS text FROM unlisted),
listed AS (SELECT hotel_address AS listed_address,
                  trim(regexp_replace(lower(hotel_address), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS text FROM hotel_directory),
pairs AS (SELECT a.hotel_address, l.listed_address, levenshtein(a.text, l.text) AS edits
          FROM asked a JOIN listed l ON abs(length(a.text) - length(l.text)) <= 5),
near AS (SELECT *, min(edits) OVER (PARTITION BY hotel_address) AS least FROM pairs WHERE edits <= 5),
best AS (SELECT hotel_address, min(listed_address) AS listed_address, min(edits) AS edits, count(*) AS candidates
         FROM near WHERE edits = least GROUP BY 1)
SELECT u.hotel_address, u.reviews, b.listed_address, b.edits, coalesce(b.candidates, 0) AS candidates
FROM unlisted u LEFT JOIN best b USING (hotel_address)
"""
