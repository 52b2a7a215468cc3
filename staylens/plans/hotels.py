"""Hotels derived from review lines, their countries and quality tiers.

A hotel is an exact address string as written in the review lines (a trailing space
makes another hotel). Its score is the smallest non-null site-wide average score
among its lines, which is deterministic where "any row's value" would not be.
Tiers come from three score centers, either supplied or fitted by k-means, named
bad, intermediate and good in ascending order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.address import hotel_country
from staylens.operators.clustering import fit_centers, nearest_center
from staylens.operators.ranking import materialize

TIERS = ("bad", "intermediate", "good")
EARTH_RADIUS_KM = 6371.0
DEFAULT_TIER_CENTERS = (6.0, 7.5, 9.0)


def distinct_hotels(reviews: DataFrame) -> DataFrame:
    """One row per non-null address: smallest non-null average score and line count."""
    return reviews.where(F.col("hotel_address").isNotNull()).groupBy("hotel_address").agg(
        F.min("average_score").alias("average_score"),
        F.count(F.lit(1)).alias("reviews"))


def with_country(hotels: DataFrame, directory: DataFrame | None = None) -> DataFrame:
    """Add ``country`` to one-row-per-hotel data: the address's last word, or with
    ``directory`` the listed full country name where the exact address is listed.

    Both sides hold one row per hotel when they meet.
    """
    derived = hotel_country(F.col("hotel_address"))
    if directory is None:
        return hotels.withColumn("country", derived)
    listed = directory.select("hotel_address", F.col("country").alias("_listed_country"))
    joined = hotels.join(listed, "hotel_address", "left")
    return joined.withColumn("country", F.coalesce("_listed_country", derived)).drop("_listed_country")


def hotel_countries(reviews: DataFrame, directory: DataFrame | None = None) -> DataFrame:
    """Each distinct non-null address with its country (see ``with_country``)."""
    hotels = reviews.select("hotel_address").where(F.col("hotel_address").isNotNull()).distinct()
    return with_country(hotels, directory).select("hotel_address", "country")


def hotels_per_country(reviews: DataFrame, directory: DataFrame | None = None) -> DataFrame:
    """Distinct non-null addresses per country (derived, or listed with ``directory``)."""
    return hotel_countries(reviews, directory).groupBy("country").agg(F.count(F.lit(1)).alias("hotels"))


def inconsistent_hotel_scores(reviews: DataFrame) -> DataFrame:
    """Addresses whose lines carry two or more distinct non-null average scores."""
    pairs = reviews.where(F.col("hotel_address").isNotNull() & F.col("average_score").isNotNull()).select(
        "hotel_address", "average_score").distinct()
    per_hotel = pairs.groupBy("hotel_address").agg(
        F.count(F.lit(1)).alias("distinct_scores"),
        F.min("average_score").alias("min_score"),
        F.max("average_score").alias("max_score"))
    return per_hotel.where(F.col("distinct_scores") >= 2)


def reviews_without_listing(reviews: DataFrame, directory: DataFrame) -> DataFrame:
    """Non-null review addresses matching no directory address exactly, with their line counts.

    Lines are counted per address first; the anti-join then meets two tables of one
    row per hotel.
    """
    per_address = reviews.where(F.col("hotel_address").isNotNull()).groupBy("hotel_address").agg(
        F.count(F.lit(1)).alias("reviews"))
    return per_address.join(directory.select("hotel_address"), "hotel_address", "left_anti")


def directory_coverage(reviews: DataFrame, directory: DataFrame) -> DataFrame:
    """Per directory country: listed hotels, those with review lines, their share and their lines.

    Lines are counted per exact address first, so the join meets one row per hotel on
    each side; a hotel holding a large share of the lines adds one row.
    """
    per_address = reviews.where(F.col("hotel_address").isNotNull()).groupBy("hotel_address").agg(
        F.count(F.lit(1)).alias("lines"))
    listed = directory.select("hotel_address", "country").join(per_address, "hotel_address", "left")
    per_country = listed.groupBy("country").agg(
        F.count(F.lit(1)).alias("listed_hotels"),
        F.count("lines").alias("reviewed_hotels"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("review_lines"))
    return per_country.withColumn("pct_reviewed", F.col("reviewed_hotels") / F.col("listed_hotels") * 100)


def nearby_hotel_benchmark(directory: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Each listed hotel's score against those of the other hotels at most ``radius_km`` away.

    Hotels without a valid location are left out. Places are points on a sphere, which is
    cut into cubes as wide as the straight line that spans the radius: neighbours lie in
    the same cube or one that touches it, also across the date line and at the poles. So
    the join is an equality on cubes, and a hotel only meets hotels near it.
    """
    lat, lng = F.col("lat"), F.col("lng")
    placed = directory.where(lat.between(-90, 90) & lng.between(-180, 180))
    span = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    width = max(span, 0.001)
    phi, theta = F.radians(lat), F.radians(lng)
    points = placed.select("hotel_address", "average_score", (F.cos(phi) * F.cos(theta) * EARTH_RADIUS_KM).alias("x"),
                           (F.cos(phi) * F.sin(theta) * EARTH_RADIUS_KM).alias("y"),
                           (F.sin(phi) * EARTH_RADIUS_KM).alias("z"))
    cell = [F.floor(F.col(axis) / width) for axis in "xyz"]
    others = points.select(F.struct("*").alias("other"), *[c.alias(f"c{axis}") for c, axis in zip(cell, "xyz")])
    near = points
    for c, axis in zip(cell, "xyz"):
        near = near.withColumn(f"c{axis}", F.explode(F.array(c - 1, c, c + 1)))
    apart = sum((F.col(axis) - F.col(f"other.{axis}")) * (F.col(axis) - F.col(f"other.{axis}")) for axis in "xyz")
    pairs = near.join(others, ["cx", "cy", "cz"]).where(
        (F.sqrt(apart) <= span + 1e-7) & (F.col("hotel_address") != F.col("other.hotel_address")))
    found = pairs.groupBy("hotel_address").agg(
        F.count(F.lit(1)).alias("neighbours"),
        F.count_if(F.col("other.average_score") > F.col("average_score")).alias("better"),
        F.avg("other.average_score").alias("mean_neighbour_score"))
    return points.select("hotel_address", "average_score").join(found, "hotel_address", "left").select(
        "hotel_address", "average_score", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        F.coalesce("better", F.lit(0)).alias("better"), "mean_neighbour_score")


def tier_of(score: str, centers: Sequence[float]) -> Column:
    """Tier name of the nearest center (ties to the lower center); null for a null score."""
    order = sorted(range(len(centers)), key=lambda i: centers[i])
    ordered = [(float(centers[i]),) for i in order]
    names = F.array(*[F.lit(t) for t in TIERS])
    idx = nearest_center([score], ordered)
    return F.when(idx.isNull(), F.lit(None).cast("string")).otherwise(F.element_at(names, idx + 1))


def hotel_tier_assignments(reviews: DataFrame, centers: Sequence[float] = DEFAULT_TIER_CENTERS,
                           directory: DataFrame | None = None) -> DataFrame:
    """Every hotel with its country, score and the tier of the nearest supplied center."""
    hotels = with_country(distinct_hotels(reviews), directory)
    return hotels.select("hotel_address", "country", F.col("average_score").alias("score"),
                         tier_of("average_score", centers).alias("tier"))


def tier_shares(hotels: DataFrame, require_all_tiers: bool = True) -> DataFrame:
    """Per country: hotels and the percentage in each tier, from rows of (country, tier)."""
    counts = hotels.groupBy("country").agg(
        F.count(F.lit(1)).alias("hotels"),
        *[F.count_if(F.col("tier") == t).alias(f"n_{t}") for t in TIERS])
    if require_all_tiers:
        for t in TIERS:
            counts = counts.where(F.col(f"n_{t}") > 0)
    return counts.select("country", "hotels",
                         *[(F.col(f"n_{t}") / F.col("hotels") * 100).alias(f"pct_{t}") for t in TIERS])


def hotel_tier_shares_fixed(reviews: DataFrame, centers: Sequence[float] = DEFAULT_TIER_CENTERS,
                            require_all_tiers: bool = True, directory: DataFrame | None = None) -> DataFrame:
    """Per country, percentage of scored hotels nearest each supplied center."""
    tiers = hotel_tier_assignments(reviews, centers, directory).where(F.col("score").isNotNull())
    return tier_shares(tiers, require_all_tiers)


def hotel_tier_shares_by_listed_country(directory: DataFrame, centers: Sequence[float] = DEFAULT_TIER_CENTERS,
                                        require_all_tiers: bool = True) -> DataFrame:
    """Per directory country (full name), percentage of listed hotels nearest each center."""
    tiers = directory.select("country", tier_of("average_score", centers).alias("tier"))
    return tier_shares(tiers, require_all_tiers)


def fit_tier_centers(reviews: DataFrame, seed: int = 100, max_iter: int = 20, tol: float = 1e-4):
    """Converged k-means centers of hotel scores (ascending) and the hotels nearest each."""
    return fit_hotel_centers(distinct_hotels(reviews).where(F.col("average_score").isNotNull()), seed, max_iter, tol)


def fit_hotel_centers(hotels: DataFrame, seed: int, max_iter: int, tol: float):
    """The same for a table of hotels that all have a score."""
    centers, sizes = fit_centers(hotels, ["average_score"], len(TIERS), seed, max_iter, tol)
    if len(centers) != len(TIERS):
        raise ValueError(f"k-means returned {len(centers)} centers for {len(TIERS)} tiers")
    return [c[0] for c in centers], sizes


def hotel_tier_centers(reviews: DataFrame, seed: int = 100, max_iter: int = 20, tol: float = 1e-4) -> DataFrame:
    """The fitted score centers named bad, intermediate and good, with their hotel counts."""
    centers, sizes = fit_tier_centers(reviews, seed, max_iter, tol)
    rows = [(TIERS[i], float(c), n) for i, (c, n) in enumerate(zip(centers, sizes))]
    return reviews.sparkSession.createDataFrame(rows, "tier string, center double, hotels long")


def hotel_tier_shares(reviews: DataFrame, seed: int = 100, max_iter: int = 20, tol: float = 1e-4,
                      require_all_tiers: bool = True, directory: DataFrame | None = None) -> DataFrame:
    """Fit score tiers on all hotels, then each country's percentage of hotels per tier.

    The table of hotels is built once, in one pass over the reviews, and serves both.
    """
    hotels = materialize(with_country(distinct_hotels(reviews), directory).where(F.col("average_score").isNotNull()))
    centers, _ = fit_hotel_centers(hotels, seed, max_iter, tol)
    return tier_shares(hotels.select("country", tier_of("average_score", centers).alias("tier")), require_all_tiers)


_COUNTRY = """CASE WHEN regexp_full_match(hotel_address, ' +') THEN ' '
     ELSE string_split(rtrim(hotel_address, ' '), ' ')[-1] END"""

DISTINCT_HOTELS_SQL = """
SELECT hotel_address, min(average_score) AS average_score, count(*) AS reviews
FROM hotel_reviews WHERE hotel_address IS NOT NULL GROUP BY 1
"""

HOTEL_COUNTRIES_SQL = f"""
SELECT hotel_address, {_COUNTRY} AS country
FROM (SELECT DISTINCT hotel_address FROM hotel_reviews WHERE hotel_address IS NOT NULL)
"""

HOTELS_PER_COUNTRY_SQL = f"""
SELECT country, count(*) AS hotels FROM ({HOTEL_COUNTRIES_SQL}) GROUP BY 1
"""

INCONSISTENT_HOTEL_SCORES_SQL = """
SELECT hotel_address, count(DISTINCT average_score) AS distinct_scores,
       min(average_score) AS min_score, max(average_score) AS max_score
FROM hotel_reviews WHERE hotel_address IS NOT NULL AND average_score IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT average_score) >= 2
"""

REVIEWS_WITHOUT_LISTING_SQL = """
SELECT hotel_address, count(*) AS reviews FROM hotel_reviews
WHERE hotel_address IS NOT NULL AND hotel_address NOT IN (SELECT hotel_address FROM hotel_directory)
GROUP BY 1
"""

_TIER_SQL = """CASE WHEN {s} IS NULL THEN NULL
     WHEN ({s} - 6.0) ** 2 <= ({s} - 7.5) ** 2 AND ({s} - 6.0) ** 2 <= ({s} - 9.0) ** 2 THEN 'bad'
     WHEN ({s} - 7.5) ** 2 <= ({s} - 9.0) ** 2 THEN 'intermediate' ELSE 'good' END"""

HOTEL_TIER_ASSIGNMENTS_SQL = f"""
SELECT hotel_address, {_COUNTRY} AS country, min(average_score) AS score,
       {_TIER_SQL.format(s='min(average_score)')} AS tier
FROM hotel_reviews WHERE hotel_address IS NOT NULL GROUP BY hotel_address
"""

_SHARES_SQL = """
SELECT country, count(*) AS hotels,
       count(*) FILTER (WHERE tier = 'bad') / count(*) * 100 AS pct_bad,
       count(*) FILTER (WHERE tier = 'intermediate') / count(*) * 100 AS pct_intermediate,
       count(*) FILTER (WHERE tier = 'good') / count(*) * 100 AS pct_good
FROM ({src}) GROUP BY country
HAVING count(*) FILTER (WHERE tier = 'bad') > 0 AND count(*) FILTER (WHERE tier = 'intermediate') > 0
   AND count(*) FILTER (WHERE tier = 'good') > 0
"""

HOTEL_TIER_SHARES_FIXED_SQL = _SHARES_SQL.format(src=HOTEL_TIER_ASSIGNMENTS_SQL + " HAVING min(average_score) IS NOT NULL")

HOTEL_TIER_SHARES_BY_LISTED_COUNTRY_SQL = _SHARES_SQL.format(
    src=f"SELECT country, {_TIER_SQL.format(s='average_score')} AS tier FROM hotel_directory")

DIRECTORY_COVERAGE_SQL = """
WITH a AS (SELECT hotel_address, count(*) AS lines FROM hotel_reviews WHERE hotel_address IS NOT NULL GROUP BY 1)
SELECT d.country, count(*) AS listed_hotels, count(a.lines) AS reviewed_hotels,
       CAST(coalesce(sum(a.lines), 0) AS BIGINT) AS review_lines,
       count(a.lines) / count(*) * 100 AS pct_reviewed
FROM hotel_directory d LEFT JOIN a ON d.hotel_address = a.hotel_address GROUP BY d.country
"""

# Haversine distances between all pairs, for comparison on small directories.
NEARBY_HOTEL_BENCHMARK_SQL = """
WITH h AS (SELECT hotel_address, average_score, radians(lat) AS a, radians(lng) AS o FROM hotel_directory
           WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180),
p AS (SELECT h.hotel_address, h.average_score AS own, n.average_score AS other FROM h JOIN h n
      ON h.hotel_address <> n.hotel_address AND 2 * 6371 * asin(least(1, sqrt(
         power(sin((h.a - n.a) / 2), 2) + cos(h.a) * cos(n.a) * power(sin((h.o - n.o) / 2), 2)))) <= 1.0)
SELECT h.hotel_address, h.average_score, count(p.hotel_address) AS neighbours,
       count(*) FILTER (WHERE p.other > p.own) AS better, avg(p.other) AS mean_neighbour_score
FROM h LEFT JOIN p ON h.hotel_address = p.hotel_address GROUP BY ALL
"""
