"""Review segments by length and reviewer experience.

A review's point is (negative + positive word count, the reviewer's total review
count), unscaled, one point per line. Shares per nationality count the points of
each segment; the fit itself runs on weighted distinct points
(``staylens.operators.clustering``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.address import padded
from staylens.operators.clustering import Center, fit_centers, nearest_center
from staylens.operators.groups import ordered_list, share_of_group

FEATURES = ("review_length", "reviewer_review_count")
DEFAULT_REVIEW_CENTERS: tuple[Center, ...] = ((10.0, 3.0), (30.0, 10.0), (80.0, 50.0))
SIGNIFICANCE = ("low", "medium", "high")


def review_points(reviews: DataFrame, *keep: str) -> DataFrame:
    """Review length and reviewer review count per line, with the requested columns."""
    length = (F.col("negative_word_count") + F.col("positive_word_count")).alias("review_length")
    return reviews.select(*keep, length, F.col("reviewer_review_count"))


def assign_reviews(reviews: DataFrame, centers: Sequence[Center], *keep: str) -> DataFrame:
    """Lines with both features, each with the id of its nearest center as ``cluster``."""
    points = review_points(reviews, *keep).where(
        F.col("review_length").isNotNull() & F.col("reviewer_review_count").isNotNull())
    return points.withColumn("cluster", nearest_center(FEATURES, centers))


def shares_by_nationality(reviews: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Per nationality and cluster holding its points: points and percentage of the nationality's points."""
    assigned = assign_reviews(reviews, centers, "reviewer_nationality")
    counts = assigned.groupBy(F.col("reviewer_nationality").alias("nationality"), "cluster").agg(
        F.count(F.lit(1)).alias("reviews"))
    return counts.select("nationality", F.col("cluster").cast("int"), "reviews",
                         share_of_group("reviews", ["nationality"]))


def reviewer_cluster_shares_fixed(reviews: DataFrame,
                                  centers: Sequence[Center] = DEFAULT_REVIEW_CENTERS) -> DataFrame:
    """Per nationality, the percentage of its points nearest each supplied center."""
    return shares_by_nationality(reviews, centers)


def fit_review_centers(reviews: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 30,
                       tol: float = 1e-4) -> tuple[list[Center], list[int]]:
    """Converged k-means centers of the review points, ascending, with their point counts."""
    centers, sizes = fit_centers(review_points(reviews), FEATURES, k, seed, max_iter, tol)
    if len(centers) != k:
        raise ValueError(f"k-means returned {len(centers)} centers, expected {k}")
    return centers, sizes


def reviewer_cluster_shares(reviews: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 30,
                            tol: float = 1e-4) -> DataFrame:
    """Fit k segments on all points, then each nationality's percentage per segment."""
    centers, _ = fit_review_centers(reviews, k, seed, max_iter, tol)
    return shares_by_nationality(reviews, centers)


def significant_review_shares(reviews: DataFrame, seed: int = 1, max_iter: int = 30, tol: float = 1e-4) -> DataFrame:
    """Per nationality, the percentage of its reviews of low, medium and high significance.

    Three fitted segments are ordered by center length / center review count: a long
    review by someone who writes few is the most significant. Rows without a length or
    review count are left out.
    """
    centers, _ = fit_review_centers(reviews, len(SIGNIFICANCE), seed, max_iter, tol)
    centers = sorted(centers, key=lambda c: c[0] / c[1] if c[1] else math.copysign(math.inf, c[0]))
    assigned = assign_reviews(reviews, centers, "reviewer_nationality")
    return assigned.groupBy(F.col("reviewer_nationality").alias("nationality")).agg(
        F.count(F.lit(1)).alias("reviews"),
        *[(F.count_if(F.col("cluster") == i) / F.count(F.lit(1)) * 100).alias(f"pct_{name}")
          for i, name in enumerate(SIGNIFICANCE)])


def review_cluster_centers(reviews: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 30,
                           tol: float = 1e-4) -> DataFrame:
    """The fitted centers, numbered by ascending length then count, with their point counts."""
    centers, sizes = fit_review_centers(reviews, k, seed, max_iter, tol)
    rows = [(i, float(c[0]), float(c[1]), n) for i, (c, n) in enumerate(zip(centers, sizes))]
    return reviews.sparkSession.createDataFrame(
        rows, "cluster int, review_length double, reviewer_review_count double, reviews long")


def review_cluster_assignments(reviews: DataFrame, centers: Sequence[Center] = DEFAULT_REVIEW_CENTERS) -> DataFrame:
    """Per distinct (review_id, batch_id) line: its features and nearest supplied center.

    Lines of one file are identical, so one per key is kept; the duplicate removal is a
    partial aggregate and does not gather a repeated line's copies in one task.
    """
    lines = reviews.select("review_id", "batch_id", "negative_word_count", "positive_word_count",
                           "reviewer_review_count").dropDuplicates(["review_id", "batch_id"])
    points = review_points(lines, "review_id", "batch_id")
    return points.select("review_id", "batch_id", "review_length", "reviewer_review_count",
                         nearest_center(FEATURES, centers).alias("cluster"))


def reviewer_segment_scores(reviews: DataFrame, centers: Sequence[Center] = DEFAULT_REVIEW_CENTERS) -> DataFrame:
    """Per review segment (nearest supplied center): points, scored points and their mean score.

    Shows whether long reviews or experienced reviewers score differently.
    """
    assigned = assign_reviews(reviews, centers, "reviewer_score")
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("reviewer_score").alias("scored"),
        F.avg("reviewer_score").alias("mean_score"))


def cluster_shares_for_nationality(reviews: DataFrame, name: str = "United Kingdom",
                                   centers: Sequence[Center] | None = DEFAULT_REVIEW_CENTERS) -> DataFrame:
    """For the nationality stored as ``" " + name + " "``: points and percentage per center.

    ``centers=None`` fits the three segments on all lines first, then keeps the one
    nationality, so its shares refer to the same segments as every other nationality's.
    """
    if centers is None:
        centers, _ = fit_review_centers(reviews)
    chosen = reviews.where(F.col("reviewer_nationality") == padded(name))
    shares = shares_by_nationality(chosen, centers)
    return shares.select("cluster", "reviews", "pct")


def cluster_share_maps(reviews: DataFrame, centers: Sequence[Center] = DEFAULT_REVIEW_CENTERS) -> DataFrame:
    """Per nationality, a map from cluster id (as text) to its percentage; absent clusters are absent."""
    shares = shares_by_nationality(reviews, centers)
    lists = ordered_list(["nationality"], "cluster", ["key", "pct"], "entries",
                         shares.withColumn("key", F.col("cluster").cast("string")))
    return lists.select("nationality", F.map_from_entries("entries").alias("shares"))


def _nearest_sql(centers: Sequence[Center]) -> str:
    d = [f"((review_length - {c[0]}) * (review_length - {c[0]}) + "
         f"(reviewer_review_count - {c[1]}) * (reviewer_review_count - {c[1]}))" for c in centers]
    return (f"CASE WHEN {d[0]} <= {d[1]} AND {d[0]} <= {d[2]} THEN 0 "
            f"WHEN {d[1]} <= {d[2]} THEN 1 ELSE 2 END")


_POINTS_SQL = f"""
SELECT reviewer_nationality AS nationality,
       CAST(negative_word_count + positive_word_count AS DOUBLE) AS review_length,
       CAST(reviewer_review_count AS DOUBLE) AS reviewer_review_count
FROM hotel_reviews
WHERE negative_word_count IS NOT NULL AND positive_word_count IS NOT NULL AND reviewer_review_count IS NOT NULL
"""

_SHARES_SQL = f"""
WITH p AS ({_POINTS_SQL}),
a AS (SELECT nationality, {_nearest_sql(DEFAULT_REVIEW_CENTERS)} AS cluster FROM p),
c AS (SELECT nationality, CAST(cluster AS INTEGER) AS cluster, count(*) AS reviews FROM a GROUP BY 1, 2)
SELECT nationality, cluster, reviews, reviews / sum(reviews) OVER (PARTITION BY nationality) * 100 AS pct FROM c
"""

REVIEWER_CLUSTER_SHARES_FIXED_SQL = _SHARES_SQL

CLUSTER_SHARES_FOR_UNITED_KINGDOM_SQL = f"""
WITH s AS ({_SHARES_SQL})
SELECT cluster, reviews, pct FROM s WHERE nationality = ' United Kingdom '
"""

REVIEW_CLUSTER_ASSIGNMENTS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (review_id, batch_id) review_id, batch_id,
                  negative_word_count + positive_word_count AS review_length, reviewer_review_count
           FROM hotel_reviews)
SELECT review_id, batch_id, review_length, reviewer_review_count,
       CASE WHEN review_length IS NULL OR reviewer_review_count IS NULL THEN NULL
            ELSE CAST({_nearest_sql(DEFAULT_REVIEW_CENTERS)} AS INTEGER) END AS cluster
FROM l
"""

CLUSTER_SHARE_MAPS_SQL = f"""
WITH s AS ({_SHARES_SQL})
SELECT nationality, map_from_entries(list(struct_pack(k := CAST(cluster AS VARCHAR), v := pct) ORDER BY cluster)) AS shares
FROM s GROUP BY nationality
"""

REVIEWER_SEGMENT_SCORES_SQL = f"""
WITH p AS (SELECT CAST(negative_word_count + positive_word_count AS DOUBLE) AS review_length,
                  CAST(reviewer_review_count AS DOUBLE) AS reviewer_review_count, reviewer_score
           FROM hotel_reviews
           WHERE negative_word_count IS NOT NULL AND positive_word_count IS NOT NULL
             AND reviewer_review_count IS NOT NULL)
SELECT CAST({_nearest_sql(DEFAULT_REVIEW_CENTERS)} AS INTEGER) AS cluster, count(*) AS reviews,
       count(reviewer_score) AS scored, avg(reviewer_score) AS mean_score
FROM p GROUP BY 1
"""
