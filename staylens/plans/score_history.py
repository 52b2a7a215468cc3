"""How scores of a hotel moved over time, and what was known when a review was written."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import utc_month
from staylens.plans.quality import current_reviews

PENALTY = 50.0  # squared points of score that a further period must explain


def valid_scores(reviews: DataFrame) -> DataFrame:
    """Current reviews whose score lies on the site's scale."""
    return current_reviews(reviews).where(F.col("reviewer_score").between(2.5, 10.0))


def best_cuts(counts: np.ndarray, means: np.ndarray, spreads: np.ndarray, penalty: float) -> list[int]:
    """Where periods begin if months are cut so that squared differences plus penalties are least.

    Months have a number of scores, their mean, and the sum of squared differences from it. The
    least cost up to each month follows from those up to every month before it.
    """
    means = means - np.average(means, weights=counts)  # keeps sums small whatever the scale
    zero = np.zeros(1)
    n, total = (np.concatenate([zero, np.cumsum(x)]) for x in (counts, counts * means))
    squares = np.concatenate([zero, np.cumsum(spreads + counts * means ** 2)])
    least, begins = np.zeros(len(counts) + 1), np.zeros(len(counts) + 1, int)
    for end in range(1, len(counts) + 1):
        within = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])
        costs = least[:end] + within + penalty
        begins[end] = costs.argmin()
        least[end] = costs[begins[end]]
    cuts, end = [], len(counts)
    while end:
        end = int(begins[end])
        cuts.append(end)
    return cuts[::-1]


def score_shifts(reviews: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Periods of steady guest scores of each hotel, with the change from one to the next.

    Scores are summed up by hotel and month first, so a task only meets a hotel's months,
    however busy the hotel is.
    """
    months = valid_scores(reviews).where("hotel_address IS NOT NULL").groupBy(
        "hotel_address", utc_month(F.col("reviewed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("reviewer_score").alias("mean_score"),
        (F.var_pop("reviewer_score") * F.count(F.lit(1))).alias("spread"))

    def periods(hotel: pd.DataFrame) -> pd.DataFrame:
        hotel = hotel.sort_values("month", ignore_index=True)
        cuts = best_cuts(*(hotel[c].to_numpy(float) for c in ("reviews", "mean_score", "spread")), penalty)
        hotel["period"] = np.searchsorted(cuts, np.arange(len(hotel)), side="right")
        hotel["total"] = hotel["mean_score"] * hotel["reviews"]
        found = hotel.groupby(["hotel_address", "period"], as_index=False).agg(
            first_month=("month", "min"), last_month=("month", "max"), reviews=("reviews", "sum"), total=("total", "sum"))
        found["mean_score"] = found["total"] / found["reviews"]
        found["change"] = found["mean_score"].diff()
        return found.drop(columns="total")

    shifts = months.groupBy("hotel_address").applyInPandas(
        periods, "hotel_address string, period int, first_month date, last_month date, reviews long, mean_score double, "
                 "change double")
    return shifts.withColumn("change", F.when(F.col("period") > 1, F.col("change")))


def score_at_writing(reviews: DataFrame) -> DataFrame:
    """Each current review beside the site-wide score of its hotel that was known when it was written.

    Reviews and scores are put in order by hotel and month, so a busy hotel is spread over many
    tasks; the last score of earlier months is carried into each month.
    """
    hotel, month = F.col("hotel_address"), utc_month(F.col("at")).alias("month")
    known = reviews.where(hotel.isNotNull() & F.col("average_score").isNotNull() & ~F.isnan("average_score")).groupBy(
        "hotel_address", F.col("loaded_at").alias("at")).agg(F.min("average_score").alias("score"))
    known = known.select("hotel_address", "at", F.struct("at", "score").alias("known"))
    written = current_reviews(reviews).select(
        "hotel_address", F.col("reviewed_at").alias("at"), F.struct("review_id", "reviewed_at", "reviewer_score").alias("review"))
    events = known.withColumn("review", F.lit(None).cast(written.schema["review"].dataType)).unionByName(
        written, allowMissingColumns=True).select("*", month)

    earlier = Window.partitionBy("hotel_address").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("hotel_address", "month").agg(F.max("known").alias("newest")).select(
        F.col("hotel_address").alias("hotel"), F.col("month").alias("in_month"),
        F.last("newest", ignorenulls=True).over(earlier).alias("carried")).where("carried IS NOT NULL")
    # A score that lands at the very moment of writing is known.
    so_far = Window.partitionBy("hotel_address", "month").orderBy("at", F.col("review").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    seen = events.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where("review IS NOT NULL")
    best = F.coalesce("known", "carried")
    return seen.join(carried, (F.col("hotel") == hotel) & (F.col("in_month") == F.col("month")), "left").select(
        "review.review_id", "hotel_address", "review.reviewed_at", "review.reviewer_score",
        best["score"].alias("known_score"), best["at"].alias("known_since"))


SCORE_AT_WRITING_SQL = """
WITH cur AS (SELECT DISTINCT ON (review_id) * FROM hotel_reviews ORDER BY review_id, loaded_at DESC, batch_id DESC),
known AS (SELECT hotel_address, loaded_at AS known_since, min(average_score) AS known_score FROM hotel_reviews
          WHERE hotel_address IS NOT NULL AND average_score IS NOT NULL AND NOT isnan(average_score) GROUP BY ALL)
SELECT c.review_id, c.hotel_address, c.reviewed_at, c.reviewer_score, k.known_score, k.known_since
FROM cur c ASOF LEFT JOIN known k ON c.hotel_address = k.hotel_address AND c.reviewed_at >= k.known_since
"""
