"""How certain the mean score of each group of guests is."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.groups import null_safe_join
from staylens.operators.ranking import materialize
from staylens.plans.score_history import valid_scores

SMALL_GROUP = 500  # groups up to this size are drawn from; larger ones have means near a known curve
SAMPLES = 4000


def _tail(share: float) -> Column:
    """The mean below which ``share`` of the means of random samples lie, by their first three moments."""
    z = NormalDist().inv_cdf(share)
    skewed = F.coalesce("skew", F.lit(0.0)) / F.sqrt("reviews") * ((z * z - 1) / 6)
    value = F.col("mean_score") + F.col("spread") / F.sqrt("reviews") * (F.lit(z) + skewed)
    return F.least(F.greatest(value, F.col("least")), F.col("most"))


def mean_score_intervals(reviews: DataFrame, seed: int = 1) -> DataFrame:
    """Mean score of each nationality, and the range in which 95 % of the means of such samples lie.

    Samples are drawn with replacement from the group's own scores. For large groups the range
    follows from mean, spread and skew, which one pass adds up; only groups of at most
    ``SMALL_GROUP`` reviews are sampled in fact, each in a task of its own.
    """
    scores = valid_scores(reviews).select(F.col("reviewer_nationality").alias("nationality"),
                                          F.col("reviewer_score").alias("score"))
    groups = materialize(scores.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("spread"),
        F.skewness("score").alias("skew"), F.min("score").alias("least"), F.max("score").alias("most")))
    large = groups.where(F.col("reviews") > SMALL_GROUP).select(
        "nationality", "reviews", "mean_score", _tail(0.025).alias("low"), _tail(0.975).alias("high"))

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["score"].to_numpy())
        chance = np.random.default_rng([seed, len(values), int(values.sum() * 1000)])
        means = chance.choice(values, (SAMPLES, len(values))).mean(axis=1)
        low, high = np.quantile(means, [0.025, 0.975], method="inverted_cdf")
        low, high = np.clip([low, high], values[0], values[-1])
        return pd.DataFrame({"nationality": group["nationality"].iloc[:1], "reviews": len(values),
                             "mean_score": values.mean() if values[0] < values[-1] else values[0], "low": low, "high": high})

    few = groups.where(F.col("reviews") <= SMALL_GROUP).select("nationality")
    small = null_safe_join(scores, few, ["nationality"]).select("nationality", "score").groupBy("nationality").applyInPandas(
        draw, "nationality string, reviews long, mean_score double, low double, high double")
    return large.union(small)
