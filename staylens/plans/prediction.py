"""Predicting the score a guest gives, to find reviews whose score contradicts the rest.

A linear model learns from all past reviews with a valid score. It sees the lengths of
both texts, the hotel's site-wide score, the reviewer's experience, complaint keywords,
and the nationality and tags hashed into a fixed number of features. So its size does not
grow with the data, and unseen or missing values need no special case.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.tags import tag_list
from staylens.functions.text import COMPLAINT_KEYWORDS, tokens
from staylens.operators.ranking import materialize
from staylens.operators.versions import latest_per_key

LOWEST, HIGHEST = 2.5, 10.0
HASHED_FEATURES = 512


def _valid_score() -> Column:
    return F.col("reviewer_score").between(LOWEST, HIGHEST)


def _features(reviews: DataFrame) -> DataFrame:
    """Features from a review's columns other than its score; missing values count as usual ones."""
    def size(name: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("double"))

    none = F.array().cast("array<string>")
    words = F.coalesce(tokens(F.col("negative_review")), none)
    complaints = F.size(F.filter(words, lambda w: w.isin(list(COMPLAINT_KEYWORDS))))
    listed = F.when(F.col("average_score").between(0, 10), F.col("average_score")).otherwise(F.lit(8.0))
    nationality = F.concat(F.lit("from "), F.coalesce(F.trim("reviewer_nationality"), F.lit("")))
    return reviews.select(
        "review_id", F.unix_micros("reviewed_at").alias("written"), "reviewer_score", listed.alias("listed"),
        size("negative_word_count").alias("complaint_length"), size("positive_word_count").alias("praise_length"),
        size("reviewer_review_count").alias("experience"), F.log1p(complaints.cast("double")).alias("complaints"),
        F.concat(F.array(nationality), F.coalesce(tag_list(F.col("tags")), none)).alias("labels"))


def predict_reviewer_scores(reviews: DataFrame, model_dir: str, recent_days: int = 90) -> DataFrame:
    """Learn from reviews written before the last ``recent_days`` days and predict the scores of the later ones.

    Works on the current version of each review. Below the new folder ``model_dir`` it
    saves the fitted ``model`` and an ``errors`` table, with the model's mean squared error
    on recent reviews beside that of always predicting the mean learned score. Fails when
    no earlier review has a valid score.
    """
    used = ["review_id", "loaded_at", "batch_id", "reviewed_at", "reviewer_score", "average_score",
            "negative_word_count", "positive_word_count", "reviewer_review_count", "reviewer_nationality",
            "negative_review", "tags"]
    points = materialize(_features(latest_per_key(reviews.select(used), "review_id", ["loaded_at", "batch_id"])))
    cutoff = (points.select(F.max("written")).first()[0] or 0) - recent_days * 86_400 * 1_000_000
    learned = points.where((F.col("written") < cutoff) & _valid_score())
    mean = learned.select(F.avg("reviewer_score")).first()[0]
    if mean is None:
        raise ValueError("no earlier review has a valid score to learn from")
    numbers = ["listed", "complaint_length", "praise_length", "experience", "complaints"]
    model = Pipeline(stages=[
        HashingTF(inputCol="labels", outputCol="hashed", numFeatures=HASHED_FEATURES, binary=True),
        VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features"),
        LinearRegression(labelCol="reviewer_score", predictionCol="estimate", regParam=0.01, solver="normal"),
    ]).fit(learned)
    model_dir = model_dir.rstrip("/")
    model.save(f"{model_dir}/model")
    estimate = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.col("estimate")))
    predicted = model.transform(points.where(F.col("written") >= cutoff)).select(
        "review_id", "reviewer_score", estimate.alias("predicted_score"))
    errors = predicted.where(_valid_score()).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.pow(F.col("reviewer_score") - F.col("predicted_score"), 2)).alias("model_error"),
        F.avg(F.pow(F.col("reviewer_score") - F.lit(mean), 2)).alias("constant_error"))
    errors.write.mode("errorifexists").parquet(f"{model_dir}/errors")
    return predicted
