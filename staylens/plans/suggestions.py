"""Hotels that guests of a nationality are likely to rate well.

An expected score adds up three parts: the hotel's own level, the nationality's leaning, and
the product of their factors. The level starts from the directory's score and moves to what
guests gave as they become many, so unrated hotels have one too. The factors are learned from
what the first two parts leave unexplained; a hotel or nationality without any counts as zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.groups import null_safe_join
from staylens.operators.ranking import global_rank, materialize, top_within
from staylens.operators.versions import latest_per_key

LOWEST, HIGHEST = 2.5, 10.0
FACTORS = 4
PRIOR_REVIEWS = 20.0  # how many reviews the starting values count for
BLOCK_ROWS = 2048  # hotels, and nationalities, that are compared at once


def _learn(scores: DataFrame, hotels: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Level and factors of every hotel, and of every nationality among ``scores``."""
    cells = materialize(scores.groupBy("nationality", "hotel_address").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reviewer_score").alias("total")))
    rated = cells.groupBy("hotel_address").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    offset = rated.join(hotels, "hotel_address").agg(
        F.sum(F.col("total") - F.col("n") * F.col("average_score")) / F.sum("n")).first()[0] or 0.0
    start = F.col("average_score") + F.lit(offset)
    level = (F.coalesce("total", F.lit(0.0)) + start * PRIOR_REVIEWS) / (F.coalesce("n", F.lit(0)) + PRIOR_REVIEWS)
    placed = materialize(global_rank(hotels.join(rated, "hotel_address", "left").select(
        *hotels.columns, level.alias("level")), [F.asc("hotel_address")], "item"))

    left = cells.join(placed.select("hotel_address", "item", "level"), "hotel_address").withColumn(
        "total", F.col("total") - F.col("n") * F.col("level"))
    groups = left.groupBy("nationality").agg((F.sum("total") / (F.sum("n") + PRIOR_REVIEWS)).alias("level"))
    guests = materialize(global_rank(groups, [F.asc("nationality")], "user"))
    unexplained = null_safe_join(left.drop("level"), guests, ["nationality"]).select(
        "user", "item", ((F.col("total") - F.col("n") * F.col("level")) / (F.col("n") + PRIOR_REVIEWS)).alias("rating"))
    if guests.isEmpty():
        factors = scores.sparkSession.createDataFrame([], "id int, features array<float>")
        return _with_factors(placed, "item", factors), _with_factors(guests, "user", factors)
    model = ALS(rank=FACTORS, regParam=0.1, seed=seed, maxIter=10).fit(unexplained)
    return _with_factors(placed, "item", model.itemFactors), _with_factors(guests, "user", model.userFactors)


def _with_factors(table: DataFrame, number: str, factors: DataFrame) -> DataFrame:
    known = F.coalesce(F.col("features").cast("array<double>"), F.array(*[F.lit(0.0)] * FACTORS))
    return table.join(factors.withColumnRenamed("id", number), number, "left").select(*table.columns, known.alias("factors"))


def _within_scale(score: Column) -> Column:
    return F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), score))


def _errors(held_back: DataFrame, learned: DataFrame, hotels: DataFrame, guests: DataFrame) -> DataFrame:
    """Mean squared error on reviews not learned from, of the model and of each hotel's mean score."""
    means = learned.groupBy("hotel_address").agg(F.avg("reviewer_score").alias("mean_score"))
    sides = held_back.join(hotels.select("hotel_address", F.col("level").alias("base"), F.col("factors").alias("traits")),
                           "hotel_address").join(means, "hotel_address", "left")
    both = null_safe_join(sides, guests, ["nationality"], "left")
    product = F.aggregate(F.zip_with("traits", "factors", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    expected = _within_scale(F.col("base") + F.coalesce("level", F.lit(0.0)) + F.coalesce(product, F.lit(0.0)))
    return both.agg(F.count(F.lit(1)).alias("reviews"),
                    F.avg(F.pow(F.col("reviewer_score") - expected, 2)).alias("model_error"),
                    F.avg(F.pow(F.col("reviewer_score") - F.coalesce("mean_score", "base"), 2)).alias("hotel_mean_error"))


def fit_suggestions(reviews: DataFrame, directory: DataFrame, model_dir: str, seed: int = 1) -> None:
    """Learn from current reviews with a valid score of listed hotels, and save the model.

    The new folder ``model_dir`` then holds the tables ``hotels`` and ``guests``, and
    ``errors``: how well a model fitted on nine tenths of the reviews predicts the others,
    beside each hotel's mean score.
    """
    hotels = directory.select("country", "city", "hotel_address", "average_score")
    used = reviews.select("review_id", "loaded_at", "batch_id", "reviewer_score", "hotel_address",
                          F.col("reviewer_nationality").alias("nationality"))
    current = latest_per_key(used, "review_id", ["loaded_at", "batch_id"]).where(
        F.col("reviewer_score").between(LOWEST, HIGHEST))
    scores = materialize(current.join(hotels.select("hotel_address"), "hotel_address", "left_semi").select(
        "nationality", "hotel_address", "reviewer_score", (F.pmod(F.xxhash64("review_id"), F.lit(10)) == 0).alias("held_back")))
    model_dir = model_dir.rstrip("/")
    learned = scores.where(~F.col("held_back"))
    _errors(scores.where("held_back"), learned, *_learn(learned, hotels, seed)).write.parquet(f"{model_dir}/errors")
    levels, guests = _learn(scores, hotels, seed)
    levels.write.parquet(f"{model_dir}/hotels")
    guests.write.parquet(f"{model_dir}/guests")


def suggest_hotels(spark: SparkSession, model_dir: str, k: int = 5) -> DataFrame:
    """For each nationality and city, the ``k`` hotels with the highest expected scores.

    Hotels of a city and nationalities are compared in blocks, each pair of blocks in one
    step that passes on only its best ``k`` hotels per nationality.
    """
    model_dir = model_dir.rstrip("/")
    hotels, guests = (spark.read.parquet(f"{model_dir}/{side}") for side in ("hotels", "guests"))
    # Numbers run through the whole directory, so those of one block are at most BLOCK_ROWS hotels.
    hotel_blocks = hotels.groupBy("country", "city", F.floor(F.col("item") / BLOCK_ROWS).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("hotel_address", "level", "factors"))).alias("hotels"))
    guest_blocks = guests.groupBy(F.floor(F.col("user") / BLOCK_ROWS).alias("block")).agg(
        F.collect_list(F.struct("nationality", "level", "factors")).alias("guests"))
    last = guests.agg(F.floor(F.max("user") / BLOCK_ROWS)).first()[0]
    tiles = hotel_blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last or 0)).cast("array<bigint>"))).join(
        guest_blocks, "block").select("country", "city", "hotels", "guests")

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for country, city, rated, rating in batch.itertuples(index=False):
                (levels, traits), (leanings, tastes) = (
                    (np.array([x["level"] for x in side]), np.array([x["factors"] for x in side])) for side in (rated, rating))
                scores = np.clip(leanings[:, None] + levels + tastes @ traits.T, LOWEST, HIGHEST)
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # equal scores stay in order of address
                addresses = np.array([x["hotel_address"] for x in rated], object)
                yield pd.DataFrame({
                    "nationality": np.repeat(np.array([x["nationality"] for x in rating], object), order.shape[1]),
                    "country": country, "city": city, "hotel_address": addresses[order].ravel(),
                    "predicted_score": np.take_along_axis(scores, order, 1).ravel()})

    found = tiles.mapInPandas(best, "nationality string, country string, city string, hotel_address string, predicted_score double")
    return top_within(found, ["nationality", "country", "city"], [F.desc("predicted_score"), F.asc("hotel_address")], k).select(
        "nationality", "country", "city", "rank", "hotel_address", "predicted_score")
