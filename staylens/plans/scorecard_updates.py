"""Scorecards kept up to date by looking only at the hotels that new lines touch.

Below the table folder:

- ``versions/run=<id>/part=<n>/``: the review versions that a run found current, by hotel, and a
  mark under the old hotel where a correction moved a review to another;
- ``cards/run=<id>/``: the figures of the hotels that the run touched;
- ``lines/run=<id>/``: the run's lines as they came, split into sound and quarantined ones;
- ``ledger/``: one row per finished run, written last.

A run that stops halfway leaves folders no reader looks at, and its lines are given again. Lines
that were applied before change nothing. Hotels are dealt into a fixed number of parts, so an
update reads those of the touched hotels; of all others it reads only the ids and times of reviews.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.text import tokens
from staylens.operators.joins import broadcast_if_small
from staylens.operators.ranking import materialize
from staylens.operators.versions import latest_per_key
from staylens.plans.quality import read_sound, split_by_rules
from staylens.sources import files

PARTS = 256  # of hotels; fixed for a table
WHEN = ["loaded_at", "batch_id"]
VERSION = ("place string, review_id long, loaded_at timestamp, batch_id long, reviewed_at timestamp, reviewer_score double, "
           "negative_review string, here boolean, part int")
CARD = "place string, reviews long, mean_score double, latest_review timestamp, top_complaint string, run string"


def _runs(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    if not files.exists(spark, f"{table_dir}/ledger"):
        return []
    return sorted((r["seq"], r["run"]) for r in spark.read.parquet(f"{table_dir}/ledger").collect())


def _read(spark: SparkSession, table_dir: str, kind: str, runs: list[str], schema: str) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table_dir}/{kind}").parquet(
        *[f"{table_dir}/{kind}/run={run}" for run in runs])


def newest_versions(sound: DataFrame) -> DataFrame:
    """The newest of the given lines of each review; only what a version keeps is moved between tasks."""
    kept = sound.select("review_id", *WHEN, "reviewed_at", F.trim("hotel_address").alias("place"), "negative_review", "reviewer_score")
    return latest_per_key(kept, "review_id", WHEN).select(
        "place", "review_id", *WHEN, "reviewed_at", "reviewer_score", "negative_review", F.lit(True).alias("here"))


def cards_of(versions: DataFrame, terms: DataFrame) -> DataFrame:
    """Figures of each hotel from all versions filed under it; one without reviews left has zero of them."""
    filed = versions.select(F.struct("place", "review_id").alias("key"), *WHEN, "reviewed_at", "reviewer_score", "negative_review", "here")
    current = latest_per_key(filed, "key", WHEN).withColumn("place", F.col("key.place"))
    counted = lambda column: F.when(F.col("here"), F.col(column))
    totals = current.groupBy("place").agg(F.count_if("here").alias("reviews"), F.avg(counted("reviewer_score")).alias("mean_score"),
                                          F.max(counted("reviewed_at")).alias("latest_review"))
    words = current.where("here").select("place", F.explode(tokens(F.col("negative_review"))).alias("term"))
    defaults = terms.where(F.col("term_list") == "default").select("term")
    counts = words.groupBy("place", "term").agg(F.count(F.lit(1)).alias("n")).join(defaults, "term", "left_semi")
    top = counts.groupBy("place").agg(F.min(F.struct(-F.col("n"), "term"))["term"].alias("top_complaint"))
    return totals.join(top, "place", "left")


def touched_versions(spark: SparkSession, table_dir: str, runs: list[str], places: DataFrame) -> DataFrame:
    """All versions filed under the given hotels; only the parts that hold them are read."""
    parts = [r["part"] for r in places.select("part").distinct().collect()]  # at most PARTS
    return _read(spark, table_dir, "versions", runs, VERSION).where(F.col("part").isin(parts)).join(
        broadcast_if_small(places.select("place")), "place", "left_semi")


def update_scorecards(lines: DataFrame, terms: DataFrame, table_dir: str) -> None:
    """Apply newly delivered lines: broken ones are set aside, the hotels of the others get new figures."""
    spark, table_dir, run = lines.sparkSession, table_dir.rstrip("/"), uuid.uuid4().hex
    done = _runs(spark, table_dir)
    runs = [name for _, name in done]
    split_by_rules(lines, f"{table_dir}/lines/run={run}")
    part = F.pmod(F.xxhash64("place"), F.lit(PARTS)).cast("int").alias("part")
    new = newest_versions(read_sound(spark, f"{table_dir}/lines/run={run}"))
    # Where each of these reviews stands so far, found by id and time alone.
    before = _read(spark, table_dir, "versions", runs, VERSION).where("here").select("review_id", *WHEN, "place").join(
        new.select("review_id"), "review_id", "left_semi")
    before = latest_per_key(before, "review_id", WHEN).select("review_id", F.struct(*WHEN).alias("held"),
                                                              F.col("place").alias("old_place"))
    newer = new.join(before, "review_id", "left").where(F.col("held").isNull() | (F.struct(*WHEN) > F.col("held")))
    moved = F.when(F.col("old_place") != F.col("place"), F.array("place", "old_place")).otherwise(F.array("place"))
    filed = newer.select(F.posexplode(moved).alias("gone", "at"), "*").select(
        F.col("at").alias("place"), *[c for c in new.columns if c not in ("place", "here")], (F.col("gone") == 0).alias("here"))
    # A file per part, or several where a busy hotel fills more than one.
    filed.select("*", part).hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(f"{table_dir}/versions/run={run}")

    if files.names(spark, f"{table_dir}/versions/run={run}") != ["_SUCCESS"]:  # something was new
        places = materialize(_read(spark, table_dir, "versions", [run], VERSION).select("place", "part").distinct())
        cards_of(touched_versions(spark, table_dir, [*runs, run], places), terms).write.mode("errorifexists").parquet(
            f"{table_dir}/cards/run={run}")
        seq = max((seq for seq, _ in done), default=0) + 1
        spark.createDataFrame([(seq, run)], "seq long, run string").write.mode("append").parquet(f"{table_dir}/ledger")


def read_scorecards(spark: SparkSession, directory: DataFrame, table_dir: str) -> DataFrame:
    """One scorecard per listed hotel: the figures of the last run that touched it."""
    table_dir = table_dir.rstrip("/")
    done = _runs(spark, table_dir)
    order = F.broadcast(spark.createDataFrame(done, "seq long, run string"))  # a row per run
    cards = _read(spark, table_dir, "cards", [run for _, run in done], CARD).join(order, "run").drop("run")
    newest = latest_per_key(cards, "place", ["seq"])
    listed = directory.select("hotel_address", "hotel_name", "city", F.col("average_score").alias("listed_score"),
                              F.trim("hotel_address").alias("place"))
    return listed.join(newest, "place", "left").select(
        "hotel_address", "hotel_name", "city", "listed_score", F.coalesce("reviews", F.lit(0)).alias("reviews"), "mean_score",
        "latest_review", "top_complaint")
