"""Scorecards and alerts kept up to date file by file, against one run over everything."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck, tables
from staylens.plans import scorecard_updates, scorecards
from staylens.sources.tables import REVIEW_SCHEMA, read_directory, read_reviews, read_terms


def made_up_lines(seed=3):
    """Reviews that are corrected, moved to another hotel, delivered late, repeated or broken."""
    chance, rows = random.Random(seed), []
    for batch in range(1, 7):
        for _ in range(12):
            values = {"review_id": chance.randrange(25), "batch_id": batch, "loaded_at": dt.datetime(2024, 1, chance.choice((batch, 3))),
                      "reviewed_at": dt.datetime(2023, 12, chance.randint(1, 28)), "hotel_address": chance.choice(("A", "A ", "B", "C", "none")),
                      "reviewer_nationality": " Italy ", "negative_review": chance.choice(("room", "dirty room", "", "smell smell")),
                      "negative_word_count": 1, "positive_word_count": 1, "reviewer_review_count": 1,
                      "reviewer_score": chance.choice((4.0, 7.5, 9.0, 85.0)), "tags": "Couple"}
            rows.append(tuple(values.get(name) for name in REVIEW_SCHEMA.names))
    return [row for i, row in enumerate(rows) if not any(row[:2] == r[:2] for r in rows[:i])]


def cards(df):
    return sorted((r["hotel_address"], r["reviews"], r["mean_score"] and round(r["mean_score"], 9), r["latest_review"], r["top_complaint"])
                  for r in df.collect())


def test_updates_file_by_file_equal_a_full_run(spark, tmp_path):
    directory = spark.createDataFrame([(a, a, "x", 7.0) for a in ("A", "B", "C", "empty")],
                                      "hotel_address string, hotel_name string, city string, average_score double")
    terms = spark.createDataFrame([(t, "default") for t in ("room", "dirty", "smell")], "term string, term_list string")
    lines, table = spark.createDataFrame(made_up_lines(), REVIEW_SCHEMA), str(tmp_path / "cards")
    assert cards(scorecard_updates.read_scorecards(spark, directory, table)) == [(a, 0, None, None, None) for a in ("A", "B", "C", "empty")]
    for i, batch in enumerate((2, 1, 3, 3, 4, 6, 5)):  # one arrives late and one twice
        scorecard_updates.update_scorecards(lines.where(F.col("batch_id") == batch), terms, table)
        so_far = lines.where(F.col("batch_id").isin([2, 1, 3, 3, 4, 6, 5][:i + 1]))
        full = scorecards.refresh_hotel_scorecards(so_far, directory, terms, str(tmp_path / f"full{i}"))
        assert cards(scorecard_updates.read_scorecards(spark, directory, table)) == cards(full)


def test_an_update_reads_only_the_parts_of_touched_hotels(spark, tmp_path):
    table = str(tmp_path / "cards")
    terms = spark.createDataFrame([("room", "default")], "term string, term_list string")
    scorecard_updates.update_scorecards(spark.createDataFrame(made_up_lines(), REVIEW_SCHEMA), terms, table)
    (_, run), = scorecard_updates._runs(spark, table)
    stored = spark.read.parquet(f"{table}/versions/run={run}")
    places = stored.where("place = 'A'").select("place", "part").distinct()
    read = scorecard_updates.touched_versions(spark, table, [run], places)
    assert re.search(r"PartitionFilters: \[[^\]]*part", read._jdf.queryExecution().executedPlan().toString())
    assert {r["place"] for r in read.collect()} == {"A"}


def land(lines, landing, batches):
    for batch in batches:
        lines.where(F.col("batch_id") == batch).coalesce(1).write.parquet(f"{landing}/file={batch}")


def test_updates_on_the_given_tables(spark, tmp_path):
    folder, table = tables("sf0.001"), str(tmp_path / "cards")
    lines, terms = read_reviews(spark, folder), read_terms(spark, folder)
    middle = lines.approxQuantile("batch_id", [0.5], 0.01)[0]
    for part in (F.col("batch_id") <= middle, F.col("batch_id") > middle):
        scorecard_updates.update_scorecards(lines.where(part), terms, table)
    assert_same_rows(scorecard_updates.read_scorecards(spark, read_directory(spark, folder), table), duck(folder),
                     scorecards.HOTEL_SCORECARDS_SQL)


def test_scorecard_updates_move_only_columns_they_use(spark, tmp_path):
    lines, versions = str(tmp_path / "lines"), str(tmp_path / "versions")
    spark.createDataFrame(made_up_lines(), REVIEW_SCHEMA).write.parquet(lines)
    scorecard_updates.newest_versions(spark.read.parquet(lines)).withColumn("part", F.lit(1)).write.parquet(versions)
    terms = spark.createDataFrame([("room", "default")], "term string, term_list string")
    for frame, unused in ((scorecard_updates.newest_versions(spark.read.parquet(lines)), ("positive_review", "tags", "hotel_name")),
                          (scorecard_updates.cards_of(spark.read.parquet(versions), terms), ("part",))):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "negative_review" in plan and not any(f"{column}#" in plan for column in unused)
