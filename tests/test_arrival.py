"""Review files with odd names, and files that arrive late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.plans.merge import merge_review_batches
from staylens.sources import ingest
from staylens.sources.tables import REVIEW_SCHEMA


def line(review_id, batch_id, day, score):
    values = {"review_id": review_id, "batch_id": batch_id, "loaded_at": dt.datetime(2024, 1, day), "reviewer_score": score}
    return tuple(values.get(name) for name in REVIEW_SCHEMA.names)


def test_an_older_file_that_arrives_late_changes_nothing_newer(spark, tmp_path):
    batches = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 2))],
                                    "batch_id long, landed_at timestamp")
    newer, older = line(7, 2, 2, 9.0), line(7, 1, 1, 3.0)
    only_new = spark.createDataFrame([newer], REVIEW_SCHEMA)
    assert merge_review_batches(only_new, batches, str(tmp_path / "t")).first().reviewer_score == 9.0
    # The first file was listed without lines before; it is applied now and stays the older one.
    both = spark.createDataFrame([newer, older, line(8, 1, 1, 5.0)], REVIEW_SCHEMA)
    rows = merge_review_batches(both, batches, str(tmp_path / "t")).select("review_id", "reviewer_score").collect()
    assert sorted(map(tuple, rows)) == [(7, 9.0), (8, 5.0)]


def test_files_with_spaces_or_part_names_are_ingested(spark, tmp_path):
    names = ["web/a b.csv", "web/part-7.csv", "web/c+d.csv"]
    (tmp_path / "web").mkdir()
    for i, name in enumerate(names):
        (tmp_path / name).write_text(f"Hotel_Name,Reviewer_Score\nHotel {i},8.0\n")
    manifest = spark.createDataFrame([(i, n, "Hotel_Name,Reviewer_Score", dt.datetime(2024, 1, 1)) for i, n in enumerate(names)],
                                     "batch_id long, file_name string, header_line string, landed_at timestamp")
    rows = ingest.ingest_review_files(spark, str(tmp_path), manifest, str(tmp_path / "out"))
    assert sorted(map(tuple, rows.select("batch_id", "hotel_name").where(F.col("loaded_at").isNotNull()).collect())) == [
        (0, "Hotel 0"), (1, "Hotel 1"), (2, "Hotel 2")]


def test_columns_bind_by_the_header_a_file_has(spark, tmp_path):
    # Made-up files under one manifest header: swapped columns, a foreign column, and no header at all.
    header = "Hotel_Name,Reviewer_Nationality"
    files = {"swapped.csv": "Reviewer_Nationality,Hotel_Name\n Italy ,Alfa\n",
             "foreign.csv": "Hotel_Name,Room\nBeta,12\n", "headless.csv": "Gamma, France \nDelta, Spain \n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    manifest = spark.createDataFrame([(i, n, header, dt.datetime(2024, 1, 1)) for i, n in enumerate(files)],
                                     "batch_id long, file_name string, header_line string, landed_at timestamp")
    out = str(tmp_path / "out")
    rows = ingest.ingest_review_files(spark, str(tmp_path), manifest, out).select("hotel_name", "reviewer_nationality")
    assert list(map(tuple, rows.collect())) == [("Alfa", " Italy ")]
    held = ingest.read_quarantine(spark, out).groupBy("file_name").count().collect()
    assert sorted(map(tuple, held)) == [("foreign.csv", 2), ("headless.csv", 2)]


def test_quoted_headers_bind_in_file_and_manifest(spark, tmp_path):
    # Made-up files: names quoted in the file, in the manifest, or in both; one holds a comma.
    plain, quoted = "Hotel_Name,Reviewer_Score", '"Hotel_Name","Reviewer_Score"'
    for i, header in enumerate((quoted, plain, quoted)):
        (tmp_path / f"{i}.csv").write_text(f'{header}\n"Hotel, {i}",8.0\n')
    manifest = spark.createDataFrame([(i, f"{i}.csv", header, dt.datetime(2024, 1, 1)) for i, header in enumerate((plain, quoted, quoted))],
                                     "batch_id long, file_name string, header_line string, landed_at timestamp")
    rows = ingest.ingest_review_files(spark, str(tmp_path), manifest, str(tmp_path / "out"))
    assert sorted(map(tuple, rows.select("hotel_name", "reviewer_score").collect())) == [(f"Hotel, {i}", 8.0) for i in range(3)]


def test_a_header_without_known_columns_stops_the_run(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Name;Score\nAlfa;8.0\n")
    manifest = spark.createDataFrame([(1, "a.csv", "Name;Score", dt.datetime(2024, 1, 1))],
                                     "batch_id long, file_name string, header_line string, landed_at timestamp")
    with pytest.raises(ValueError, match="no known column in the header of .*a.csv"):
        ingest.ingest_review_files(spark, str(tmp_path), manifest, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
