"""Review tables built from deliveries: merge ledger, ingestion and quality split, including restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import tables
from staylens.plans import merge, quality
from staylens.sources import ingest
from staylens.sources.tables import REVIEW_COLUMNS, read_batches, read_reviews


def table_rows(df):
    return sorted(map(repr, df.select(*REVIEW_COLUMNS).collect()))


@pytest.fixture(scope="module")
def small(spark):
    folder = tables("odd")
    return read_reviews(spark, folder), read_batches(spark, folder)


def test_merge_in_steps_equals_one_pass_and_current_reviews(small, tmp_path):
    reviews, batches = small
    stepwise = str(tmp_path / "stepwise")
    for step in range(4):
        merge.merge_review_batches(reviews, batches, stepwise, max_files=2)
        if step == 1:
            merge.compact(reviews.sparkSession, stepwise)
    final = merge.merge_review_batches(reviews, batches, stepwise)
    expected = table_rows(quality.current_reviews(reviews))
    assert table_rows(final) == expected
    ledger = merge.read_ledger(reviews.sparkSession, stepwise)
    assert ledger.count() == ledger.select("batch_id").distinct().count()
    again = merge.merge_review_batches(reviews, batches, stepwise)
    assert table_rows(again) == expected
    assert merge.read_ledger(reviews.sparkSession, stepwise).count() == ledger.count()


def test_merge_redoes_a_run_stopped_before_its_ledger(small, tmp_path):
    reviews, batches = small
    spark = reviews.sparkSession
    target = str(tmp_path / "stopped")
    merge.merge_review_batches(reviews, batches, target, max_files=2)
    # A run that wrote its delta but stopped before recording the files it applied:
    # its lines carry a high application number, yet no reader may see them.
    stray = reviews.limit(50).withColumn("_seq", F.lit(10_000).cast("long"))
    stray.select(*REVIEW_COLUMNS, "_seq").write.parquet(f"{target}/deltas/run=unrecorded")
    final = merge.merge_review_batches(reviews, batches, target)
    assert table_rows(final) == table_rows(quality.current_reviews(reviews))


def test_quality_split_covers_every_line(small, tmp_path):
    reviews, _ = small
    spark = reviews.sparkSession
    out = str(tmp_path / "validated")
    listed = quality.validate_into(reviews, out)
    sound, held = quality.read_sound(spark, out), quality.read_quarantine(spark, out)
    assert sound.count() + held.count() == reviews.count()
    assert quality.validate_reviews(sound).count() == 0
    assert set(listed.collect()) == set(quality.validate_reviews(reviews).collect())
    flagged = listed.select("review_id", "batch_id").distinct().count()
    assert held.select("review_id", "batch_id").distinct().count() == flagged


# Made-up CSV deliveries: two header layouts, padded text, an empty field and one
# line whose score is not a number.
WEB_HEADER = ("Review_Id,Hotel_Address,Average_Score,Hotel_Name,Reviewer_Nationality,Negative_Review,"
              "Review_Total_Negative_Word_Counts,Positive_Review,Review_Total_Positive_Word_Counts,"
              "Total_Number_of_Reviews_Reviewer_Has_Given,Reviewer_Score,Tags,Review_Date")
PARTNER_HEADER = ("Review_Date,Hotel_Name,Hotel_Address,Review_Id,Reviewer_Nationality,Reviewer_Score,Tags,"
                  "Positive_Review,Negative_Review,Review_Total_Positive_Word_Counts,"
                  "Review_Total_Negative_Word_Counts,Total_Number_of_Reviews_Reviewer_Has_Given,Average_Score")
WEB_FILE = WEB_HEADER + '''
1,1 Via Alfa Milan Italy ,9.4,Alfa, Italy , room dirty ,2,"Nice, clean",2,1,8.0,"[' Couple ']",2024-01-02T10:00:00.000000Z
2,1 Via Alfa Milan Italy ,9.4,Alfa, ,,0,"multi
line",2,3,7.5,,2024-01-03T10:00:00.000000Z
'''
PARTNER_FILE = PARTNER_HEADER + '''
2024-02-01T08:30:00.000000Z,Beta,2 Via Beta Milan Italy,3, Jersey ,6.0,"Couple,Solo,,",good,bad room,1,2,4,8.0
2024-02-02T08:30:00.000000Z,Beta,2 Via Beta Milan Italy,4, Jersey ,six,[],good,bad,1,1,4,8.0
'''


def test_ingest_binds_by_header_and_quarantines(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "web").mkdir(parents=True)
    (landing / "partner").mkdir(parents=True)
    (landing / "web" / "a.csv").write_text(WEB_FILE, encoding="utf-8")
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    manifest_rows = [(10, "web/a.csv", "web", t0, 2, WEB_HEADER),
                     (11, "partner/b.csv", "partner", t0 + dt.timedelta(hours=1), 2, PARTNER_HEADER),
                     (12, "web/never.csv", "web", t0, 5, WEB_HEADER)]
    manifest = spark.createDataFrame(manifest_rows, read_batches(spark, tables("sf0.001")).schema)
    out = str(tmp_path / "out")

    first = ingest.ingest_review_files(spark, str(landing), manifest, out)
    assert sorted(r["review_id"] for r in first.collect()) == [1, 2]

    # The partner file lands after the first run; a rerun ingests only it.
    (landing / "partner" / "b.csv").write_text(PARTNER_FILE, encoding="utf-8")
    second = ingest.ingest_review_files(spark, str(landing), manifest, out)
    got = {r["review_id"]: r for r in second.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["hotel_address"] == "1 Via Alfa Milan Italy " and got[1]["reviewer_nationality"] == " Italy "
    assert got[1]["positive_review"] == "Nice, clean" and got[1]["batch_id"] == 10
    assert got[2]["negative_review"] is None and got[2]["reviewer_nationality"] == " "
    assert got[2]["positive_review"] == "multi\nline"
    assert got[3]["reviewer_score"] == 6.0 and got[3]["tags"] == "Couple,Solo,," and got[3]["batch_id"] == 11
    assert got[3]["reviewed_at"] == dt.datetime(2024, 2, 1, 8, 30)
    assert got[3]["loaded_at"] == t0 + dt.timedelta(hours=1)
    held = ingest.read_quarantine(spark, out).collect()
    assert len(held) == 1 and held[0]["file_name"] == "partner/b.csv" and "reviewer_score" in held[0]["reason"]

    third = ingest.ingest_review_files(spark, str(landing), manifest, out)
    assert third.count() == 3
    assert ingest.read_ledger(spark, out).count() == 2


def test_headers_of_many_files_are_read_together(spark, tmp_path):
    # Made-up files: some names need encoding, one file is empty, and one entry is a folder of part files.
    paths = [tmp_path / f"file {i}+.csv" for i in range(12)]
    for i, path in enumerate(paths):
        path.write_text(f"Header {i}\nline\n", encoding="utf-8")
    (tmp_path / "none.csv").touch()
    (tmp_path / "parts.csv").mkdir()
    for part in range(2):
        (tmp_path / "parts.csv" / f"part-{part}.csv").write_text(f"Part {part}\nline\n", encoding="utf-8")
    asked = [f"file:{path}" for path in (*paths, tmp_path / "none.csv", tmp_path / "parts.csv")]
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = {*jobs(None)}
    headers = ingest.own_headers(spark, asked)
    assert [headers[path] for path in asked] == [*(f"Header {i}" for i in range(12)), None, "Part 0"]
    assert len({*jobs(None)} - before) < 6
