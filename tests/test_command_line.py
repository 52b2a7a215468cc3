"""The command line runs jobs and the restartable table jobs in the current session."""

from staylens.__main__ import available, main
from staylens.plans import merge, quality, tags
from staylens.sources.tables import REVIEW_COLUMNS, read_reviews
from staylens.views import register_analyses, register_tables

from oracle import tables


def test_every_job_is_listed():
    assert {"keyword_rates", "top_tags", "merge_review_batches", "approx_top_tags"} <= set(available())


def test_run_writes_a_result(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["run", "top_tags", "--tables", tables("sf0.001"), "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 15


def test_merge_and_compact_commands(spark, tmp_path):
    table = str(tmp_path / "reviews")
    assert main(["merge", "--tables", tables("sf0.001"), "--table", table, "--max-files", "1"]) == 0
    assert main(["merge", "--tables", tables("sf0.001"), "--table", table]) == 0
    assert main(["compact", "--table", table]) == 0
    lines = read_reviews(spark, tables("sf0.001"))
    got = sorted(map(repr, merge.read_current(spark, table).select(*REVIEW_COLUMNS).collect()))
    assert got == sorted(map(repr, quality.current_reviews(lines).select(*REVIEW_COLUMNS).collect()))


def test_stream_command_resumes(spark, tmp_path):
    lines = read_reviews(spark, tables("sf0.001"))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "streams")
    batch_ids = [r["batch_id"] for r in lines.select("batch_id").distinct().orderBy("batch_id").collect()]
    for b in batch_ids:
        lines.where(lines.batch_id == b).coalesce(1).write.parquet(f"{landing}/file={b}")
        assert main(["stream", "tag_counts", "--landing", landing, "--root", root]) == 0
    out = str(tmp_path / "tags")
    assert main(["stream", "tag_counts", "--landing", landing, "--root", root, "--out", out]) == 0
    expected = {r["tag"]: r["occurrences"] for r in tags.tag_counts(lines).collect()}
    assert {r["tag"]: r["occurrences"] for r in spark.read.parquet(out).collect()} == expected


def test_views_for_spark_sql(spark):
    register_tables(spark, tables("sf0.001"))
    register_analyses(spark, tables("sf0.001"), ["keyword_rates", "top_tags"])
    top = spark.sql("SELECT tag FROM top_tags WHERE rank = 1").first()["tag"]
    assert top == tags.top_tags(read_reviews(spark, tables("sf0.001"))).where("rank = 1").first()["tag"]
    assert spark.sql("SELECT count(*) AS n FROM hotel_reviews").first()["n"] > 0
    assert spark.sql("SELECT count(*) AS n FROM keyword_rates WHERE rate > 0").first()["n"] > 0


def test_nested_results_are_not_written_as_csv(tmp_path):
    try:
        main(["run", "keyword_rates_non_empty", "--tables", tables("sf0.001"), "--out", str(tmp_path / "x"),
              "--format", "csv"])
    except SystemExit as stop:
        assert "json or parquet" in str(stop)
    else:
        raise AssertionError("nested result written as csv")
