"""Command line: run a job over a tables folder and write its result.

    python -m staylens list
    python -m staylens run keyword_rates --tables /data/reviews --out /results/keyword_rates [--format json]
    python -m staylens ingest --landing /landing --tables /data/reviews --out /tables/ingested
    python -m staylens merge --tables /data/reviews --table /tables/reviews [--max-files N]
    python -m staylens compact --table /tables/reviews
    python -m staylens stream tag_counts --landing /landing/parquet --root /streams [--out /results/tags]

The session comes from ``spark-submit`` when launched that way, or a local one
otherwise. Results are written by the tasks; nothing is collected to the driver.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from staylens import jobs
from staylens.plans import merge, publish, scorecards
from staylens.sources import ingest
from staylens.sources.tables import read_batches, read_directory, read_reviews, read_terms
from staylens.streaming import reviews as streams

STREAMS = {
    "current_reviews": streams.streaming_current_reviews,
    "mean_score_by_nationality": streams.streaming_mean_score_by_nationality,
    "keyword_rates": streams.streaming_keyword_rates,
    "tag_counts": streams.streaming_tag_counts,
    "late_reviews": streams.streaming_late_reviews,
    "daily_hotel_reviews": streams.streaming_daily_hotel_reviews,
}


def available() -> dict:
    return {name[: -len("_job")]: getattr(jobs, name) for name in dir(jobs) if name.endswith("_job")}


def _session() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        from staylens.session import build_session
        spark = build_session()
    return spark


def _write(result, out: str, fmt: str) -> None:
    nested = [f.name for f in result.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    if fmt == "csv" and nested:
        raise SystemExit(f"columns {nested} hold lists or maps; write them as json or parquet")
    writer = result.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
            .option("ignoreTrailingWhiteSpace", "false").csv(out)
    else:
        writer.format(fmt).save(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staylens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding hotel_reviews.parquet and the other tables")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ing = sub.add_parser("ingest", help="ingest landed review CSV files listed in the manifest")
    ing.add_argument("--landing", required=True, help="folder the manifest's file names are relative to")
    ing.add_argument("--tables", required=True, help="folder holding review_batches.parquet")
    ing.add_argument("--out", required=True, help="ingestion folder (reused across runs)")
    mrg = sub.add_parser("merge", help="apply review files not yet applied to the review table")
    mrg.add_argument("--tables", required=True, help="folder holding hotel_reviews and review_batches")
    mrg.add_argument("--table", required=True, help="review table folder (reused across runs)")
    mrg.add_argument("--max-files", type=int, default=None)
    cmp_ = sub.add_parser("compact", help="write a new base for the review table")
    cmp_.add_argument("--table", required=True)
    for name, text in (("publish", "write the start-up analyses as JSON documents"),
                       ("scorecards", "write a scorecard per listed hotel, with quarantined and unlisted reviews")):
        out = sub.add_parser(name, help=text)
        out.add_argument("--tables", required=True, help="folder holding hotel_reviews.parquet and the other tables")
        out.add_argument("--out", required=True, help="new folder for the results")
    stm = sub.add_parser("stream", help="process the review files landed so far with a streaming job")
    stm.add_argument("job", choices=sorted(STREAMS))
    stm.add_argument("--landing", required=True, help="folder where review Parquet files land")
    stm.add_argument("--root", required=True, help="folder for the job's sink and checkpoint (reused across runs)")
    stm.add_argument("--out", default=None, help="also write the current result to this new folder")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available())))
        return 0
    if args.command == "run":
        job = available().get(args.job)
        if job is None:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        _write(job(_session(), args.tables), args.out, args.format)
        return 0
    spark = _session()
    if args.command == "ingest":
        ingest.ingest_review_files(spark, args.landing, read_batches(spark, args.tables), args.out)
    elif args.command == "publish":
        publish.publish_analyses(read_reviews(spark, args.tables), args.out)
    elif args.command == "scorecards":
        scorecards.refresh_hotel_scorecards(read_reviews(spark, args.tables), read_directory(spark, args.tables),
                                            read_terms(spark, args.tables), args.out)
    elif args.command == "stream":
        result = STREAMS[args.job](spark, args.landing, args.root)
        if args.out:
            _write(result, args.out, "parquet")
    elif args.command == "merge":
        merge.merge_review_batches(read_reviews(spark, args.tables), read_batches(spark, args.tables),
                                   args.table, args.max_files)
    else:
        print(merge.compact(spark, args.table))
    return 0


if __name__ == "__main__":
    sys.exit(main())
