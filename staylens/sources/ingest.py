"""Ingesting landed review CSV files into the typed review table.

The manifest (``review_batches``) lists every file with its id, landing time and
header. Files are grouped by the header they really begin with; each layout is read in
one distributed CSV scan whose schema is built from that header, so columns bind by name
even when senders order them differently. Every value is read as text (padding kept),
then typed by name. A line whose field does not parse, or that the CSV parser could not
split into the header's fields, goes to quarantine with its file and the reason; so do
all lines of a file whose header names other columns than the manifest. A layout without any
known column stops the run before anything is written.

Runs are restartable without deleting anything. Under the output folder:

- ``lines/run=<id>/``: the lines of one run, accepted ones typed, with batch_id and
  loaded_at from the manifest, and rejected ones as text with the reason;
- ``ingested/``: one row per ingested file, appended after its run's data is written.

A run ingests only files missing from ``ingested/``. A run stopped before its ledger
rows are written leaves a folder no reader looks at, and the next run ingests those
files again, so no file is lost or counted twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.joins import broadcast_if_small
from staylens.sources.csv_reviews import HEADER_NAMES, TYPED_COLUMNS, header_columns, read_csv_strings, typed_value
from staylens.sources.files import exists, existing, qualified
from staylens.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA

CORRUPT = "_corrupt_line"

LINE_SCHEMA = T.StructType([
    *REVIEW_SCHEMA.fields,
    T.StructField("file_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("run", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/ingested"
    if exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed review lines of every committed run."""
    return _read_lines(spark, out_dir).where("accepted").select(*REVIEW_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines of every committed run: batch, file, reason and the line's text."""
    return _read_lines(spark, out_dir).where("NOT accepted").select("batch_id", "file_name", "reason", "line")


def _read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    runs = [r["run"] for r in read_ledger(spark, out_dir).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], LINE_SCHEMA)
    reader = spark.read.schema(LINE_SCHEMA).option("basePath", f"{out_dir}/lines")
    return reader.parquet(*[f"{out_dir}/lines/run={r}" for r in runs])


def _file_path() -> Column:
    """The path of a line's file; Spark reports it with spaces and other characters encoded, but a plus sign as itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def own_headers(spark: SparkSession, paths: list[str]) -> dict[str, str | None]:
    """The first line of each file or folder of part files (None for an empty one), found in one pass over all of them."""
    lines = spark.read.text(paths).where(F.col("_metadata.file_block_start") == 0).select(
        _file_path().alias("file"), "value", F.monotonically_increasing_id().alias("place"))
    first = {r["file"]: r["value"].removeprefix("\ufeff")
             for r in lines.groupBy("file").agg(F.min_by("value", "place").alias("value")).orderBy(F.desc("file")).collect()}
    by_folder = {file.rpartition("/")[0]: line for file, line in first.items()}
    return {path: first.get(path, by_folder.get(path.rstrip("/"))) for path in paths}


def _parse_problems(columns: list[str]) -> Column:
    """Names of the fields whose non-empty text does not parse as the column's type."""
    problems = []
    for c in columns:
        target = TYPED_COLUMNS.get(c)
        if target is None:
            continue
        parsed = typed_value(c, lenient=True)
        problems.append(F.when(F.col(c).isNotNull() & (F.col(c) != "") & parsed.isNull(),
                               F.concat(F.lit(f"unparsable {c}: "), F.col(c))))
    return F.array_compact(F.array(*problems)) if problems else F.array().cast("array<string>")


def _typed(columns: list[str]) -> list[Column]:
    out = []
    for c in REVIEW_COLUMNS:
        if c in ("batch_id", "loaded_at"):
            out.append(F.col(c))
        elif c not in columns:
            out.append(F.lit(None).cast(REVIEW_SCHEMA[c].dataType).alias(c))
        else:
            # Accepted lines passed the parse check, so the lenient cast loses nothing of them.
            typed = typed_value(c, lenient=True) if c in TYPED_COLUMNS else F.when(F.col(c) != "", F.col(c))
            out.append(typed.alias(c))
    return out


def read_layout(spark: SparkSession, header_line: str, paths: list[str], files: DataFrame, multi_line: bool,
                has_header: bool = True) -> DataFrame:
    """Lines of the files sharing one header, as text, with their file's batch_id and landing time."""
    lines = read_csv_strings(spark, paths, header_line, CORRUPT, multi_line, has_header)
    lines = lines.withColumn("_file", _file_path()).withColumn("_folder", F.regexp_replace("_file", "/[^/]*$", ""))
    listed = files.select(F.struct("batch_id", F.col("landed_at").alias("loaded_at"), "file_name").alias("_listed"),
                          "_file")
    # A manifest entry names a file, or a folder of part files as Spark writes them.
    by_folder = listed.select(F.col("_file").alias("_folder"), F.col("_listed").alias("_listed_folder"))
    lines = (lines.join(broadcast_if_small(listed), "_file", "left")
             .join(broadcast_if_small(by_folder), "_folder", "left")
             .withColumn("_entry", F.coalesce("_listed", "_listed_folder")))
    # A line that belongs to no entry stops the run before anything is recorded as ingested.
    lost = F.raise_error(F.concat(F.lit("no manifest entry for "), F.col("_file")))
    entry = F.when(F.col("_entry").isNotNull(), F.col("_entry")).otherwise(lost)
    return lines.withColumn("_entry", entry).select("*", "_entry.*").drop(
        "_entry", "_listed", "_listed_folder", "_folder")


def ingest_review_files(spark: SparkSession, landing_root: str, manifest: DataFrame, out_dir: str,
                        multi_line: bool = True) -> DataFrame:
    """Ingest the manifest's files not yet ingested and return every committed review line.

    Quoted fields may hold line breaks, so each file is one task; without ``multi_line``
    large files are split.
    """
    out_dir = out_dir.rstrip("/")
    root = qualified(spark, landing_root).rstrip("/")
    done = read_ledger(spark, out_dir).select("batch_id")
    pending = manifest.join(done, "batch_id", "left_anti").withColumn(
        "_file", F.concat(F.lit(root + "/"), F.col("file_name")))
    # The file list is metadata: one small row per file, needed to plan the scans.
    listed = pending.select("batch_id", "file_name", "header_line", "_file", "landed_at").collect()
    landed = existing(spark, [r["_file"] for r in listed])
    present = [r for r in listed if r["_file"].rstrip("/") in landed]
    if not present:
        return read_ingested(spark, out_dir)

    run = uuid.uuid4().hex
    file_schema = pending.select("batch_id", "file_name", "header_line", "_file", "landed_at").schema
    headers = own_headers(spark, [r["_file"] for r in present])
    # Files by the header to read them with, and whether they begin with it.
    layouts: dict[tuple[str, bool], list[Row]] = {}
    for r in present:
        own = headers[r["_file"]] or r["header_line"]
        known = sorted(header_columns(own)) == sorted(header_columns(r["header_line"]))
        layouts.setdefault((own if known else r["header_line"], known), []).append(r)
    if unknown := [rows[0]["_file"] for (header, _), rows in layouts.items() if not HEADER_NAMES.keys() & set(header_columns(header))]:
        raise ValueError(f"no known column in the header of {unknown[0]}")
    parts = []
    for (header, known), rows in sorted(layouts.items()):
        columns = [HEADER_NAMES.get(h, h) for h in header_columns(header)]
        lines = read_layout(spark, header, [r["_file"] for r in rows], spark.createDataFrame(rows, file_schema), multi_line, known)
        problems = F.when(F.col(CORRUPT).isNotNull(), F.array(F.lit("malformed CSV line"))) \
            .otherwise(_parse_problems(columns)) if known else F.array(F.lit("header differs from the manifest"))
        checked = lines.withColumn("_problems", problems).withColumn("accepted", F.size("_problems") == 0)
        text = F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*[F.col(c) for c in columns])))
        parts.append(checked.select(
            *_typed(columns), "file_name", F.when(~F.col("accepted"), F.array_join("_problems", "; ")).alias("reason"),
            F.when(~F.col("accepted"), text).alias("line"), "accepted"))
    # One write for accepted and rejected lines, so that the files are parsed once.
    reduce(DataFrame.unionByName, parts).write.mode("errorifexists").partitionBy("accepted") \
        .parquet(f"{out_dir}/lines/run={run}")
    ledger = spark.createDataFrame(present, file_schema).select("batch_id", "file_name", F.lit(run).alias("run"), F.current_timestamp().alias("ingested_at"))
    ledger.write.mode("append").parquet(f"{out_dir}/ingested")
    return read_ingested(spark, out_dir)
