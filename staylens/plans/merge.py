"""A review table kept current by upserting review files in landing order.

The table is kept as merge-on-read deltas, so applying files costs in proportion to
their lines, not to the table. Layout under the table folder:

- ``deltas/run=<id>/``: the lines of the files one run applied, each tagged with the
  file's application number ``_seq``;
- ``bases/upto=<seq>-<id>/``: an optional compacted table holding, per review_id,
  the line of the latest file applied up to ``seq``;
- ``ledger/``: one row per applied file (batch_id, landed_at, applied_at, seq, run),
  appended after that run's delta is fully written.

A run reads the ledger, takes the files not yet applied in (landed_at, batch_id)
order, numbers them after the last applied one and writes their lines as a delta;
lines repeated within a file are one line. The current table is, per review_id, the
line with the latest ``loaded_at``, ties by larger batch_id, among the newest base and
the committed deltas after it, so it does not depend on the order of arrival. A run stopped before its ledger
rows are written leaves a delta that no reader looks at, and the next run applies
those files again, so no file is applied twice or skipped. A listed file without lines
stays pending until its lines arrive. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.joins import broadcast_if_small
from staylens.operators.ranking import global_rank
from staylens.operators.versions import latest_per_key
from staylens.sources import files
from staylens.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("applied_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("run", T.StringType()),
])

STORED_SCHEMA = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("_seq", T.LongType())])


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/ledger"
    if files.exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def _newest_base(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    found = []
    for name in files.names(spark, f"{table_dir}/bases"):
        if name.startswith("upto=") and "_SUCCESS" in files.names(spark, f"{table_dir}/bases/{name}"):
            found.append((int(name.split("=", 1)[1].split("-", 1)[0]), name))
    return max(found) if found else None


def _stored_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest base and the committed deltas after it, as stored (with ``_seq``)."""
    parts = []
    upto = 0
    base = _newest_base(spark, table_dir)
    if base is not None:
        upto, folder = base
        parts.append(spark.read.schema(STORED_SCHEMA).parquet(f"{table_dir}/bases/{folder}"))
    runs = [r["run"] for r in read_ledger(spark, table_dir).where(F.col("seq") > upto)
            .select("run").distinct().collect()]
    if runs:
        parts.append(spark.read.schema(STORED_SCHEMA).parquet(*[f"{table_dir}/deltas/run={r}" for r in runs]))
    if not parts:
        return spark.createDataFrame([], STORED_SCHEMA)
    stored = parts[0]
    for more in parts[1:]:
        stored = stored.unionByName(more)
    return stored


def _resolved(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_per_key(_stored_lines(spark, table_dir), "review_id", ["loaded_at", "batch_id"],
                          [*REVIEW_COLUMNS, "_seq"])


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The review table: per review_id, its line from the file that landed last."""
    return _resolved(spark, table_dir).select(*REVIEW_COLUMNS)


def compact(spark: SparkSession, table_dir: str) -> str:
    """Write the current table as a new base so that readers skip the deltas before it."""
    last = read_ledger(spark, table_dir).select(F.max("seq")).first()[0]
    if last is None:
        raise ValueError(f"nothing applied in {table_dir}")
    folder = f"{table_dir}/bases/upto={last}-{uuid.uuid4().hex}"
    _resolved(spark, table_dir).where(F.col("_seq") <= last).write.mode("errorifexists").parquet(folder)
    return folder


def files_to_apply(reviews: DataFrame, batches: DataFrame) -> DataFrame:
    """Every delivered file with its landing time: the manifest's, or its lines' for unlisted files."""
    delivered = reviews.groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"))
    listed = batches.select("batch_id", "landed_at")
    known = delivered.join(listed, "batch_id", "left")
    return known.select("batch_id", F.coalesce("landed_at", "loaded_at").alias("landed_at"))


def lines_to_apply(reviews: DataFrame, ordered: DataFrame) -> DataFrame:
    """The lines of the files in ``ordered`` with their ``seq``, repeated lines once.

    The range of file ids is a filter of the scan itself, so of a table written in order of
    delivery, or partitioned by file, the texts of earlier files are not read again.
    """
    first, last = ordered.agg(F.min("batch_id"), F.max("batch_id")).first()
    applied = broadcast_if_small(ordered.select("batch_id", "seq"))
    return reviews.where(F.col("batch_id").between(first, last)).join(applied, "batch_id").dropDuplicates(
        ["review_id", "batch_id"])


def merge_review_batches(reviews: DataFrame, batches: DataFrame, table_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Apply the files not yet applied (at most ``max_files``) and return the current table."""
    spark = reviews.sparkSession
    table_dir = table_dir.rstrip("/")
    ledger = read_ledger(spark, table_dir)
    base = ledger.select(F.coalesce(F.max("seq"), F.lit(0)).cast("long")).first()[0]
    pending = files_to_apply(reviews, batches).join(ledger.select("batch_id"), "batch_id", "left_anti")
    ordered = global_rank(pending, [F.asc("landed_at"), F.asc("batch_id")], "position")
    if max_files is not None:
        ordered = ordered.where(F.col("position") <= max_files)
    ordered = ordered.withColumn("seq", F.col("position").cast("long") + F.lit(base)).drop("position")
    if ordered.isEmpty():
        return read_current(spark, table_dir)

    run = uuid.uuid4().hex
    lines_to_apply(reviews, ordered).select(*REVIEW_COLUMNS, F.col("seq").alias("_seq")).write.mode("errorifexists").parquet(
        f"{table_dir}/deltas/run={run}")
    applied = ordered.select("batch_id", "landed_at", F.current_timestamp().alias("applied_at"), "seq",
                             F.lit(run).alias("run"))
    applied.write.mode("append").parquet(f"{table_dir}/ledger")
    return read_current(spark, table_dir)
