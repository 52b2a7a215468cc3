"""Data-quality checks over delivered review lines and the file manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.items import explode_items
from staylens.operators.versions import latest_per_key
from staylens.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA


def rules() -> dict[str, Column]:
    """Rule name -> condition under which a line breaks it."""
    return {
        "missing_hotel": F.col("hotel_address").isNull() | F.col("hotel_address").rlike("^ *\\z"),
        "missing_nationality": F.col("reviewer_nationality").isNull(),
        "bad_score": F.col("reviewer_score").isNull() | ~F.col("reviewer_score").between(2.5, 10.0),
        "bad_word_count": (F.col("negative_word_count").isNull() | F.col("positive_word_count").isNull()
                           | (F.col("negative_word_count") < 0) | (F.col("positive_word_count") < 0)),
        "bad_review_count": F.col("reviewer_review_count").isNull() | (F.col("reviewer_review_count") < 1),
        "missing_tags": F.col("tags").isNull(),
    }


THIRTY_DAYS_SECONDS = 30 * 86400

# Review lines as they are written after the check.
CHECKED_SCHEMA = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("rules", T.ArrayType(T.StringType())),
                               T.StructField("sound", T.BooleanType())])


def broken_rules(reviews: DataFrame) -> DataFrame:
    """Lines with an array ``broken`` naming every rule they break (empty when none)."""
    names = [F.when(cond, F.lit(name)) for name, cond in rules().items()]
    return reviews.withColumn("broken", F.array_compact(F.array(*names)))


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct (review_id, batch_id, rule) that a line breaks.

    Rules are column predicates evaluated in the scan stage; exploding the broken
    names and removing repeats is a partial aggregate on a small key.
    """
    flagged = explode_items(broken_rules(reviews), F.col("broken"), "rule", "review_id", "batch_id")
    return flagged.dropDuplicates(["review_id", "batch_id", "rule"])


def split_by_rules(reviews: DataFrame, out_dir: str) -> None:
    """Write all lines below the new folder ``out_dir`` in one pass: sound ones and, with their rules, broken ones."""
    flagged = broken_rules(reviews).select(*REVIEW_COLUMNS, F.col("broken").alias("rules"),
                                           (F.size("broken") == 0).alias("sound"))
    flagged.write.mode("errorifexists").partitionBy("sound").parquet(out_dir)


def read_sound(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that broke no rule."""
    return spark.read.schema(CHECKED_SCHEMA).parquet(out_dir).where("sound").select(*REVIEW_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that broke a rule, with the names of the broken rules as ``rules``."""
    return spark.read.schema(CHECKED_SCHEMA).parquet(out_dir).where("NOT sound").select(*REVIEW_COLUMNS, "rules")


def validate_into(reviews: DataFrame, out_dir: str) -> DataFrame:
    """Split the lines into ``out_dir`` and list every rule that a quarantined line breaks, once per line and file."""
    split_by_rules(reviews, out_dir)
    held = read_quarantine(reviews.sparkSession, out_dir)
    return explode_items(held, F.col("rules"), "rule", "review_id", "batch_id").dropDuplicates(
        ["review_id", "batch_id", "rule"])


def lag_days() -> Column:
    seconds = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("reviewed_at"))
    return seconds / F.lit(86400.0 * 1_000_000)


def late_reviews(reviews: DataFrame, threshold_seconds: int = THIRTY_DAYS_SECONDS) -> DataFrame:
    """Distinct (review_id, batch_id) lines whose file landed more than 30 days after writing."""
    late = reviews.where(F.unix_micros("loaded_at") - F.unix_micros("reviewed_at")
                         > F.lit(threshold_seconds * 1_000_000))
    lines = late.select("review_id", "batch_id", "hotel_address", "reviewed_at", "loaded_at")
    return lines.dropDuplicates(["review_id", "batch_id"]).withColumn("lag_days", lag_days())


def duplicate_review_report(reviews: DataFrame) -> DataFrame:
    """For each review with more than one line: lines, files, distinct versions and landing span.

    A version is the line's content without batch_id and loaded_at, compared by hash. The
    lines of one file with the same review id are identical, so each file brings one
    version and the second aggregate meets one row per review and file.
    """
    content = [c for c in REVIEW_COLUMNS if c not in ("review_id", "batch_id", "loaded_at")]
    # The hash skips null values, so the null flags keep (x, null) and (null, x) apart.
    version = F.xxhash64(*[F.col(c) for c in content], *[F.col(c).isNull() for c in content])
    per_file = reviews.groupBy("review_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(version).alias("version"), F.min("loaded_at").alias("loaded_at"))
    per_review = per_file.groupBy("review_id").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("version").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    return per_review.where(F.col("lines") > 1).select(
        "review_id", F.col("lines").cast("long"), "files", "versions", "first_loaded_at", "last_loaded_at")


def reconcile_batches(reviews: DataFrame, batches: DataFrame) -> DataFrame:
    """Manifest files against delivered lines: ok, mismatch, missing, or unlisted batch.

    Lines are counted per batch before the full outer join, so the join meets two
    tables of one row per file.
    """
    delivered = reviews.groupBy("batch_id").agg(F.count(F.lit(1)).alias("delivered_rows"))
    listed = batches.select("batch_id", "file_name", "declared_rows", F.lit(True).alias("_listed"))
    joined = listed.join(delivered, "batch_id", "full_outer")
    delivered_rows = F.coalesce(F.col("delivered_rows"), F.lit(0).cast("long"))
    status = (F.when(F.col("_listed").isNull(), "unlisted")
              .when(delivered_rows == 0, "missing")
              .when(delivered_rows != F.col("declared_rows"), "mismatch")
              .otherwise("ok"))
    return joined.select("batch_id", "file_name", "declared_rows", delivered_rows.alias("delivered_rows"),
                         status.alias("status"))


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id: its line from the latest file (latest loaded_at, then larger batch_id)."""
    return latest_per_key(reviews, "review_id", ["loaded_at", "batch_id"], REVIEW_COLUMNS)


def review_history(reviews: DataFrame) -> DataFrame:
    """Every version of each review with the time it held, so that past reports can be reproduced.

    A file that repeats the content of the one before continues its version; any
    difference, also a return to older content, begins a new one. ``valid_to`` is null for
    the version that still holds. The copies within a file are removed first, so a
    review's window holds one row per file.
    """
    content = [c for c in REVIEW_COLUMNS if c not in ("review_id", "batch_id", "loaded_at")]
    order = Window.partitionBy("review_id").orderBy("loaded_at", "batch_id")
    delivered = reviews.dropDuplicates(["review_id", "batch_id"]).withColumn("_content", F.struct(*content))
    begins = ~F.col("_content").eqNullSafe(F.lag("_content").over(order))
    versions = delivered.withColumn("_begins", begins).where("_begins")
    return versions.select("review_id", F.row_number().over(order).alias("version"), "batch_id",
                           F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"),
                           *content)


VALIDATE_REVIEWS_SQL = """
SELECT DISTINCT review_id, batch_id, rule FROM (
  SELECT review_id, batch_id, 'missing_hotel' AS rule FROM hotel_reviews
   WHERE hotel_address IS NULL OR regexp_full_match(hotel_address, ' *')
  UNION ALL SELECT review_id, batch_id, 'missing_nationality' FROM hotel_reviews WHERE reviewer_nationality IS NULL
  UNION ALL SELECT review_id, batch_id, 'bad_score' FROM hotel_reviews
   WHERE reviewer_score IS NULL OR reviewer_score < 2.5 OR reviewer_score > 10
  UNION ALL SELECT review_id, batch_id, 'bad_word_count' FROM hotel_reviews
   WHERE negative_word_count IS NULL OR positive_word_count IS NULL OR negative_word_count < 0 OR positive_word_count < 0
  UNION ALL SELECT review_id, batch_id, 'bad_review_count' FROM hotel_reviews
   WHERE reviewer_review_count IS NULL OR reviewer_review_count < 1
  UNION ALL SELECT review_id, batch_id, 'missing_tags' FROM hotel_reviews WHERE tags IS NULL)
"""

LATE_REVIEWS_SQL = """
SELECT DISTINCT review_id, batch_id, hotel_address, reviewed_at, loaded_at,
       CAST(epoch_us(loaded_at) - epoch_us(reviewed_at) AS DOUBLE) / 86400000000.0 AS lag_days
FROM hotel_reviews WHERE epoch_us(loaded_at) - epoch_us(reviewed_at) > 30 * 86400 * CAST(1000000 AS BIGINT)
"""

DUPLICATE_REVIEW_REPORT_SQL = """
SELECT review_id, count(*) AS lines, count(DISTINCT batch_id) AS files,
       count(DISTINCT (reviewed_at, hotel_address, hotel_name, average_score, reviewer_nationality,
                       negative_review, negative_word_count, positive_review, positive_word_count,
                       reviewer_review_count, reviewer_score, tags)) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM hotel_reviews GROUP BY review_id HAVING count(*) > 1
"""

RECONCILE_BATCHES_SQL = """
WITH d AS (SELECT batch_id, count(*) AS delivered_rows FROM hotel_reviews GROUP BY 1)
SELECT coalesce(b.batch_id, d.batch_id) AS batch_id, b.file_name, b.declared_rows,
       coalesce(d.delivered_rows, 0) AS delivered_rows,
       CASE WHEN b.batch_id IS NULL THEN 'unlisted'
            WHEN coalesce(d.delivered_rows, 0) = 0 THEN 'missing'
            WHEN d.delivered_rows <> b.declared_rows THEN 'mismatch' ELSE 'ok' END AS status
FROM review_batches b FULL OUTER JOIN d ON b.batch_id = d.batch_id
"""

CURRENT_REVIEWS_SQL = """
SELECT DISTINCT ON (review_id) *
FROM hotel_reviews ORDER BY review_id, loaded_at DESC, batch_id DESC
"""

_CONTENT = """reviewed_at, hotel_address, hotel_name, average_score, reviewer_nationality, negative_review,
       negative_word_count, positive_review, positive_word_count, reviewer_review_count, reviewer_score, tags"""

REVIEW_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (review_id, batch_id) * FROM hotel_reviews),
c AS (SELECT *, row({_CONTENT}) AS content FROM d),
p AS (SELECT *, lag(content) OVER w AS before, row_number() OVER w AS place FROM c
      WINDOW w AS (PARTITION BY review_id ORDER BY loaded_at, batch_id)),
v AS (SELECT * FROM p WHERE place = 1 OR content IS DISTINCT FROM before)
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, batch_id, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, {_CONTENT}
FROM v WINDOW w AS (PARTITION BY review_id ORDER BY loaded_at, batch_id)
"""
