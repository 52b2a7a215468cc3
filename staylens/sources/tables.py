"""Readers for the review tables kept as Parquet.

A tables folder holds one Parquet dataset per table: ``hotel_reviews``,
``hotel_directory``, ``review_batches`` and ``complaint_terms``. Readers return lazy
DataFrames; Catalyst prunes the columns each analysis needs and pushes its filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.csv_reviews import read_review_csv

REVIEWS = "hotel_reviews"
DIRECTORY = "hotel_directory"
BATCHES = "review_batches"
TERMS = "complaint_terms"

# Columns of a review line, in table order.
REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("hotel_address", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("average_score", T.DoubleType()),
    T.StructField("reviewer_nationality", T.StringType()),
    T.StructField("negative_review", T.StringType()),
    T.StructField("negative_word_count", T.IntegerType()),
    T.StructField("positive_review", T.StringType()),
    T.StructField("positive_word_count", T.IntegerType()),
    T.StructField("reviewer_review_count", T.IntegerType()),
    T.StructField("reviewer_score", T.DoubleType()),
    T.StructField("tags", T.StringType()),
])
REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered review line, repeats and corrections included.

    ``tables_dir`` is a tables folder, or a review CSV file in the site's export layout
    (a path ending in ``.csv``), whose columns are bound by header name and typed;
    columns the file lacks are null.
    """
    if tables_dir.lower().endswith(".csv"):
        csv = read_review_csv(spark, tables_dir)
        return csv.select(*[F.col(f.name) if f.name in csv.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in REVIEW_SCHEMA.fields])
    return read_table(spark, tables_dir, REVIEWS)


def read_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed hotel, keyed by its exact address."""
    return read_table(spark, tables_dir, DIRECTORY)


def read_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of review files: id, name, source, landing time, declared lines, header."""
    return read_table(spark, tables_dir, BATCHES)


def read_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complaint vocabulary: default words and the variants that count toward them."""
    return read_table(spark, tables_dir, TERMS)
