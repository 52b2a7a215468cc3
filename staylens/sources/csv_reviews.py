"""Review files in the site's CSV layout.

The site's export names its columns in a header. Files from different senders order
the columns differently, and Spark's CSV reader binds a schema by position, so a
layout's header is read first and every column is then bound by its name. Values are
read as text so that padding survives (``" Italy "`` stays padded) and are typed
afterwards by name.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV header name -> column name used throughout the library.
HEADER_NAMES = {
    "Review_Id": "review_id",
    "Hotel_Address": "hotel_address",
    "Average_Score": "average_score",
    "Hotel_Name": "hotel_name",
    "Reviewer_Nationality": "reviewer_nationality",
    "Negative_Review": "negative_review",
    "Review_Total_Negative_Word_Counts": "negative_word_count",
    "Positive_Review": "positive_review",
    "Review_Total_Positive_Word_Counts": "positive_word_count",
    "Total_Number_of_Reviews_Reviewer_Has_Given": "reviewer_review_count",
    "Reviewer_Score": "reviewer_score",
    "Tags": "tags",
    "Review_Date": "reviewed_at",
}

# Type of every column that is not text.
TYPED_COLUMNS = {
    "review_id": T.LongType(),
    "average_score": T.DoubleType(),
    "negative_word_count": T.IntegerType(),
    "positive_word_count": T.IntegerType(),
    "reviewer_review_count": T.IntegerType(),
    "reviewer_score": T.DoubleType(),
    "reviewed_at": T.TimestampType(),
}

# How the site's export writes dates, as in 8/3/2017.
SITE_DATES = "M/d/yyyy"

# Options that keep every space of a field: Spark would otherwise keep them on read
# but strip them on write, and a one-space nationality would come back as null.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def header_columns(header_line: str) -> list[str]:
    """The names in a header line, which may be quoted like any other CSV field."""
    return [h.strip() for h in next(csv.reader([header_line], skipinitialspace=True), [])]


def read_csv_strings(spark: SparkSession, paths: str | list[str], header_line: str | None = None,
                     corrupt_column: str | None = None, multi_line: bool = False,
                     has_header: bool = True) -> DataFrame:
    """Read review CSV files as text columns named after their header.

    With ``header_line`` every file shares that layout and the schema is built from it;
    without it Spark takes the names from the first file's header. Unknown headers keep
    their own name; known ones are renamed to the library's names. A large file is read by
    several tasks; ``multi_line`` allows line breaks inside quoted fields, but then each
    file is one task.
    """
    reader = spark.read.option("header", has_header).option("mode", "PERMISSIVE").options(**KEEP_SPACES)
    reader = reader.option("multiLine", multi_line).option("escape", '"')
    if header_line is not None:
        fields = [T.StructField(HEADER_NAMES.get(h, h), T.StringType()) for h in header_columns(header_line)]
        if corrupt_column:
            fields.append(T.StructField(corrupt_column, T.StringType()))
            reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
        reader = reader.schema(T.StructType(fields)).option("enforceSchema", "true")
    df = reader.csv(paths)
    if header_line is None:
        df = df.select([F.col(f"`{c}`").alias(HEADER_NAMES.get(c, c)) for c in df.columns])
    return df


def typed_value(name: str, lenient: bool = False, date_format: str = SITE_DATES) -> Column:
    """The column ``name`` cast to its type; ``lenient`` turns malformed values into null.

    Times are ISO-8601, or dates written as ``date_format``.
    """
    target = TYPED_COLUMNS.get(name)
    col = F.col(name)
    if target is None:
        return col
    parsed = F.expr(f"try_cast(`{name}` AS {target.simpleString()})")
    if target == T.TimestampType():
        other = F.try_to_timestamp if lenient else F.to_timestamp
        return F.coalesce(parsed, other(col, F.lit(date_format) if lenient else date_format))
    return parsed if lenient else col.cast(target)


def type_review_columns(df: DataFrame, lenient: bool = False, date_format: str = SITE_DATES) -> DataFrame:
    """Cast the numeric and time columns of a text-read review table by name."""
    return df.select([typed_value(c, lenient, date_format).alias(c) if c in TYPED_COLUMNS else F.col(c)
                      for c in df.columns])


def read_review_csv(spark: SparkSession, path: str, typed: bool = True, lenient: bool = False,
                    multi_line: bool = False, date_format: str = SITE_DATES) -> DataFrame:
    """A review CSV file as a DataFrame bound by header name, typed unless ``typed`` is False."""
    df = read_csv_strings(spark, path, multi_line=multi_line)
    return type_review_columns(df, lenient, date_format) if typed else df
