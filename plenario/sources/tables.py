"""Explicit schemas and readers for the stored tables.

Every reader names its schema, so nothing is inferred and a column that a
query does not use is pruned at the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROSTER_SCHEMA = T.StructType([
    T.StructField("member", T.StringType(), False),
    T.StructField("member_rank", T.IntegerType(), False),
    T.StructField("aliases", T.ArrayType(T.StringType(), True), False),
])

TRANSCRIPT_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("n_bytes", T.LongType(), False),
    T.StructField("modified_at", T.TimestampNTZType(), False),
    T.StructField("content", T.BinaryType(), False),
])

VIDEO_PAGES_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType(), False),
    T.StructField("status_code", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("html", T.StringType(), True),
])

# The stored archive keeps every value as text, as the dashboard loads it.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("session_date", T.StringType(), True),
    T.StructField("bill_id", T.StringType(), True),
    T.StructField("author", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("votes", T.StringType(), True),
    T.StructField("attendees", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
])

SCHEMAS = {
    "council_members": ROSTER_SCHEMA,
    "transcript_files": TRANSCRIPT_FILES_SCHEMA,
    "video_pages": VIDEO_PAGES_SCHEMA,
    "mention_records": ARCHIVE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of ``folder`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "council_members")


def read_transcript_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transcript_files")


def read_video_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "video_pages")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mention_records")
