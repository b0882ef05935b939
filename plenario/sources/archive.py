"""The stored mention archive as CSV: the table the extractor writes and the dashboard loads.

The CSV has the seven original headers and every value is read as text with
an explicit schema (nothing inferred). Row order matters to the archive
(``row_no`` is file order), and a value may hold line breaks, so no file is
split. A large archive is therefore a folder of ordered parts: they are read
side by side and numbered by part and row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenario.sources.sinks import MENTION_CSV_HEADERS, is_folder, path_exists

CSV_SCHEMA = T.StructType([T.StructField(h, T.StringType(), True) for h in MENTION_CSV_HEADERS.values()])


def _read(spark: SparkSession, path: str, header: bool) -> DataFrame:
    return (spark.read.schema(CSV_SCHEMA).option("header", header).option("escape", '"')
            .option("multiLine", True).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ordered parts. A part's rows follow each other in one task; those of earlier parts come before them."""
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("long")
    rows = _read(spark, path, header=False).select("*", part.alias("__part"), F.monotonically_increasing_id().alias("__at"))
    sizes = rows.groupBy("__part").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")
    return rows.join(sizes.select("__part", (F.col("__first") - before).alias("__shift")), "__part").withColumn(
        "row_no", F.col("__at") - F.col("__shift"))


def read_mentions_csv(spark: SparkSession, candidates: Sequence[str]) -> DataFrame | None:
    """Read the first existing CSV of ``candidates`` as archive rows; None when none exists.

    A candidate is a file with headers, or a folder of ordered parts as ``write_csv_parts`` writes them. Columns:
    ``row_no`` (file order, from 0) and the seven text columns under their archive names. Doubled quotes inside values are
    read correctly.
    """
    for path in candidates:
        if not path_exists(spark, path):
            continue
        if is_folder(spark, path):
            raw = _read_parts(spark, path)
        else:
            raw = _read(spark, path, header=True).withColumn("row_no", F.monotonically_increasing_id())
        return raw.select("row_no", *[F.col(f"`{h}`").alias(name) for name, h in MENTION_CSV_HEADERS.items()])
    return None
