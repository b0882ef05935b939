"""Transcript files read as a stream, in landing order.

* ``run_transcript_inventory`` keeps running counts per landing day of the
  top-level ``.txt`` files: how many, how many unreadable, and their bytes.
  The state holds one row per calendar day.
* ``run_stream_extraction`` extracts each landed file's mentions as it
  arrives and appends them with Spark's file sink, whose commit log makes each
  file's mentions land exactly once across restarts. Page titles and the
  roster are static inputs joined to every batch. Files that land months after
  their session are processed like any other: nothing is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.config import ExtractionRules
from plenario.plans.extraction import MENTION_COLUMNS, file_outcomes, mentions_from_outcomes
from plenario.sources.tables import TRANSCRIPT_FILES_SCHEMA
from plenario.sources.transcripts import decode_utf8, is_top_level_txt, transcript_scan
from plenario.streaming.archive_stream import write_snapshot


def read_files_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """``transcript_files``-shaped rows as a stream from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(TRANSCRIPT_FILES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def inventory_stream(files: DataFrame) -> DataFrame:
    """Running counts per landing day of top-level ``.txt`` files."""
    txt = files.where(is_top_level_txt(F.col("path")))
    return txt.groupBy(F.to_date("modified_at").alias("landed_day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(decode_utf8(F.col("content")).isNull()).alias("n_unreadable"),
        F.sum("n_bytes").cast("long").alias("bytes"),
    )


def run_transcript_inventory(files: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the running inventory; each batch stores the complete small result under its id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, table, batch_id)

    writer = (inventory_stream(files).writeStream.outputMode("complete")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_mentions(files: DataFrame, pages: DataFrame, roster: DataFrame,
                    rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """The mention rows of each landed file; a stream when ``files`` is one."""
    outcomes = file_outcomes(transcript_scan(files), pages, roster, rules)
    return mentions_from_outcomes(outcomes).select(MENTION_COLUMNS)


def run_stream_extraction(files: DataFrame, pages: DataFrame, roster: DataFrame, table: str, checkpoint: str,
                          rules: ExtractionRules = ExtractionRules(), available_now: bool = True):
    """Start the running extraction into the Parquet ``table`` (append, exactly once)."""
    writer = (stream_mentions(files, pages, roster, rules).writeStream.format("parquet")
              .option("path", table).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
