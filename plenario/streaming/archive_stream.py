"""The mention archive read as a stream.

New archive rows land as Parquet files in a folder. Two running jobs consume them:

* ``run_mention_dedup`` keeps the first row per (bill, source) across all
  batches. A streaming aggregation holds each key's first row and the times of
  the first and the latest batch that brought the key. A key is new exactly
  when both times are equal, whatever its row id, so a file that lands late
  loses no key. Spark keeps a batch's time in the stream's log, and each batch
  writes under its batch id, with overwrite: a batch replayed after a restart
  rewrites the same rows. The cost of a batch does not grow with the table.
* ``run_monthly_counts`` keeps a running count per calendar month in the
  query's checkpointed state. There is no watermark: a row for an old month
  still updates that month. The state holds one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenario.operators.cleaning import CLEAN_COLUMNS, clean_mentions
from plenario.operators.dedup import DEDUP_KEY
from plenario.operators.reports import month_start
from plenario.sources.tables import ARCHIVE_SCHEMA


def read_archive_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Archive rows as a stream from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def first_rows_stream(stream: DataFrame) -> DataFrame:
    """The first clean row of each (bill, source) key that no earlier batch held (a stateful streaming aggregation)."""
    clean = clean_mentions(stream).withColumn("batch_time", F.current_timestamp())
    keys = clean.groupBy(*DEDUP_KEY).agg(
        F.min_by(F.struct(*CLEAN_COLUMNS), F.struct("batch_time", "row_id")).alias("first_row"),
        F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen"))
    return keys.where(F.col("first_seen") == F.col("last_seen")).select("first_row.*")


def stored_first_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The de-duplicated rows stored so far by ``run_mention_dedup``."""
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/batch-*")


def run_mention_dedup(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the running de-duplication of ``stream`` into the folder ``table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch-{batch_id:012d}")

    writer = (first_rows_stream(stream).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def monthly_counts_stream(stream: DataFrame) -> DataFrame:
    """Running rows per calendar month of the clean rows in ``stream``."""
    return clean_mentions(stream).groupBy(month_start()).agg(F.count(F.lit(1)).alias("n"))


def write_snapshot(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store one complete-mode result under its batch id (a replay rewrites only its own folder)."""
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{table.rstrip('/')}/batch-{batch_id:012d}")


def latest_snapshot(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest complete result stored by ``write_snapshot``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    stored = spark.read.schema(full).parquet(f"{table.rstrip('/')}/batch-*")
    newest = stored.select(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == newest).drop("batch_id")


def run_monthly_counts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the running monthly counts; each batch stores the complete small result under its id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, table, batch_id)

    writer = (monthly_counts_stream(stream).writeStream.outputMode("complete")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
