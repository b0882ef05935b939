"""Transcript corpus scans.

A corpus is a flat folder of ``.txt`` files, one transcript per file, keyed by
file name. It arrives either as a folder on storage (read with Spark's
``binaryFile`` source) or as a stored listing with contents
(``transcript_files``). Both give the same rows: ``source``, ``readable``,
``text`` (UTF-8 decoded, line ends made LF; null when the bytes are not valid
UTF-8) and ``modified_at``. Bad files are kept as unreadable rows, never fail
the run, and can be set aside by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.functions.text import normalise_line_ends


def is_top_level_txt(path: F.Column) -> F.Column:
    """A top-level file (no '/') whose name ends with '.txt' (case-sensitive)."""
    return ~path.contains("/") & path.endswith(".txt")


def decode_utf8(content: F.Column) -> F.Column:
    """UTF-8 text of raw bytes, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    Text extraction is CPU-bound per row; a corpus stored as one large row
    group would otherwise be processed by a single task. A large corpus
    already arrives in many splits and is left as it is (no shuffle).
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, "path")


def transcript_scan(files: DataFrame) -> DataFrame:
    """Decode the top-level ``.txt`` rows of a ``transcript_files`` listing.

    Subfolder files and other suffixes are left out. Byte-identical copies
    under other names stay separate rows.
    """
    decoded = decode_utf8(F.col("content"))
    files = spread_small_input(files.where(is_top_level_txt(F.col("path"))))
    return files.select(
        F.col("path").alias("source"),
        decoded.isNotNull().alias("readable"),
        normalise_line_ends(decoded).alias("text"),
        "modified_at",
    )


def unreadable_files(scan: DataFrame) -> DataFrame:
    """The quarantine: sources whose bytes are not valid UTF-8."""
    return scan.where(~F.col("readable")).select("source", "modified_at")


def read_corpus_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List and read a corpus folder as a ``transcript_files``-shaped DataFrame.

    ``path`` is relative to ``folder``, so files in subfolders keep their
    ``sub/`` prefix and are told apart from top-level files. ``content`` is
    only read when a query uses it.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(hpath).toString().rstrip("/") + "/"
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return raw.select(
        F.substring(F.col("path"), len(prefix) + 1, 1 << 30).alias("path"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def corpus_inventory(files: DataFrame) -> DataFrame:
    """Top-level entries, how many are ``.txt`` files, and their total bytes."""
    top = files.where(~F.col("path").contains("/"))
    is_txt = F.col("path").endswith(".txt")
    return top.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(is_txt).alias("n_txt"),
        F.coalesce(F.sum(F.when(is_txt, F.col("n_bytes"))), F.lit(0)).cast("long").alias("txt_bytes"),
    )


def corpus_read_check(files: DataFrame, preview_chars: int = 500) -> DataFrame:
    """Per transcript: readable or not, character count and a preview; every file, no sample."""
    scan = transcript_scan(files)
    return scan.select(
        "source", "readable",
        F.length("text").cast("long").alias("n_chars"),
        F.substring("text", 1, preview_chars).alias("preview"),
    )
