"""Writers for mention tables: Parquet for reuse, CSV at the edges.

Paths are arguments. A sorted CSV is written as parts, one per task, which
``plenario.sources.archive`` reads back in order. A CSV that must be a single
named file is written as parts too, into a staging folder created for this run
inside the target folder. Storage that can join files (HDFS) does so itself;
elsewhere the parts are copied in order. The staging folder (created here) is
removed.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.config import VOTES_NOT_AVAILABLE
from plenario.operators.ordering import ensure_checkpoint_dir

COPY_BUFFER = 1 << 20

# Headers of the seven-column mention table as the extractor saves it.
MENTION_CSV_HEADERS = {
    "session_date": "Data Sessão",
    "bill_id": "PL",
    "author": "Autor",
    "status": "Status",
    "votes": "Votos",
    "attendees": "Presentes",
    "source": "Fonte",
}


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark, path: str) -> bool:
    """Whether the existing ``path`` is a folder."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def write_parquet(df: DataFrame, path: str, mode: str = "error", partition_by=None) -> None:
    """Write ``df`` as Parquet; by default an existing ``path`` is an error, never replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new output folder's path in the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet to the new ``path`` and return the stored rows; an empty table keeps its columns."""
    write_parquet(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_csv_parts(df: DataFrame, path: str) -> str:
    """Write ``df`` (already in final order) to the new folder ``path`` as CSV parts without headers, one per partition."""
    (df.write.mode("error").option("header", False).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def _joins_files(fs, path) -> bool:
    """Whether the storage can append files to another one without passing their bytes on."""
    return fs.getUri().getScheme() != "file" and fs.hasPathCapability(path, "fs.capability.paths.concat")


def join_files(spark, fs, jvm, head: bytes, parts: Sequence, joined) -> None:
    """Create the file ``joined``, in the folder of ``parts``, from ``head`` and then the parts in their order.

    HDFS moves the parts' blocks to the new file. Other storage gets a copy through a small buffer of this process.
    """
    out = fs.create(joined, False)
    try:
        out.write(bytearray(head))
        if not _joins_files(fs, joined):
            for path in parts:
                part = fs.open(path)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, COPY_BUFFER, False)
                finally:
                    part.close()
            return
    finally:
        out.close()
    if parts:
        paths = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
        for at, path in enumerate(parts):
            paths[at] = path
        fs.concat(joined, paths)


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` (already in final order) as one CSV file ``folder/file_name`` with a header.

    Spark writes the sorted partitions as separate files in parallel. They are then joined in partition order, and the
    finished file gets its name last.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    write_csv_parts(df, f"{staging}/parts")
    fs, staging_path, jvm = _fs(spark, staging)
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if fs.exists(target):
        raise FileExistsError(f"{target} already exists")
    files = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/parts")) if s.getLen() > 0]
    parts = sorted((path for path in files if path.getName().startswith("part-")), key=lambda path: int(path.getName().split("-")[1]))
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    joined = jvm.org.apache.hadoop.fs.Path(f"{staging}/parts/joined")
    join_files(spark, fs, jvm, header.getvalue().encode(), parts, joined)
    if not fs.rename(joined, target):
        raise RuntimeError(f"could not move the CSV to {target}")
    fs.delete(staging_path, True)
    return target.toString()


def mentions_csv_rows(mentions: DataFrame, order: Sequence[str]) -> DataFrame:
    """The seven-column mention table under its original headers, sorted by ``order``; missing votes are written 'N/A'."""
    ordered = mentions.orderBy(*order).withColumn("votes", F.coalesce("votes", F.lit(VOTES_NOT_AVAILABLE)))
    return ordered.select([ordered[c].alias(h) for c, h in MENTION_CSV_HEADERS.items()])


def write_mentions_csv(mentions: DataFrame, folder: str, file_name: str = "mentions.csv",
                       order: Sequence[str] = ("session_date", "source", "offset")) -> str:
    """Write the rows of ``mentions_csv_rows`` as one file."""
    return write_single_csv(mentions_csv_rows(mentions, order), folder, file_name)
