"""Round trips of the writers: the export CSV, the clean table and the extraction outputs."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plenario.plans import dashboard, extraction
from plenario.sources.sinks import MENTION_CSV_HEADERS
from plenario.sources.tables import read_roster, read_transcript_files, read_video_pages
from plenario.sources.transcripts import read_corpus_folder, transcript_scan


def test_export_writes_one_stamped_csv_in_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    clean = dashboard.load_clean(spark, folder)
    path = dashboard.write_export(clean, scratch, dt.date(2026, 7, 1))
    assert path.endswith("/mentions_20260701.csv")
    assert sorted(f for f in os.listdir(scratch) if not f.startswith(".")) == ["mentions_20260701.csv"]
    with open(os.path.join(scratch, "mentions_20260701.csv"), encoding="utf-8", newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == dashboard.EXPORT_COLUMNS
    expected = dashboard.export_view(clean).orderBy("position").collect()
    assert len(lines) - 1 == len(expected)
    for line, row in zip(lines[1:], expected):
        assert line[0] == row["session_date"].isoformat() and line[1] == row["bill_id"]
        assert line[4] == (row["votes"] or "")


def test_save_clean_round_trip(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    paths = dashboard.save_clean(spark, folder, scratch)
    stored = spark.read.parquet(paths["clean"])
    assert stored.count() == dashboard.load_clean(spark, folder).count()
    rejects = spark.read.parquet(paths["rejects"])
    assert rejects.count() == dashboard.clean_rejects(spark, folder).count()


def test_run_extraction_writes_every_output(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    paths = extraction.run_extraction(spark, read_transcript_files(spark, folder), read_video_pages(spark, folder),
                                      read_roster(spark, folder), scratch)
    written = spark.read.parquet(paths["mentions"])
    expected = extraction.mention_table(spark, folder)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
    with open(paths["mentions_csv"].replace("file:", ""), encoding="utf-8", newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == list(MENTION_CSV_HEADERS.values())
    assert len(lines) - 1 == written.count()
    dates = [line[0] for line in lines[1:]]
    assert dates == sorted(dates)
    stats = spark.read.parquet(paths["report"]).collect()[0]
    assert stats["n_mentions"] == written.count()
    quarantine = spark.read.parquet(paths["quarantine"]).count()
    assert quarantine == stats["n_unreadable"]


def test_registered_jobs_write_their_outputs(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    rows = dashboard.filtered_export(spark, folder, out_folder=f"{scratch}/export")
    with open(f"{scratch}/export/mentions_{dashboard.EXPORT_STAMP:%Y%m%d}.csv", encoding="utf-8", newline="") as fh:
        assert len(list(csv.reader(fh))) == rows.count() + 1
    mentions = extraction.extract_mentions(spark, folder, f"{scratch}/extraction")
    assert mentions.columns == extraction.MENTION_COLUMNS
    written = {"file_outcomes", "unreadable", "mentions", "extraction_stats", "files_per_date", "mentions.csv"}
    assert written <= set(os.listdir(f"{scratch}/extraction"))


def test_corpus_folder_scan(spark, scratch):
    # Made-up corpus files for the test.
    os.makedirs(os.path.join(scratch, "antigos"))
    with open(os.path.join(scratch, "video-AAAAAAAAAAA-ytranscript.txt"), "wb") as fh:
        fh.write("Sessão de 5 de maio de 2025\r\nPL 7/2025".encode())
    with open(os.path.join(scratch, "antigos", "old.txt"), "wb") as fh:
        fh.write(b"old")
    with open(os.path.join(scratch, "bad.txt"), "wb") as fh:
        fh.write(b"ol\xe1")
    files = read_corpus_folder(spark, scratch)
    assert sorted(r["path"] for r in files.collect()) == ["antigos/old.txt", "bad.txt",
                                                          "video-AAAAAAAAAAA-ytranscript.txt"]
    scan = {r["source"]: r for r in transcript_scan(files).collect()}
    assert set(scan) == {"bad.txt", "video-AAAAAAAAAAA-ytranscript.txt"}
    assert scan["video-AAAAAAAAAAA-ytranscript.txt"]["text"] == "Sessão de 5 de maio de 2025\nPL 7/2025"
    assert scan["bad.txt"]["readable"] is False
    assert files.where(F.col("path") == "bad.txt").select("n_bytes").first()[0] == 3


def test_mentions_csv_round_trip(spark, data_root, scratch):
    from plenario.sources.archive import read_mentions_csv
    from plenario.sources.sinks import write_mentions_csv

    folder = os.path.join(data_root, "sf0.01")
    table = extraction.mention_table(spark, folder)
    write_mentions_csv(table, scratch, "mentions.csv")
    assert read_mentions_csv(spark, [os.path.join(scratch, "missing.csv")]) is None
    back = read_mentions_csv(spark, [os.path.join(scratch, "missing.csv"), os.path.join(scratch, "mentions.csv")])
    got = sorted(tuple(r)[1:] for r in back.collect())
    expected = sorted((r["session_date"].isoformat(), r["bill_id"], r["author"], r["status"], r["votes"],
                       r["attendees"], r["source"]) for r in table.collect())
    assert got == expected
    order = [r["row_no"] for r in back.collect()]
    assert order == sorted(order)


def test_extraction_from_a_corpus_folder_equals_the_stored_listing(spark, data_root, scratch):
    import pyarrow.parquet as pq

    folder = os.path.join(data_root, "sf0.01")
    listing = pq.read_table(os.path.join(folder, "transcript_files.parquet")).to_pylist()
    corpus = os.path.join(scratch, "corpus")
    for row in listing:
        target = os.path.join(corpus, row["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(row["content"])
    files = read_corpus_folder(spark, corpus)
    assert sorted(r["path"] for r in files.select("path").collect()) == sorted(r["path"] for r in listing)
    pages, roster = read_video_pages(spark, folder), read_roster(spark, folder)
    from_folder = extraction.mentions_from_outcomes(extraction.file_outcomes(transcript_scan(files), pages, roster))
    from_table = extraction.mention_table(spark, folder)
    assert sorted(map(tuple, from_folder.select(from_table.columns).collect())) == \
        sorted(map(tuple, from_table.collect()))


def test_ordered_parts_are_numbered_like_one_file(spark, scratch):
    from plenario.sources import sinks
    from plenario.sources.archive import read_mentions_csv

    # Made-up values with line breaks, quotes and edge spaces, over parts of very different sizes.
    values = [(i, f'a "{i}",\nb', " x ", None, "é", "", f"{i}\r\n") for i in range(300)]
    rows = spark.createDataFrame(values, "session_date int, bill_id string, author string, status string, votes string, attendees string, source string")
    ordered = sinks.mentions_csv_rows(rows.withColumn("row", F.pow("session_date", F.lit(2))).repartitionByRange(7, "row"), ["session_date"])
    parts = sinks.write_csv_parts(ordered.repartitionByRange(9, F.pow("Data Sessão", F.lit(3))).sortWithinPartitions(F.col("Data Sessão")), f"{scratch}/parts")
    assert len([name for name in os.listdir(parts) if name.startswith("part-")]) > 3
    single = read_mentions_csv(spark, [sinks.write_single_csv(ordered, f"{scratch}/one", "mentions.csv")])
    found = read_mentions_csv(spark, [f"{scratch}/missing", parts]).orderBy("row_no").collect()
    assert [r.row_no for r in found] == list(range(300)) and found == single.orderBy("row_no").collect()


def test_storage_that_joins_files_gets_no_copy(spark, scratch):
    from plenario.sources import sinks

    class Storage:
        """Stands in for storage that joins files itself."""

        def __init__(self, scheme):
            self.scheme, self.joined, self.opened, self.head = scheme, [], [], b""

        def getUri(self):
            return self

        def getScheme(self):
            return self.scheme

        def hasPathCapability(self, path, name):
            return name == "fs.capability.paths.concat"

        def create(self, path, overwrite):
            return self

        def write(self, data):
            self.head += bytes(data)

        def close(self):
            pass

        def open(self, path):
            self.opened.append(path.getName())
            raise InterruptedError

        def concat(self, target, paths):
            self.joined = [path.getName() for path in paths]

    jvm = spark.sparkContext._jvm
    parts = [jvm.org.apache.hadoop.fs.Path(f"/x/part-{i}") for i in range(3)]
    storage = Storage("hdfs")
    sinks.join_files(spark, storage, jvm, b"head", parts, "joined")
    assert (storage.head, storage.joined, storage.opened) == (b"head", ["part-0", "part-1", "part-2"], [])
    local = Storage("file")
    with pytest.raises(InterruptedError):
        sinks.join_files(spark, local, jvm, b"head", parts, "joined")
    assert local.opened == ["part-0"] and not local.joined


def test_scan_sets_unreadable_paths_apart(spark, data_root, scratch):
    scan = extraction.transcript_scan(spark, os.path.join(data_root, "sf0.01"), scratch)
    stored = {r.source for r in spark.read.parquet(f"{scratch}/unreadable").collect()}
    assert stored and stored == {r.source for r in scan.where("not readable").collect()}
