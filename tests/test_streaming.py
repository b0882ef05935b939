"""Streaming jobs on small made-up archive rows: restarts, a replayed batch and late rows.

The rows below are made up for the test.
"""

import datetime as dt
import glob
import os
import time

from plenario.operators import cleaning, dedup, reports
from plenario.streaming import archive_stream, incremental
from tests.compare import assert_same_rows

SCHEMA = ("row_no long, session_date string, bill_id string, author string, status string, votes string, "
          "attendees string, source string")

CHUNKS = [
    [(1, "2025-03-01", "1/2025", "Ana", "Aprovado", "N/A", "Ana", "a.txt"),
     (2, "2025-03-01", "1/2025", "Zé", "Rejeitado", "N/A", "Ana", "a.txt"),
     (3, "2025-03-02", "2/2025", "Ana", "Em Discussão", None, None, None)],
    [(4, "2025-03-02", "2/2025", "Zé", "x", None, None, None),
     (5, "2024-01-05", "3/2025", "Zé", "Aprovado", None, None, "b.txt"),
     (6, "bad", "4/2025", "Zé", "Aprovado", None, None, "b.txt")],
    [(7, "2025-03-03", "1/2025", "Ana", "x", None, None, "a.txt"),
     (8, "2024-01-06", "5/2025", " Ana ", "Aprovado", None, None, "b.txt")],
    [(9, "2024-01-07", "5/2025", "Ana", "x", None, None, "b.txt"),
     (10, "2025-03-04", "6/2025", "Ana", "x", None, None, "c.txt")],
]


def land(spark, landing, staging, i, chunks=CHUNKS):
    df = spark.createDataFrame(chunks[i], SCHEMA).coalesce(1)
    df.write.mode("error").parquet(f"{staging}/chunk-{i}")
    os.makedirs(landing, exist_ok=True)
    for path in glob.glob(f"{staging}/chunk-{i}/part-*.parquet"):
        os.rename(path, f"{landing}/chunk-{i}.parquet")
    time.sleep(0.05)


def finish(spark, query):
    query.awaitTermination()
    deadline = time.time() + 30
    while spark.streams.active and time.time() < deadline:
        time.sleep(0.1)


def expected_rows(spark, upto):
    rows = [r for chunk in CHUNKS[:upto] for r in chunk]
    return cleaning.clean_mentions(spark.createDataFrame(rows, SCHEMA))


def test_dedup_and_monthly_counts_survive_restart_and_replay(spark, scratch):
    landing, staging = f"{scratch}/landing", f"{scratch}/staging"

    def run_dedup():
        stream = archive_stream.read_archive_stream(spark, landing, files_per_batch=1)
        finish(spark, archive_stream.run_mention_dedup(stream, f"{scratch}/dedup", f"{scratch}/ckpt-dedup"))

    def run_months():
        stream = archive_stream.read_archive_stream(spark, landing, files_per_batch=1)
        finish(spark, archive_stream.run_monthly_counts(stream, f"{scratch}/months", f"{scratch}/ckpt-months"))

    for i in (0, 1):
        land(spark, landing, staging, i)
    run_dedup()
    run_months()
    for i in (2, 3):
        land(spark, landing, staging, i)
    run_dedup()
    run_months()
    # A crash after the last batch's write but before its commit: the restart replays that batch.
    commits = sorted(glob.glob(f"{scratch}/ckpt-dedup/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    checksum = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    run_dedup()

    schema = archive_stream.first_rows_stream(archive_stream.read_archive_stream(spark, landing)).schema
    stored = archive_stream.stored_first_rows(spark, f"{scratch}/dedup", schema)
    want = dedup.dedup_clean(expected_rows(spark, 4))
    assert_same_rows([tuple(r) for r in stored.select(want.columns).collect()],
                     [tuple(r) for r in want.collect()], "stream dedup")
    month_schema = archive_stream.monthly_counts_stream(archive_stream.read_archive_stream(spark, landing)).schema
    months = archive_stream.latest_snapshot(spark, f"{scratch}/months", month_schema)
    assert_same_rows([tuple(r) for r in months.collect()],
                     [tuple(r) for r in reports.monthly_counts(expected_rows(spark, 4)).collect()], "monthly")


def test_dedup_keeps_new_keys_of_a_late_file(spark, scratch):
    def row(row_no, bill):
        return (row_no, "2025-03-01", bill, "Ana", "x", None, None, "a.txt")

    chunks = [[row(1, "1/2025"), row(9, "9/2025")], [row(5, "5/2025"), row(4, "9/2025")]]
    landing = f"{scratch}/landing"
    for i in (0, 1):
        land(spark, landing, f"{scratch}/staging", i, chunks)
        stream = archive_stream.read_archive_stream(spark, landing, files_per_batch=1)
        finish(spark, archive_stream.run_mention_dedup(stream, f"{scratch}/dedup", f"{scratch}/ckpt"))
    schema = archive_stream.first_rows_stream(archive_stream.read_archive_stream(spark, landing)).schema
    stored = archive_stream.stored_first_rows(spark, f"{scratch}/dedup", schema)
    assert sorted(r["row_id"] for r in stored.collect()) == [1, 5, 9]


def test_increments_read_new_files_only_and_report_committed_runs(spark, scratch):
    def landed(day):
        return dt.datetime(2025, 6, day)

    # Made-up transcripts for the test.
    texts = [(f"s{day}.txt", landed(day), f"Sessão de {day} de maio de 2025. PL {day}/2025 de autoria do vereador Zé")
             for day in (1, 2, 3)]
    stored = f"{scratch}/files"
    spark.createDataFrame([(p, len(t), at, bytearray(t.encode())) for p, at, t in texts],
                          "path string, n_bytes long, modified_at timestamp_ntz, content binary").write.parquet(stored)
    files = spark.read.parquet(stored)
    pages = spark.createDataFrame([], "video_id string, status_code int, fetched_at timestamp_ntz, html string")
    roster = spark.createDataFrame([("Zé Brito", 1, ["Zé"])], "member string, member_rank int, aliases array<string>")
    state = f"{scratch}/state"

    def run(day, **options):
        return incremental.run_increment(spark, files, pages, roster, state, landed(day), **options)

    first = run(1)
    run(2, stop_before_commit=True)
    assert sorted(r["path"] for r in incremental.pending_files(spark, files, state, landed(3)).collect()) == \
        ["s2.txt", "s3.txt"]
    plan = incremental.pending_files(spark, files, state, landed(3))._jdf.queryExecution().toString()
    assert "GreaterThan(modified_at," in plan
    second, third, empty = run(2), run(3), run(3)
    report = {r["run_id"]: r["n_files"] for r in incremental.run_report(spark, state).collect()}
    assert report == {first: 1, second: 1, third: 1, empty: 0}
    assert sorted(r["bill_id"] for r in incremental.stored_mentions(spark, state).collect()) == \
        ["1/2025", "2/2025", "3/2025"]
