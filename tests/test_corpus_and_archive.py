"""Corpus reports and archive upkeep: rows worked out by hand, and agreement with the extraction's own tables.

All names and transcript text below are made up for the tests.
"""

import csv
import datetime as dt
import os
from collections import Counter

import pytest

from plenario.config import STATUS_APPROVED, STATUS_REJECTED, STATUS_UNKNOWN
from plenario.operators import dating, history, reports
from plenario.operators.mentions import with_matches
from plenario.operators.ordering import position_within, with_previous
from plenario.plans import archive_upkeep, corpus_reports, dashboard, extraction
from plenario.sources.archive import read_mentions_csv
from plenario.sources.sinks import MENTION_CSV_HEADERS, write_mentions_csv
from plenario.sources.transcripts import transcript_scan

CLEAN = ("row_id long, session_date date, bill_id string, author string, status string, votes string, attendees string, "
         "source string, year int, month int, month_name string, quarter int")
ARCHIVE = "row_id long, session_date date, bill_id string, author string, status string, votes string, attendees string, source string"
PAGES = "video_id string, status_code int, fetched_at timestamp_ntz, html string"
DAY = dt.date(2025, 3, 4)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def clean_rows(spark, rows):
    """Clean rows from (row_id, date, bill, author, status)."""
    return spark.createDataFrame([(i, d, b, a, s, None, None, "x.txt", d.year, d.month, "", 1) for i, d, b, a, s in rows], CLEAN)


def files(spark, items):
    rows = [(path, len(data), dt.datetime(2025, 1, day), bytearray(data)) for path, day, data in items]
    return spark.createDataFrame(rows, "path string, n_bytes long, modified_at timestamp_ntz, content binary")


def test_positions_and_neighbours_of_a_group_that_holds_most_rows(spark):
    # Row numbers far apart put one group's rows into several buckets.
    rows = [("hot" if i % 10 else "cold", i % 3, i * 1_000_003) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k int, row_id long").repartition(7)
    expected, before = {}, {}
    for g in ("hot", "cold"):
        last = None
        for n, (_, k, r) in enumerate(sorted((g_, k, r) for g_, k, r in rows if g_ == g), 1):
            expected[r], before[r], last = n, last, r
    got = position_within(df, ["g"], ["k", "row_id"]).collect()
    assert {r["row_id"]: r["position"] for r in got} == expected and len(got) == len(rows)
    linked = with_previous(df, ["g"], ["k", "row_id"], ["row_id"]).collect()
    assert {r["row_id"]: r["previous"] and r["previous"]["row_id"] for r in linked} == before


def test_status_transitions(spark):
    d = [dt.date(2025, 1, n) for n in (1, 2, 5)]
    view = clean_rows(spark, [(1, d[0], "1/2025", "A", "x"), (2, d[1], "1/2025", "A", "y"), (3, d[1], "1/2025", "A", "y"),
                              (4, d[2], "1/2025", "A", "x"), (5, d[0], "2/2025", "A", "x"), (6, d[2], "2/2025", "A", "y")])
    got = {(r["from_status"], r["to_status"]): (r["n"], r["n_bills"], r["mean_days"]) for r in history.status_transitions(view).collect()}
    assert got == {("x", "y"): (2, 2, 2.5), ("y", "x"): (1, 1, 3.0)}


def test_reports_on_an_empty_selection_are_empty(spark):
    assert reports.selection_report(clean_rows(spark, [(1, DAY, "1/2025", "A", "x")]).where("row_id > 1")).count() == 0


def test_spelling_repair(spark):
    roster = spark.createDataFrame([("Ana Lira", 2, ["ana", "Lira"]), ("Élio Sá", 1, ["LIRA", "élio"])], "member string, member_rank int, aliases array<string>")
    view = clean_rows(spark, [(1, DAY, "007/2025", "ANA", "x"), (2, DAY, "000/2025", "lira", "x"), (3, DAY, "7/2025 ", "Ana Lira", "x"),
                              (4, DAY, "nan", "nan", "x"), (5, DAY, "0A/2025", "elio", "x"), (6, DAY, "70/2025", "ÉLIO", "x")])
    once = archive_upkeep.canonical_spelling(view, roster)
    assert {r["row_id"]: (r["bill_id"], r["author"], r["is_member"]) for r in once.collect()} == {
        1: ("7/2025", "Ana Lira", True), 2: ("0/2025", "Élio Sá", True), 3: ("7/2025 ", "Ana Lira", True),
        4: ("nan", "nan", False), 5: ("0A/2025", "elio", False), 6: ("70/2025", "Élio Sá", True)}
    again = archive_upkeep.canonical_spelling(once.drop("is_member"), roster)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_saved_mentions_survive_difficult_values(spark, scratch):
    # Made-up values with separators, quotes, line ends and outer white space.
    values = ["a,b", 'say "x"', "two\nlines", "cr\r\nlf", " padded ", "acção ", "back\\slash", '"', None]
    rows = [(i, DAY - dt.timedelta(days=i % 3), f"{i}/2025", v or "A", v or "x", None if i % 2 else "3", v, "s.txt") for i, v in enumerate(values)]
    path = write_mentions_csv(spark.createDataFrame(rows, ARCHIVE).repartition(5), scratch, order=("session_date", "row_id"))
    back = read_mentions_csv(spark, [path]).orderBy("row_no").collect()
    rows.sort(key=lambda r: (r[1], r[0]))
    assert [tuple(r)[1:] for r in back] == [(r[1].isoformat(), *r[2:5], r[5] or "N/A", *r[6:]) for r in rows]
    assert [name for name in os.listdir(scratch) if not name.startswith(".")] == ["mentions.csv"]


def test_mentions_sink_returns_the_file_in_order(spark, folder, scratch):
    got = archive_upkeep.mentions_sink(spark, folder, scratch).orderBy("position").collect()
    table = sorted(dashboard.load_dedup(spark, folder).collect(), key=lambda r: (r["session_date"], r["row_id"]))
    assert [r["position"] for r in got] == list(range(1, len(table) + 1))
    assert [tuple(r)[1:] for r in got] == [
        (r["session_date"].isoformat(), r["bill_id"] or None, r["author"] or None, r["status"] or None, r["votes"] or "N/A", r["attendees"], r["source"])
        for r in table]


def test_comparison_and_merge_of_archives(spark):
    stored = spark.createDataFrame([
        (1, DAY, "1/2025", "A", "x", None, None, "s"), (2, DAY, "2/2025", "A", "x", None, "p", "s"),
        (3, DAY, "3/2025", "A", "x", "4", None, "s"), (4, DAY, "1/2025", "A", "x", None, None, None)], ARCHIVE)
    fresh = spark.createDataFrame([
        (1, DAY, "1/2025", "A", "x", "N/A", None, "s"), (2, DAY, "2/2025", "B", "x", "N/A", None, "s"),
        (3, DAY, "03/2025", "A", "x", "N/A", None, "s")], ARCHIVE)
    drift = archive_upkeep.compare_archives(stored.where("source IS NOT NULL"), fresh).collect()
    assert {r["bill_id"]: (r["change"], r["differs"]) for r in drift} == {
        "1/2025": ("same", []), "2/2025": ("changed", ["author", "attendees"]), "3/2025": ("missing", []), "03/2025": ("added", [])}
    merged = archive_upkeep.merge_archives(stored, fresh)
    assert {(r["source"], r["bill_id"]): (r["author"], r["votes"], r["attendees"], r["origin"]) for r in merged.collect()} == {
        ("s", "1/2025"): ("A", "N/A", None, "extracted"), ("s", "2/2025"): ("B", "N/A", None, "extracted"),
        ("s", "03/2025"): ("A", "N/A", None, "extracted"), ("s", "3/2025"): ("A", "4", None, "archive"),
        (None, "1/2025"): ("A", "N/A", None, "archive")}


def test_refreshed_archive_is_written_in_date_order(spark, folder, scratch):
    merged = archive_upkeep.refresh_archive(spark, folder, scratch)
    with open(os.path.join(scratch, "mentions.csv"), encoding="utf-8", newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == list(MENTION_CSV_HEADERS.values()) and len(lines) - 1 == merged.count()
    assert [line[0] for line in lines[1:]] == sorted(line[0] for line in lines[1:])
    extracted = extraction.mention_table(spark, folder).count()
    assert merged.where("origin = 'extracted'").count() == extracted


def test_copies_belong_to_the_earliest_file(spark):
    listing = files(spark, [("b.txt", 2, b"same"), ("a.txt", 2, b"same"), ("c.txt", 3, b"same"), ("d.txt", 1, b"same\n"),
                            ("old/e.txt", 1, b"same"), ("f.txt", 1, b""), ("g.txt", 1, b""), ("h.srt", 1, b"same")])
    assert sorted(map(tuple, corpus_reports.copies(listing).collect())) == [("b.txt", "a.txt"), ("c.txt", "a.txt")]


def test_extraction_log_agrees_with_the_run_report(spark, folder):
    log = corpus_reports.extraction_log(spark, folder).collect()
    stats = extraction.extraction_stats(spark, folder).first()
    outcomes = Counter(r["outcome"] for r in log)
    assert len(log) == stats["n_files"]
    assert [outcomes[k] for k in ("unreadable", "undated", "processed")] == [stats["n_unreadable"], stats["n_undated"], stats["n_processed"]]
    assert sum(r["n_mentions"] for r in log) == stats["n_mentions"] and sum(r["n_no_author"] for r in log) == stats["n_no_author"]


def test_corpus_listing_agrees_with_the_inventory(spark, folder):
    listing = corpus_reports.corpus_listing(spark, folder).collect()
    total = extraction.corpus_inventory(spark, folder).first()
    assert (len(listing), sum(r["is_txt"] for r in listing), sum(r["n_bytes"] for r in listing if r["is_txt"])) == tuple(total)


def test_session_digest(spark):
    outcomes = spark.createDataFrame([
        (DAY, ["Bia", "Ana"], [("9/2025", "A", STATUS_APPROVED), ("10/2025", "A", STATUS_UNKNOWN), ("8/2025", None, STATUS_APPROVED)]),
        (DAY, ["Caio"], [("9/2025", "A", STATUS_REJECTED)]), (dt.date(2025, 3, 5), [], []), (None, ["Ana"], [])],
        "session_date date, attendees array<string>, mentions array<struct<bill_id:string,author:string,status:string>>")
    roster = spark.createDataFrame([("Ana", 3), ("Bia", 1), ("Caio", 2)], "member string, member_rank int")
    assert sorted(map(tuple, corpus_reports.digest_sessions(outcomes, roster).collect())) == [
        (DAY, 2, ["Bia", "Caio", "Ana"], ["10/2025", "9/2025"], ["9/2025"], ["9/2025"]), (dt.date(2025, 3, 5), 1, [], [], [], [])]


def test_title_fetch_list(spark):
    features = spark.createDataFrame([("a", None, "v1"), ("b", None, "v1"), ("c", DAY, "v2"), ("d", None, "v3"), ("e", None, "v4"), ("f", None, None)],
                                     "source string, body_date date, video_id string")
    t = [dt.datetime(2025, 1, n) for n in (1, 2)]
    pages = spark.createDataFrame([("v1", 404, t[0], None), ("v1", 404, t[0], None), ("v1", 500, t[1], "x"), ("v4", 200, t[0], '{"title":"known"}')], PAGES)
    assert sorted(map(tuple, dating.title_fetch_list(features, pages).collect())) == [("v1", 2, 2, t[1], 500), ("v3", 1, 0, None, None)]


def test_title_fetch_list_agrees_with_the_title_lookup(spark, folder):
    needed = Counter(r["video_id"] for r in extraction.title_lookup(spark, folder).where("title IS NULL").collect())
    assert {r["video_id"]: r["n_files"] for r in corpus_reports.title_fetch_list(spark, folder).collect()} == needed


def test_phrase_search(spark):
    text = "\U0001f600 Transporte\n ESCOLAR e transporte escolares. Transporte, escolar"
    scan = transcript_scan(files(spark, [("a.txt", 1, text.encode()), ("b.txt", 1, b"4 de mar\xc3\xa7o de 2025: transporte escolar"), ("c.txt", 1, b"\xff")]))
    pages = spark.createDataFrame([], PAGES)
    got = corpus_reports.search_transcripts(scan, pages, "transporte escolar").collect()
    assert sorted((r["source"], r["offset"], r["session_date"], r["context"]) for r in got) == [
        ("a.txt", text.index("Transporte"), None, text), ("a.txt", text.index("transporte"), None, text),
        ("b.txt", 20, DAY, "4 de março de 2025: transporte escolar")]
    assert corpus_reports.search_transcripts(scan, pages, " ").count() == 0


def test_matches_of_a_long_text_keep_their_offsets(spark):
    text = "ab" * 500 + "é" + "ab" * 500
    hits = with_matches(spark.createDataFrame([(text,)], "text string"), "ab").first()["matches"]
    assert [text[h["offset"]:h["offset"] + 2] for h in hits] == ["ab"] * 1000
