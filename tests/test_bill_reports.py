"""Reports on bills, speeches and keywords against plain Python over the stored tables.

The dates, titles and bill references that the reports start from have tests of their own, so they are taken from their jobs.
"""

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest
import regex

from plenario.operators import bills
from plenario.plans import dashboard, extraction
from plenario.sources.tables import read_archive
from plenario.streaming import archive_stream, bill_alerts

UNKNOWN = ("Não identificado", "nan")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.source: r.text for r in extraction.transcript_scan(spark, folder).where("readable").collect()}


@pytest.fixture(scope="module")
def clean(spark, folder):
    return dashboard.load_clean(spark, folder).orderBy("row_id").collect()


def canonical(bill):
    return regex.sub(r"^0+(?=[0-9]+/[0-9]+\Z)", "", bill)


def subjects(spark, folder, texts):
    found = defaultdict(list)
    for row in extraction.bill_mentions(spark, folder).collect():
        found[row.source].append((row.offset, row.bill_id))
    stated = defaultdict(Counter)
    for source, mentions in found.items():
        mentions.sort()
        for (start, bill), (end, _) in zip(mentions, [*mentions[1:], (10**9, None)]):
            hit = regex.search(r"(?i)dispõe\s+sobre\s+([^.;]*)", texts[source][start : min(end, start + 500)])
            subject = " ".join(hit[1].lower().split()) if hit else ""
            if subject:
                stated[canonical(bill)][subject] += 1
    return {bill: (*min((-n, s) for s, n in counts.items())[::-1], len(counts)) for bill, counts in stated.items()}


def test_backlog_of_quiet_months(spark):
    rows = [(1, dt.date(2024, 1, 31), "007/2024", "a"), (2, dt.date(2024, 4, 2), "7/2024", "b"), (3, dt.date(2024, 4, 1), "8/2024", "b"), (4, dt.date(2024, 6, 1), "nan", "a")]
    found = bills.status_backlog(spark.createDataFrame(rows, "row_id long, session_date date, bill_id string, status string")).collect()
    assert {(r.month_start.month, r.status, r.n_bills) for r in found} == {(1, "a", 1), (2, "a", 1), (3, "a", 1), (4, "b", 2)}


def test_status_alerts_across_restarts(spark, folder, clean):
    base = tempfile.mkdtemp(prefix="plenario-alerts-")
    archive = read_archive(spark, folder)
    last = archive.selectExpr("max(row_no)").first()[0]
    for start, end in ((0, last // 5), (last // 5, last // 2), (last // 2, last + 1)):
        archive.where(f"row_no >= {start} and row_no < {end}").repartition(3).write.mode("append").parquet(f"{base}/landing")
        stream = archive_stream.read_archive_stream(spark, f"{base}/landing")
        bill_alerts.run_status_alerts(stream, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    current, expected = {}, []
    for r in clean:
        bill = canonical(r.bill_id)
        if bill == "nan" or r.status in UNKNOWN or bill in current and r.session_date < current[bill][0]:
            continue
        if bill not in current or current[bill][1] != r.status:
            expected.append((r.row_id, bill, r.session_date, current.get(bill, (None, None))[1], r.status))
        current[bill] = r.session_date, r.status
    found = [tuple(r) for r in spark.read.schema(bill_alerts.ALERT).parquet(f"{base}/alerts").collect()]
    assert sorted(found, key=lambda r: r[0]) == expected
