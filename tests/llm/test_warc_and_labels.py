"""Odd tables of pages and labels. All pages and labels here are made up."""

import base64
import collections
import hashlib
import random

import pytest

from plenario.llm import quality, warc
from tests.llm.test_text_operators import sentence, table

PAGES = "page_id long, url string, html string, type string, digest int"


def captures(spark, folder, pages, **options):
    warc.write_captures(spark.createDataFrame([(*page, "x", 1) for page in pages], PAGES).repartition(3).cache(), folder, "2020-01-01T00:00:00Z", **options)
    return warc.assemble_captures(warc.read_records(spark, folder)).collect()


@pytest.mark.parametrize("least", [0, 3])
def test_every_page_is_a_capture_of_its_own(spark, scratch, least):
    pick = random.Random(least)
    pages = [(pick.choice([None, *range(12)]), pick.choice([None, "http://a", "http://b"]), pick.choice([None, "", "é", "same", "other page"])) for _ in range(120)]
    largest = collections.defaultdict(lambda: -1)
    for key, _, html in pages:
        largest[html or ""] = max(largest[html or ""], -1 if key is None else key)
    expected = collections.Counter()
    for key, url, html in pages:
        text = html or ""
        revisit = len(text.encode()) >= least and (-1 if key is None else key) < largest[text]
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        expected[key, url, "revisit" if revisit else "response", digest, largest[text] if revisit else None] += 1
    rows = captures(spark, f"{scratch}/archives", pages, least_revisit_bytes=least)
    owner = {r.capture_id: r.metadata.fields.get("page_id") for r in rows}
    found = collections.Counter()
    for r in rows:
        key, refers = r.metadata.fields.get("page_id"), r.response.refers_to
        found[key and int(key), r.response.target_uri, r.response.type, r.response.payload_digest, refers and int(owner[refers])] += 1
        assert r.request is not None
    assert found == expected and len(rows) == len(pages) == len(owner)


def test_no_pages(spark, scratch):
    assert captures(spark, f"{scratch}/archives", []) == []


def test_scores_without_both_classes(spark):
    docs = table(spark, [(1, "a"), (2, None), (3, sentence(1)), (None, "b")])
    for labels, share in (([], 1 / 2), ([(1, 1), (3, 1)], 3 / 4), ([(2, 0), (None, 1), (3, None)], 1 / 3)):
        network = quality.train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [round(r.score, 6) for r in quality.score_quality(docs, network).collect()] == [round(share, 6)] * 4


def test_network_tells_repeated_and_odd_rows_apart(spark):
    texts = [(i, sentence(i, 80) if i % 2 else sentence(i, 80).replace(" ", "## ")) for i in range(200)]
    docs = table(spark, [*texts, *texts[:50], (None, "a"), (1000, "x" * 3_000_000)])
    labels = spark.createDataFrame([*((i, i % 2) for i in range(150)), (1000, 1), (None, 0), (7, None)], "doc_id long, quality int")
    network = quality.train_quality(docs, labels)
    held = [r for r in quality.score_quality(docs, network).collect() if r.doc_id is not None and 150 <= r.doc_id < 200]
    assert sum((r.score > 0.5) == bool(r.doc_id % 2) for r in held) >= 48
