"""Web archives written and read back, and the corpus pipeline. All pages here are made up."""

import base64
import hashlib

import corpus_pipeline
from plenario.llm import warc


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_archive_round_trip(spark, scratch):
    tricky = "é WARC/1.0\r\nWARC-Type: response\r\n\r\nWARC/1.0\r\nWARC/1.0\r\n"
    pages = [(1, "http://a", "same"), (2, "http://b\r\nX: y", "same"), (3, None, None), (5, "http://c", tricky)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_captures(frame, f"{scratch}/archives", "2020-01-01T00:00:00Z")
    rows = warc.assemble_captures(warc.read_records(spark, f"{scratch}/archives")).collect()
    found = {int(r.metadata.fields["page_id"]): r for r in rows}
    assert {k: r.response.type for k, r in found.items()} == {1: "revisit", 2: "response", 3: "response", 5: "response"}
    assert found[1].response.refers_to == found[2].capture_id and found[1].response.payload_bytes == 4
    assert bytes(found[5].response.payload).decode() == tricky and bytes(found[3].response.payload) == b""
    assert all(r.request is not None and r.response.payload_digest == digest(dict((p[0], p[2] or "") for p in pages)[k]) for k, r in found.items())


def test_stages_keep_document_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before
