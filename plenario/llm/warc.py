"""WARC archives of web captures: written from a table, read back as records, and assembled into one row per capture.

A capture is up to three records: the response (or a revisit that refers to an earlier response with the same payload), its
request and its metadata. The latter two name the response in WARC-Concurrent-To.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.llm.shared import shared_folder

VERSION = "WARC/1.0\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = (
    "record_id string, type string, target_uri string, captured_at string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes long, fields map<string,string>, payload binary"
)


def base32_digest(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32, as WARC headers carry it."""
    digits = [F.lpad(F.conv(F.substring(sha1, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(*parts: Column) -> Column:
    code = F.md5(F.to_json(F.struct(*parts)).cast("binary"))
    groups = [F.substring(code, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _record(block: Column, **headers: Column | str) -> Column:
    """A whole record but for its last line end; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.lit(VERSION), *(F.coalesce(line, F.lit("")) for line in lines), length, block, F.lit("\r\n"))


def write_captures(pages: DataFrame, path: str, captured_at: str, least_revisit_bytes: int = 0, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write each page as request, response and metadata records into gzipped archives under `path`.

    Of pages with equal payloads of at least `least_revisit_bytes`, the one with the largest key is a response and the others
    are revisits without payload that refer to it; rows that tie for the largest key are all responses. Shorter payloads are
    always written out. A null payload is empty; a null key or URL leaves its header or field out. Line ends within a URL
    are percent-encoded. Each row is a capture of its own, also where rows repeat each other: rows are told apart by their place
    in `pages`, which should be a stored table. An empty table gives empty archives. Other columns are left out.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    link = F.replace(F.replace(F.col(url).cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(key).alias("key"), link.alias("uri"), body.alias("body"), F.sha1(body.cast("binary")).alias("sha1"), F.monotonically_increasing_id().alias("place"))
    rows = rows.withColumn("digest", base32_digest(F.col("sha1"))).drop("sha1")
    repeated = rows.where(F.octet_length("body") >= least_revisit_bytes).groupBy("digest")
    repeated = repeated.agg(F.count("*").alias("copies"), F.max(F.struct("key", "uri", "place")).alias("original")).where("copies > 1")
    rows = rows.join(repeated.drop("copies"), "digest", "left")

    revisit = (F.col("original.key") > F.col("key")) | (F.col("original.key").isNotNull() & F.col("key").isNull())
    revisit = F.coalesce(revisit, F.lit(False)) & (F.octet_length("body") >= least_revisit_bytes)
    own = _record_id(F.col("key"), F.col("uri"), F.col("place"), F.col("digest"))
    rows = rows.withColumns({"revisit": revisit, "id": own, "original_id": _record_id(*(F.col(f"original.{name}").alias(name) for name in ("key", "uri", "place")), F.col("digest"))})
    common = {"WARC_Date": captured_at, "WARC_Target_URI": F.col("uri")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.octet_length("body").cast("string"), F.lit("\r\n\r\n"))
    response = _record(
        F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("body"))),
        WARC_Type=F.when(F.col("revisit"), "revisit").otherwise("response"), WARC_Record_ID=F.col("id"), **common,
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")), WARC_Profile=F.when(F.col("revisit"), SAME_PAYLOAD),
        WARC_Refers_To=F.when(F.col("revisit"), F.col("original_id")), Content_Type="application/http; msgtype=response",
    )
    request = _record(
        F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")), WARC_Type="request",
        WARC_Record_ID=_record_id(F.lit("request").alias("kind"), F.col("id")), **common, WARC_Concurrent_To=F.col("id"),
        Content_Type="application/http; msgtype=request",
    )
    metadata = _record(
        F.coalesce(F.concat(F.lit("page_id: "), F.col("key").cast("string"), F.lit("\r\n")), F.lit("")), WARC_Type="metadata",
        WARC_Record_ID=_record_id(F.lit("metadata").alias("kind"), F.col("id")), **common, WARC_Concurrent_To=F.col("id"),
        Content_Type="application/warc-fields",
    )
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in lines.split(b"\r\n") if b":" in line)
    return {name.decode("utf-8", "replace").strip().lower(): value.decode("utf-8", "replace").strip() for name, value in pairs}


def _parse(text: bytes) -> tuple | None:
    """A record without its version line, or None while it is incomplete."""
    head, found, rest = text.partition(b"\r\n\r\n")
    headers = _fields(head)
    length = int(headers.get("content-length", 0))
    if not found or len(rest) < length:
        return None
    block, kind = rest[:length], headers.get("warc-type")
    fields, payload = {}, block
    if "application/http" in headers.get("content-type", ""):
        start, _, payload = block.partition(b"\r\n\r\n")
        fields = _fields(start)
    elif "warc-fields" in headers.get("content-type", ""):
        fields, payload = _fields(block), b""
    size = int(fields.get("content-length", 0)) if kind == "revisit" else len(payload)
    names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-concurrent-to", "warc-refers-to")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return (*map(headers.get, names), digest, size, list(fields.items()), payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under `path`, streamed from each file in order.

    A payload may hold the version line that starts records; Content-Length tells where it ends. A record that stays
    incomplete raises an error. `payload` is the block without HTTP headers; `payload_bytes` of a revisit is the length that
    its HTTP headers give.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            records = []
            for piece in batch.column(0):
                piece = piece.as_py()
                text = piece if waiting is None else waiting + VERSION.encode() + piece
                if not text:
                    continue
                record = _parse(text)
                waiting = text if record is None else None
                if record is not None:
                    records.append(record)
            columns = zip(*records) if records else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)
        if waiting is not None:
            raise ValueError(f"incomplete record: {waiting[:200]!r}")

    text = pa.string()
    schema = pa.schema([
        *((name, text) for name in ("record_id", "type", "target_uri", "captured_at", "concurrent_to", "refers_to", "payload_digest")),
        ("payload_bytes", pa.int64()), ("fields", pa.map_(text, text)), ("payload", pa.binary()),
    ])
    pieces = spark.read.option("lineSep", VERSION).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: `capture_id`, then `response`, `request` and `metadata` with all other columns of a record.

    Requests and metadata join the response that their concurrent-to identifier names. Where one is missing, its column is
    null. Of records that repeat an identifier and kind, one stays.
    """
    main = F.col("type").isin("response", "revisit")
    content = F.struct(*records.columns)
    capture = F.when(main, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id"))
    kinds = {"response": main, "request": F.col("type") == "request", "metadata": F.col("type") == "metadata"}
    parts = [F.first(F.when(test, content), ignorenulls=True).alias(name) for name, test in kinds.items()]
    return records.groupBy(capture.alias("capture_id")).agg(*parts)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every stored page, read the archives back and report each page's record.

    The stored pages have no capture time, so the archives carry the start of the epoch. They stay in a new folder below the
    shared checkpoint folder.
    """
    path = f"{shared_folder(spark)}/warc-{uuid.uuid4()}"
    write_captures(spark.read.parquet(f"{folder}/pages.parquet"), path, "1970-01-01T00:00:00Z")
    records = read_records(spark, path)
    records = records.withColumn("sha1", F.when(F.col("type") == "response", F.sha1("payload")))
    records = records.withColumn("payload_digest", F.coalesce(base32_digest(F.col("sha1")), "payload_digest"))
    captures = assemble_captures(records.drop("payload", "sha1"))
    page = F.col("metadata.fields")["page_id"].cast("long")
    captures = captures.select("capture_id", page.alias("page_id"), "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("original")).checkpoint()
    revisits = captures.where("record_type = 'revisit'")
    originals = captures.where("record_type = 'response'").select(F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    found = revisits.join(originals, "original", "left").select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    return found.unionByName(captures.where("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to")))
