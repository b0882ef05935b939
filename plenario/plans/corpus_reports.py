"""Reports over the transcript corpus: its files, their copies, the extraction's log, session digests and phrase search.

Each job takes ``(spark, folder)`` and goes over the contents once for the extraction; only small rows per file are
joined and grouped afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.config import STATUS_APPROVED, STATUS_REJECTED, ExtractionRules
from plenario.functions.dates import body_date
from plenario.functions.text import WHITE_SPACE_CLASS, inline_rows, java_quote
from plenario.operators import dating
from plenario.operators.mentions import with_matches
from plenario.plans.extraction import dating_features, corpus_outcomes
from plenario.sources.tables import read_roster, read_transcript_files, read_video_pages
from plenario.sources.transcripts import is_top_level_txt, transcript_scan

SEARCH_PHRASE = "transporte escolar"


def _n_mentions(with_author: bool = True) -> F.Column:
    """A file's mentions with an author (or without one); 0 for files that were not dated."""
    kept = F.filter("mentions", lambda m: m["author"].isNotNull() if with_author else m["author"].isNull())
    return F.when(F.col("session_date").isNotNull(), F.size(kept)).otherwise(0).cast("long")


def corpus_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every file at the top of the corpus folder with its size, and whether it is a transcript."""
    files = read_transcript_files(spark, folder).where(~F.col("path").contains("/"))
    return files.select(F.col("path").alias("source"), "n_bytes", F.col("path").endswith(".txt").alias("is_txt"))


def extraction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per transcript: whether it was processed, how it was dated, and its mentions with and without an author."""
    outcome = (F.when(~F.col("readable"), F.lit("unreadable")).when(F.col("session_date").isNull(), F.lit("undated"))
               .otherwise(F.lit("processed")))
    return corpus_outcomes(spark, folder).select(
        "source", outcome.alias("outcome"), "session_date", "date_origin",
        _n_mentions().alias("n_mentions"), _n_mentions(with_author=False).alias("n_no_author"))


def copies(files: DataFrame) -> DataFrame:
    """(source, original) for every transcript whose bytes an earlier one holds; empty files are no copies.

    Contents are compared by length and SHA-256, so only digests are shuffled.
    """
    digests = files.where(is_top_level_txt(F.col("path")) & (F.length("content") > 0)).select(
        F.col("path").alias("source"), "modified_at",
        F.struct(F.length("content").alias("size"), F.sha2("content", 256).alias("hash")).alias("digest"))
    originals = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min_by("source", F.struct("modified_at", "source")).alias("original"))
    return digests.join(originals.where("n > 1"), "digest").where(F.col("source") != F.col("original")).select("source", "original")


def duplicate_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of other transcripts, and how many mentions each of them adds a second time."""
    counts = corpus_outcomes(spark, folder).select("source", _n_mentions().alias("n_mentions"))
    return copies(read_transcript_files(spark, folder)).join(counts, "source").select("source", "original", "n_mentions")


def digest_sessions(outcomes: DataFrame, roster: DataFrame) -> DataFrame:
    """Per session date: files, members present in roster order, and the bills that came up, passed or failed.

    A file gives one entry for itself and one per member and bill. Equal entries of a date are merged before its lists are
    built, so a list is as long as what it names, however many files the date has.
    """
    def entries(kind, values):
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    def bills(keep):
        kept = F.filter("mentions", lambda m: m["author"].isNotNull() & keep(m["status"]))
        return F.transform(kept, lambda m: m["bill_id"])

    def values(kind):
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("value"))))

    dated = outcomes.where(F.col("session_date").isNotNull()).select("session_date", F.explode_outer(F.concat(
        entries("file", F.array(F.lit(""))), entries("member", F.col("attendees")),
        entries("bill", bills(lambda status: F.lit(True))),
        entries("approved", bills(lambda status: status == STATUS_APPROVED)),
        entries("rejected", bills(lambda status: status == STATUS_REJECTED)))).alias("entry"))
    merged = dated.groupBy("session_date", "entry.kind", "entry.value").agg(F.count(F.lit(1)).alias("n"))
    ranked = merged.join(roster.select(F.lit("member").alias("kind"), F.col("member").alias("value"), "member_rank"), ["kind", "value"], "left")
    present = F.array_sort(F.collect_list(F.when(F.col("kind") == "member", F.struct("member_rank", "value"))))
    return ranked.groupBy("session_date").agg(
        F.sum(F.when(F.col("kind") == "file", F.col("n"))).alias("n_files"),
        F.transform(present, lambda m: m["value"]).alias("attendees"),
        values("bill").alias("bills"), values("approved").alias("approved"), values("rejected").alias("rejected"))


def session_digest(spark: SparkSession, folder: str) -> DataFrame:
    return digest_sessions(corpus_outcomes(spark, folder), read_roster(spark, folder))


def title_fetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """The page fetcher's work list: videos whose title is still needed to date a transcript."""
    return dating.title_fetch_list(dating_features(spark, folder), read_video_pages(spark, folder))


def search_transcripts(scan: DataFrame, pages: DataFrame, phrase: str, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Every occurrence of ``phrase`` in the readable transcripts, with its session date and the text around it.

    Words are taken literally, in any case, with any white space between them. A phrase without words finds nothing.
    """
    words = phrase.split()
    if not words:
        pattern = r"(?!)"
    else:
        pattern = "(?iuU)" + (WHITE_SPACE_CLASS + "+").join(map(java_quote, words))

    def cut(m):
        start = F.greatest(F.lit(0).cast("long"), m["offset"] - rules.context_before)
        context = F.substring(F.col("text"), (start + 1).cast("int"), (m["offset"] + rules.context_after - start).cast("int"))
        return F.struct(m["offset"].alias("offset"), context.alias("context"))

    docs = with_matches(scan.where(F.col("readable")).select("source", "text"), pattern)
    found = docs.select(
        "source", body_date(F.col("text"), rules).alias("body_date"),
        dating.video_id(F.col("text"), F.col("source"), rules).alias("video_id"), F.transform("matches", cut).alias("passages"))
    gen, keep = inline_rows("passages", "offset")
    dated = dating.with_session_date(found, dating.fetch_titles(pages), rules)
    return dated.select("source", "session_date", gen).where(keep).select("source", "offset", "session_date", "context")


def transcript_search(spark: SparkSession, folder: str, phrase: str = SEARCH_PHRASE) -> DataFrame:
    return search_transcripts(transcript_scan(read_transcript_files(spark, folder)), read_video_pages(spark, folder), phrase)
