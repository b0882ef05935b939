"""The extraction job: transcripts, stored pages and roster into the mention table.

Plan, per run:

1. scan the top-level ``.txt`` transcripts and decode them (unreadable files
   become quarantine rows, never errors);
2. one narrow pass per transcript computes its body date, video id,
   attendance and first mentions with author and status, and drops the text;
3. transcripts without a body date join the stored page titles by video id;
4. dated transcripts' mentions with an author are exploded into rows.

Step 2 is the only heavy step and runs once: ``run_extraction`` writes its
per-file outcome to Parquet in the output folder, and the mention table, the
run report and the per-date counts are all derived from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenario.config import VOTES_NOT_AVAILABLE, ExtractionRules
from plenario.functions.dates import body_date
from plenario.functions.text import inline_rows
from plenario.operators import dating, mentions, passages
from plenario.operators.roster import roster_aliases as flatten_roster
from plenario.sources import sinks
from plenario.sources.tables import read_roster, read_transcript_files, read_video_pages
from plenario.sources.transcripts import corpus_inventory as inventory_of
from plenario.sources.transcripts import corpus_read_check as read_check_of
from plenario.sources.transcripts import transcript_scan as scan_files
from plenario.sources.transcripts import unreadable_files

MENTION_COLUMNS = ["session_date", "bill_id", "author", "status", "votes", "attendees", "source", "offset"]


# Composition over DataFrames ---------------------------------------------------

def file_outcomes(scan: DataFrame, pages: DataFrame, roster: DataFrame,
                  rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """One row per transcript of ``scan``: readability, date and origin, attendance and mentions.

    Readable and unreadable files go through one pass over the corpus;
    unreadable ones keep null features and no date.
    """
    features = mentions.transcript_features(scan, roster, rules, include_unreadable=True)
    dated = dating.with_session_date(features, dating.fetch_titles(pages), rules)
    return dated.select("source", "modified_at", "readable", "session_date", "date_origin",
                        "video_id", "attendees", "attendee_text", "mentions")


def mentions_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """The seven-column mention table (plus offset) from per-file outcomes."""
    dated = outcomes.where(F.col("session_date").isNotNull())
    gen, keep = inline_rows("mentions", "bill_id")
    rows = dated.select("session_date", "attendee_text", "source", gen).where(keep)
    return rows.where(F.col("author").isNotNull()).select(
        "session_date", "bill_id", "author", "status",
        F.lit(VOTES_NOT_AVAILABLE).alias("votes"),
        F.col("attendee_text").alias("attendees"),
        "source", "offset",
    )


def stats_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """The run report: files, dating outcomes, mentions kept and mentions without author."""
    readable = F.col("readable")
    origin = F.col("date_origin")
    dated = F.col("session_date").isNotNull()
    kept = F.size(F.filter("mentions", lambda m: m["author"].isNotNull()))
    no_author = F.size(F.filter("mentions", lambda m: m["author"].isNull()))
    row = outcomes.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(~readable).alias("n_unreadable"),
        F.count_if(readable & (origin == "body")).alias("n_dated_body"),
        F.count_if(readable & (origin == "title")).alias("n_dated_title"),
        F.count_if(readable & ~dated).alias("n_undated"),
        F.coalesce(F.sum(F.when(dated, kept)), F.lit(0)).cast("long").alias("n_mentions"),
        F.coalesce(F.sum(F.when(dated, no_author)), F.lit(0)).cast("long").alias("n_no_author"),
    )
    n_processed = F.col("n_dated_body") + F.col("n_dated_title")
    return row.select(
        "n_files", "n_unreadable", "n_dated_body", "n_dated_title", "n_undated",
        n_processed.alias("n_processed"), "n_mentions", "n_no_author",
        F.try_divide(F.col("n_mentions").cast("double"), n_processed.cast("double")).alias("mentions_per_file"),
    )


def files_per_date_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """Dated transcripts per session date, whatever their mentions."""
    return outcomes.where(F.col("session_date").isNotNull()).groupBy("session_date").agg(
        F.count(F.lit(1)).alias("n_files"))


ALL_SESSIONS = "\u0000all"


def attendance_rate_from_outcomes(outcomes: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster member: sessions with an identified roll call, sessions present, and the rate.

    A session is a distinct date among dated transcripts whose roll call named
    at least one member. Members never present get 0. Each called transcript
    contributes its members plus one marker entry, so a single distinct
    (date, name) aggregate yields both each member's dates and the total. The
    total is spread by a window over the joined roster-sized result (one row
    per member plus the marker), so the outcomes are computed once.
    """
    dated = outcomes.where(F.col("session_date").isNotNull())
    # The roll-call condition sits inside the exploded value, not in a filter: a filter on per-file columns would be
    # pushed below the spreading repartition and run on the unspread input.
    names = F.when(F.size("attendees") > 0, F.concat(F.col("attendees"), F.array(F.lit(ALL_SESSIONS))))
    counts = (dated.select("session_date", F.explode_outer(names).alias("member"))
              .where(F.col("member").isNotNull()).distinct()
              .groupBy("member").agg(F.count(F.lit(1)).alias("n_present")))
    joined = roster.select("member", "member_rank").join(counts, "member", "full")
    total = F.max(F.when(F.col("member") == ALL_SESSIONS, F.col("n_present"))).over(Window.partitionBy())
    n_sessions = F.coalesce(total, F.lit(0)).cast("long")
    present = F.coalesce("n_present", F.lit(0)).cast("long")
    return joined.select(
        "member", "member_rank", n_sessions.alias("n_sessions"), present.alias("n_present"),
        (F.try_divide(present.cast("double"), n_sessions.cast("double")) * F.lit(100.0)).alias("attendance_pct"),
    ).where(F.col("member_rank").isNotNull())


def session_dates_from_features(features: DataFrame, pages: DataFrame,
                                rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    return dating.with_session_date(features, dating.fetch_titles(pages), rules).select(
        "source", "session_date", "date_origin")


def run_extraction(spark: SparkSession, files: DataFrame, pages: DataFrame, roster: DataFrame,
                   out_folder: str, rules: ExtractionRules = ExtractionRules()) -> dict[str, str]:
    """Run the whole extraction and write its outputs under ``out_folder``.

    Writes the per-file outcomes and the quarantine of unreadable files
    (Parquet), the mention table (Parquet, and a single CSV with the original
    headers in date order), the run report and the dated files per date.
    """
    base = out_folder.rstrip("/")
    scan = scan_files(files)
    paths = {
        "outcomes": f"{base}/file_outcomes",
        "quarantine": f"{base}/unreadable",
        "mentions": f"{base}/mentions",
        "report": f"{base}/extraction_stats",
        "files_per_date": f"{base}/files_per_date",
    }
    sinks.write_parquet(file_outcomes(scan, pages, roster, rules), paths["outcomes"])
    outcomes = spark.read.parquet(paths["outcomes"])
    sinks.write_parquet(unreadable_files(outcomes), paths["quarantine"])
    table = mentions_from_outcomes(outcomes)
    sinks.write_parquet(table, paths["mentions"])
    paths["mentions_csv"] = sinks.write_mentions_csv(spark.read.parquet(paths["mentions"]), base,
                                                     "mentions.csv")
    sinks.write_parquet(stats_from_outcomes(outcomes), paths["report"])
    sinks.write_parquet(files_per_date_from_outcomes(outcomes), paths["files_per_date"])
    return paths


# Jobs over a folder of stored tables ---------------------------------------------

def _scan(spark, folder):
    return scan_files(read_transcript_files(spark, folder))


def corpus_outcomes(spark, folder, rules: ExtractionRules = ExtractionRules()):
    return file_outcomes(_scan(spark, folder), read_video_pages(spark, folder), read_roster(spark, folder), rules)


def transcript_scan(spark, folder, out_folder: str | None = None):
    """Decoded transcripts; the paths of unreadable ones are also stored as ``unreadable`` below ``out_folder``."""
    scan = _scan(spark, folder)
    sinks.write_parquet(unreadable_files(scan), f"{out_folder or sinks.fresh_folder(spark, 'scan')}/unreadable")
    return scan


def corpus_inventory(spark, folder):
    return inventory_of(read_transcript_files(spark, folder))


def corpus_read_check(spark, folder):
    return read_check_of(read_transcript_files(spark, folder))


def roster_aliases(spark, folder):
    return flatten_roster(read_roster(spark, folder))


def video_ids(spark, folder):
    return dating.video_ids(_scan(spark, folder))


def body_dates(spark, folder):
    return dating.body_dates(_scan(spark, folder))


def page_titles(spark, folder):
    return dating.page_titles(read_video_pages(spark, folder))


def title_dates(spark, folder):
    return dating.title_dates(dating.page_titles(read_video_pages(spark, folder)))


def dating_features(spark, folder, rules: ExtractionRules = ExtractionRules()):
    scan = _scan(spark, folder).where(F.col("readable"))
    return scan.select(
        "source",
        body_date(F.col("text"), rules).alias("body_date"),
        dating.video_id(F.col("text"), F.col("source"), rules).alias("video_id"),
    )


def title_lookup(spark, folder):
    return dating.title_lookup(dating_features(spark, folder),
                               dating.fetch_titles(read_video_pages(spark, folder)))


def session_dates(spark, folder):
    return session_dates_from_features(dating_features(spark, folder), read_video_pages(spark, folder))


def bill_mentions(spark, folder):
    return mentions.bill_mentions(_scan(spark, folder))


def first_mentions(spark, folder):
    return mentions.first_mentions(_scan(spark, folder))


def mention_contexts(spark, folder):
    return mentions.mention_contexts(_scan(spark, folder))


def mention_status(spark, folder):
    return mentions.mention_status(_scan(spark, folder))


def roll_call_blocks(spark, folder):
    return mentions.roll_call_blocks(_scan(spark, folder))


def numeric_dates(spark, folder):
    return passages.numeric_dates(_scan(spark, folder))


def formal_bill_refs(spark, folder):
    return passages.formal_bill_refs(_scan(spark, folder))


def vote_blocks(spark, folder):
    return passages.vote_blocks(_scan(spark, folder))


def author_by_cue(spark, folder):
    return mentions.author_by_cue(_scan(spark, folder), read_roster(spark, folder))


def author_by_proximity(spark, folder):
    return mentions.author_by_proximity(_scan(spark, folder), read_roster(spark, folder))


def attendance(spark, folder):
    return mentions.attendance(_scan(spark, folder), read_roster(spark, folder))


def mention_authors(spark, folder):
    return mentions.mention_authors(_scan(spark, folder), read_roster(spark, folder))


def mention_table(spark, folder):
    """One row per dated transcript and bill with an author, computed without writing anything."""
    return mentions_from_outcomes(corpus_outcomes(spark, folder)).select(MENTION_COLUMNS)


def extract_mentions(spark, folder, out_folder: str | None = None):
    """Run the whole extraction with all its outputs (see ``run_extraction``) and return the stored mention table."""
    paths = run_extraction(spark, read_transcript_files(spark, folder), read_video_pages(spark, folder),
                           read_roster(spark, folder), out_folder or sinks.fresh_folder(spark, "extraction"))
    return spark.read.parquet(paths["mentions"]).select(MENTION_COLUMNS)


def extraction_stats(spark, folder):
    return stats_from_outcomes(corpus_outcomes(spark, folder))


def author_summary_from_mentions(table: DataFrame) -> DataFrame:
    """Per author of an extracted mention table: mentions, distinct bills, distinct sessions, approvals."""
    approved = F.count_if(F.lower(F.col("status")).contains("aprovado"))
    return table.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_distinct("bill_id").alias("n_bills"),
        F.count_distinct("session_date").alias("n_sessions"),
        approved.alias("n_approved"),
    )


def extracted_author_summary(spark, folder):
    """Per author of the freshly extracted table: mentions, bills, sessions and approvals."""
    return author_summary_from_mentions(mention_table(spark, folder))


def member_attendance_rate(spark, folder):
    """Share of identified roll-call sessions each roster member attended, from the extraction."""
    return attendance_rate_from_outcomes(corpus_outcomes(spark, folder), read_roster(spark, folder))


def files_per_date(spark, folder):
    features = dating_features(spark, folder)
    dated = session_dates_from_features(features, read_video_pages(spark, folder))
    return files_per_date_from_outcomes(dated)
