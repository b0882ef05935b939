"""Upkeep of the stored mention archive: spelling repair, saving, comparison with a fresh extraction, and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.config import VOTES_NOT_AVAILABLE
from plenario.operators.bills import canonical_bill
from plenario.operators.cleaning import CLEAN_COLUMNS
from plenario.operators.roster import roster_aliases
from plenario.plans.dashboard import load_clean, load_dedup
from plenario.plans.extraction import mention_table
from plenario.sources import sinks
from plenario.sources.archive import read_mentions_csv
from plenario.sources.tables import read_roster, read_transcript_files
from plenario.sources.transcripts import is_top_level_txt

COMPARED = ["session_date", "author", "status", "attendees"]
ARCHIVE_COLUMNS = ["source", "bill_id", "session_date", "author", "status", "votes", "attendees"]


def repaired_names(mentions: DataFrame, roster: DataFrame) -> DataFrame:
    """One spelling per member and bill: an author that equals an alias in any case becomes its member, and bill numbers
    lose leading zeros. Members keep their names, so a second repair changes nothing. ``is_member`` tells members from others.
    """
    members = roster.select(F.col("member").alias("author"), F.lit(True).alias("__exact"))
    aliases = roster_aliases(roster).groupBy(F.lower("alias").alias("__alias")).agg(
        F.min_by("member", F.struct("member_rank", "member")).alias("__member"))
    named = mentions.join(members, "author", "left").join(aliases, F.lower("author") == F.col("__alias"), "left")
    return named.withColumns({
        "is_member": F.col("__exact").isNotNull() | F.col("__member").isNotNull(),
        "author": F.when(F.col("__exact").isNotNull(), F.col("author")).otherwise(F.coalesce("__member", "author")),
        "bill_id": canonical_bill(),
    }).drop("__exact", "__alias", "__member")


def canonical_spelling(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """The clean table after ``repaired_names``."""
    at = CLEAN_COLUMNS.index("author") + 1
    return repaired_names(clean, roster).select(*CLEAN_COLUMNS[:at], "is_member", *CLEAN_COLUMNS[at:])


def canonical_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_spelling(load_clean(spark, folder), read_roster(spark, folder))


def mentions_sink(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Save the de-duplicated mention table as the CSV that the dashboard loads, and return its rows in order.

    The sorted table is stored as parts first. Both the single file and the returned rows come from them, so no task reads
    the whole table.
    """
    out = out_folder or sinks.fresh_folder(spark, "mentions")
    rows = sinks.mentions_csv_rows(load_dedup(spark, folder), ("session_date", "row_id"))
    saved = read_mentions_csv(spark, [sinks.write_csv_parts(rows, f"{out}/parts")])
    sinks.write_single_csv(saved.orderBy("row_no").select([saved[c].alias(h) for c, h in sinks.MENTION_CSV_HEADERS.items()]), out, "mentions.csv")
    return saved.select((F.col("row_no") + 1).alias("position"), *sinks.MENTION_CSV_HEADERS)


def compare_archives(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each (source, bill) of two mention tables as added, missing, changed or same, with the columns that differ."""
    def side(table, name):
        return table.select("source", "bill_id", F.struct(*COMPARED).alias(name))

    both = side(stored, "stored").join(side(fresh, "fresh"), ["source", "bill_id"], "full")
    unequal = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"fresh.{c}")), F.lit(c)) for c in COMPARED]
    one_side = F.col("stored").isNull() | F.col("fresh").isNull()
    both = both.withColumn("differs", F.when(one_side, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*unequal))))
    change = (F.when(F.col("stored").isNull(), F.lit("added")).when(F.col("fresh").isNull(), F.lit("missing"))
              .when(F.size("differs") > 0, F.lit("changed")).otherwise(F.lit("same")))
    shown = {"date": "session_date", "author": "author", "status": "status"}
    return both.select("source", "bill_id", change.alias("change"), "differs", *[
        F.col(f"{name}.{column}").alias(f"{name}_{short}") for short, column in shown.items() for name in ("stored", "fresh")])


def archive_drift(spark: SparkSession, folder: str) -> DataFrame:
    """What a fresh extraction adds to, loses from or changes in the stored archive, for sources still in the corpus."""
    files = read_transcript_files(spark, folder).where(is_top_level_txt(F.col("path"))).select(F.col("path").alias("source"))
    stored = load_dedup(spark, folder, *COMPARED).join(files, "source", "left_semi")
    return compare_archives(stored, mention_table(spark, folder))


def merge_archives(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One whole row per (source, bill): the fresh one where there is one, else the stored one."""
    def rows(table, origin):
        return table.select(*ARCHIVE_COLUMNS, F.lit(origin).alias("origin"))

    rows = rows(fresh, "extracted").unionByName(rows(stored, "archive"))
    chosen = F.max_by(F.struct(*ARCHIVE_COLUMNS[2:], "origin"), F.col("origin") == "extracted")
    merged = rows.groupBy("source", "bill_id").agg(chosen.alias("row")).select("source", "bill_id", "row.*")
    return merged.withColumn("votes", F.coalesce("votes", F.lit(VOTES_NOT_AVAILABLE))).select(
        "source", "bill_id", "session_date", "author", "status", "votes", "attendees", "origin")


def refresh_archive(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Merge a fresh extraction into the stored archive, write it as CSV in date order, and return the stored rows."""
    out = out_folder or sinks.fresh_folder(spark, "archive")
    merged = sinks.store(merge_archives(load_dedup(spark, folder), mention_table(spark, folder)), f"{out}/rows")
    sinks.write_mentions_csv(merged, out, order=("session_date", "source", "bill_id"))
    return merged
