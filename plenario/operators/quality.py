"""Data-quality and summary reports over mention tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenario.config import NO_ROLL_CALL, STATUS_DISCUSSION, STATUS_UNKNOWN
from plenario.functions.text import strip_space
from plenario.operators.ordering import top_k
from plenario.operators.reports import percent


def _complete():
    status_known = F.coalesce(F.col("status") != STATUS_UNKNOWN, F.lit(True))
    has_roll_call = F.coalesce(F.col("attendees") != NO_ROLL_CALL, F.lit(True))
    return status_known & has_roll_call


def quality_score(mentions: DataFrame) -> DataFrame:
    """Rows with both a known status and a roll call, and their percentage (null when empty)."""
    n = F.count(F.lit(1))
    complete = F.count_if(_complete())
    return mentions.agg(complete.alias("complete"), n.alias("n"), percent(complete, n).alias("quality_pct"))


SUMMARY_METRICS = (
    "rows", "distinct_bills", "distinct_authors", "first_date", "last_date", "period_days",
    "approved", "under_discussion", "referred", "unknown", "quality_pct",
)


def summary_report(mentions: DataFrame) -> DataFrame:
    """The eleven metric/value rows saved with the extracted table.

    One aggregate computes every figure; ``stack`` turns the row into
    ordinal/metric/value rows.
    """
    n = F.count(F.lit(1))
    status = F.col("status")
    first = F.min("session_date")
    last = F.max("session_date")
    complete = F.count_if(_complete())
    values = [
        n.cast("string"),
        F.count_distinct("bill_id").cast("string"),
        F.count_distinct("author").cast("string"),
        F.date_format(first, "dd/MM/yyyy"),
        F.date_format(last, "dd/MM/yyyy"),
        F.datediff(last, first).cast("string"),
        F.count_if(status.contains("Aprovado")).cast("string"),
        F.count_if(status == STATUS_DISCUSSION).cast("string"),
        F.count_if(status.contains("Encaminhado")).cast("string"),
        F.count_if(status == STATUS_UNKNOWN).cast("string"),
        F.concat(F.format_number(percent(complete, n), 1), F.lit("%")),
    ]
    row = mentions.agg(*[v.alias(f"m{i}") for i, v in enumerate(values)])
    args = ", ".join(f"{i + 1}, '{name}', m{i}" for i, name in enumerate(SUMMARY_METRICS))
    return row.selectExpr(f"stack({len(SUMMARY_METRICS)}, {args}) as (ordinal, metric, value)").select(
        F.col("ordinal").cast("int"), "metric", "value")


def quality_by_source(mentions: DataFrame) -> DataFrame:
    """Per source file: rows, unknown statuses, missing roll calls, complete rows and their share."""
    n = F.count(F.lit(1))
    unknown = F.count_if(F.col("status") == STATUS_UNKNOWN)
    no_roll = F.count_if(F.col("attendees") == NO_ROLL_CALL)
    complete = F.count_if(_complete())
    return mentions.where(F.col("source").isNotNull()).groupBy("source").agg(
        n.alias("n"), unknown.alias("n_unknown"), no_roll.alias("n_no_roll_call"),
        complete.alias("n_complete"), percent(complete, n).alias("quality_pct"))


def unknown_authors(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Author spellings that equal no roster member exactly, with their row counts."""
    counts = clean.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    members = roster.select(F.col("member").alias("author"))
    return counts.join(members, "author", "left_anti")


def attendee_names(clean: DataFrame) -> DataFrame:
    """One row per distinct attendee name listed on each row.

    The list is split on ``', '`` and each piece trimmed; the no-roll-call
    sentinel, nulls and empty pieces give no name. Names are de-duplicated
    inside the row, before the explode, so no shuffle is needed for it.
    """
    pieces = F.transform(F.split(F.col("attendees"), ", ", -1), lambda x: strip_space(x))
    names = F.array_distinct(F.filter(pieces, lambda x: (x != "") & (x != NO_ROLL_CALL)))
    return clean.where(F.col("attendees").isNotNull()).select(
        "row_id", "session_date", "source", F.explode(names).alias("name"))


def member_attendance(clean: DataFrame) -> DataFrame:
    """Per listed name: distinct session dates and rows that list it."""
    return attendee_names(clean).groupBy("name").agg(
        F.count_distinct("session_date").alias("n_sessions"), F.count(F.lit(1)).alias("n_rows"))


def attendee_roster_check(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Listed names that are not roster members, with rows and distinct sources listing them."""
    counts = attendee_names(clean).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source").alias("n_sources"))
    members = roster.select(F.col("member").alias("name"))
    return counts.join(members, "name", "left_anti")


def chronological_preview(mentions: DataFrame, k: int = 30) -> DataFrame:
    """The first ``k`` rows in date order (then row id)."""
    head = top_k(mentions, k, [F.col("session_date"), F.col("row_id")], "position")
    return head.select("position", "row_id", "session_date", "bill_id", "author", "status", "source")


def mention_top_authors(mentions: DataFrame, k: int = 10) -> DataFrame:
    counts = mentions.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.desc("n"), F.col("author")]).select("rank", "author", "n")
