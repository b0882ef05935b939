"""What the archive and the transcripts say about each bill: its subject, its register entry and the monthly backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenario.config import MISSING_TEXT, STATUS_UNKNOWN, ExtractionRules
from plenario.functions import patterns
from plenario.functions.text import inline_rows, strip_space
from plenario.operators.mentions import with_all_mentions

LEADING_ZEROS = r"^0+(?=[0-9]+/[0-9]+\z)"


def canonical_bill(bill_id: Column | str = "bill_id") -> Column:
    """A bill number without leading zeros; anything else stays."""
    return F.regexp_replace(bill_id, LEADING_ZEROS, "")


def named_bills(mentions: DataFrame) -> DataFrame:
    """Rows that name a bill, with its number in one spelling."""
    return mentions.where(F.col("bill_id") != MISSING_TEXT).withColumn("bill_id", canonical_bill())


def stated_subjects(scan: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """(bill_id, subject) for every bill reference that is followed by what the bill is about.

    The passage of a reference ends at the next one, or after ``rules.subject_window`` characters.
    """
    docs = with_all_mentions(scan.where(F.col("readable")).select("source", "text"), rules)

    def passage(mention: Column, at: Column) -> Column:
        room = F.coalesce(F.get("all_mentions", at + 1)["offset"] - mention["offset"], F.lit(rules.subject_window))
        text = F.substring(F.col("text"), (mention["offset"] + 1).cast("int"), F.least(room, F.lit(rules.subject_window)).cast("int"))
        return F.struct(canonical_bill(mention["bill_id"]).alias("bill_id"), F.regexp_extract(text, patterns.BILL_SUBJECT, 1).alias("subject"))

    gen, keep = inline_rows("stated", "bill_id")
    rows = docs.select(F.transform("all_mentions", passage).alias("stated")).select(gen).where(keep)
    subject = strip_space(F.regexp_replace(F.lower("subject"), r"(?U)\s+", " "))
    return rows.select("bill_id", subject.alias("subject")).where("subject != ''")


def bill_subjects(scan: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Per bill: the subject stated most often (the first in code-point order among equals), how often, and how many it has."""
    counts = stated_subjects(scan, rules).groupBy("bill_id", "subject").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("bill_id").agg(
        F.min_by("subject", F.struct(-F.col("n"), "subject")).alias("subject"),
        F.max("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_subjects"))


def bill_register(mentions: DataFrame, subjects: DataFrame) -> DataFrame:
    """One entry per bill of a mention table: subject, authors, where it stands, and when it came up.

    ``mentions`` has ``written``, the bill number before its spelling was repaired, which orders rows of one date and source.
    """
    order = F.struct("session_date", "source", "written")
    known = ~F.col("status").isin(STATUS_UNKNOWN, MISSING_TEXT)
    entries = named_bills(mentions).groupBy("bill_id").agg(
        F.min_by("author", order).alias("author"),
        F.array_sort(F.collect_set(F.when(F.col("author") != MISSING_TEXT, F.col("author")))).alias("authors"),
        F.max_by("status", order).alias("current_status"),
        F.max_by("status", F.when(known, order)).alias("known_status"),
        F.min("session_date").alias("first_date"), F.max("session_date").alias("last_date"),
        F.count_distinct("session_date").alias("n_sessions"))
    return entries.join(subjects.select("bill_id", "subject"), "bill_id", "left").select(
        "bill_id", "subject", "author", "authors", "current_status", "known_status", "first_date", "last_date", "n_sessions")


def status_backlog(clean: DataFrame) -> DataFrame:
    """How many bills had each status at the end of each month, from the first month to the last without a gap.

    Each bill enters a status in one month and leaves it in the month of its next change, so a month and status have one count of
    arrivals less departures. These few rows are added up over time.
    """
    months = named_bills(clean).groupBy("bill_id", F.trunc("session_date", "month").alias("month")).agg(
        F.max_by("status", F.struct("session_date", "row_id")).alias("status"))
    before = F.lag("status").over(Window.partitionBy("bill_id").orderBy("month"))
    steps = months.withColumn("before", before).select("month", F.explode(F.array(
        F.struct(F.col("status").alias("status"), F.lit(1).alias("change")),
        F.struct(F.col("before").alias("status"), F.lit(-1).alias("change")))).alias("step"))
    changes = steps.where("step.status is not null").groupBy("month", "step.status").agg(F.sum("step.change").alias("change"))
    timeline = Window.partitionBy("status").orderBy("month")
    last = F.max("month").over(Window.partitionBy())
    spans = changes.select(
        "month", "status", F.sum("change").over(timeline).alias("n_bills"),
        F.coalesce(F.add_months(F.lead("month").over(timeline), -1), last).alias("until")).where("n_bills > 0")
    return spans.select(F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month_start"), "status", "n_bills")
