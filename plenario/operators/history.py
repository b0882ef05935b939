"""Bill histories: lifecycle, timeline, search summary and history, reversals.

First and last rows of a group are taken with ``min_by``/``max_by`` over a
total order key, which aggregates partially on the map side, so a bill with a
huge history costs no more than any other. Step numbers and neighbouring rows
inside a bill come from buckets of its history (see ``ordering``), not from a
window partitioned by bill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenario.config import DEFAULT_MARKER, STATUS_MARKERS
from plenario.operators.ordering import position_within, with_previous
from plenario.operators.reports import is_approved


def chosen_history(clean: DataFrame, view: DataFrame) -> DataFrame:
    """All clean rows of the bills that occur in ``view``."""
    bills = view.select("bill_id").distinct()
    return clean.join(bills, "bill_id", "left_semi")


def bill_lifecycle(clean: DataFrame, view: DataFrame) -> DataFrame:
    """Per bill of ``view``: first author, current status, days in process over its clean history."""
    order = F.struct("session_date", "row_id")
    history = chosen_history(clean, view)
    return history.groupBy("bill_id").agg(
        F.min_by("author", order).alias("author"),
        F.max_by("status", order).alias("current_status"),
        F.datediff(F.max("session_date"), F.min("session_date")).cast("int").alias("days_in_process"),
    )


def status_marker() -> F.Column:
    markers = F.create_map(*[F.lit(x) for kv in STATUS_MARKERS.items() for x in kv])
    return F.coalesce(F.try_element_at(markers, F.col("status")), F.lit(DEFAULT_MARKER))


def bill_timeline(clean: DataFrame, view: DataFrame) -> DataFrame:
    """Each chosen bill's clean history in date order with a status marker."""
    history = chosen_history(clean, view).select("bill_id", "row_id", "session_date", "status", "source")
    stepped = position_within(history, ["bill_id"], ["session_date", "row_id"], "step")
    return stepped.select("bill_id", F.col("step").cast("int").alias("step"), "session_date", "status", status_marker().alias("marker"), "source")


def search_summary(hits: DataFrame) -> DataFrame:
    """Per bill among search hits: first author and last status in file order, date range."""
    return hits.groupBy("bill_id").agg(
        F.min_by("author", "row_id").alias("author"),
        F.max_by("status", "row_id").alias("current_status"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
    )


def search_history(hits: DataFrame) -> DataFrame:
    """Each hit bill's matching rows in date order, numbered per bill."""
    rows = hits.select("bill_id", "row_id", "session_date", "status", "source")
    stepped = position_within(rows, ["bill_id"], ["session_date", "row_id"], "step")
    return stepped.select("bill_id", F.col("step").cast("int").alias("step"), "session_date", "status", "source")


def status_reversals(clean: DataFrame) -> DataFrame:
    """Bills whose history has an approved row directly followed by a non-approved one."""
    rows = clean.select("bill_id", "row_id", "session_date", is_approved().alias("approved"))
    linked = with_previous(rows, ["bill_id"], ["session_date", "row_id"], ["approved"])
    return linked.where(F.col("previous.approved") & ~F.col("approved")).groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("n_reversals"), F.min("session_date").alias("first_reversal_date"))


def status_transitions(clean: DataFrame) -> DataFrame:
    """For each change from one status to another between neighbouring rows of a bill: how often, in how many bills,
    and the mean number of days it took.

    Changes are counted per bill first, so the few pairs of statuses never gather all rows.
    """
    rows = clean.select("bill_id", "row_id", "session_date", "status")
    linked = with_previous(rows, ["bill_id"], ["session_date", "row_id"], ["session_date", "status"])
    changes = linked.where(F.col("previous.status") != F.col("status"))
    per_bill = changes.groupBy(F.col("previous.status").alias("from_status"), F.col("status").alias("to_status"), "bill_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.datediff("session_date", "previous.session_date")).alias("days"))
    return per_bill.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_bills"), (F.sum("days") / F.sum("n")).alias("mean_days"))


def bill_outcome_latency(clean: DataFrame) -> DataFrame:
    """Per bill that is ever approved: its first mention date, first approved date and days between.

    One grouped aggregate with a conditional ``min``; it combines map-side, so a
    bill with a huge history costs no more than any other.
    """
    approved_date = F.when(is_approved(), F.col("session_date"))
    per_bill = clean.groupBy("bill_id").agg(
        F.min("session_date").alias("first_date"),
        F.min(approved_date).alias("first_approved_date"),
    )
    return per_bill.where(F.col("first_approved_date").isNotNull()).select(
        "bill_id", "first_date", "first_approved_date",
        F.datediff("first_approved_date", "first_date").cast("int").alias("days_to_approval"))
