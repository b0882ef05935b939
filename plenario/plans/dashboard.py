"""Dashboard jobs over a folder of stored tables.

Each job takes ``(spark, folder)``: it reads ``mention_records`` (and the
roster where needed) from ``folder``, runs the clean load and one report, and
returns the result lazily. Selections default to the dashboard's saved view
below; every job also accepts its own parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.config import STATUS_APPROVED, STATUS_DISCUSSION, STATUS_REJECTED, STATUS_UNKNOWN, Filters
from plenario.operators import approx, cleaning, dedup, filters, history, pairs, quality, reports
from plenario.operators.ordering import global_position
from plenario.sources import sinks
from plenario.sources.tables import read_archive, read_roster

# The dashboard's saved selection: last 90 days, three authors, two statuses,
# bills of 2025.
SAVED_VIEW = Filters(
    period="last_90",
    authors=("Beto da Feira", "Alda Correia", "Gil Barreto"),
    statuses=(STATUS_APPROVED, STATUS_UNKNOWN),
    bill_pattern="/2025",
)
PICKED_AUTHORS = ("Beto da Feira", "Célia Prado")
PICKED_STATUSES = (STATUS_REJECTED, STATUS_DISCUSSION)
PICKED_BILL_PATTERN = "26/2025"
AUTHOR_SEARCH_TERM = "TAVARES"
SEARCH_TERM = "feira"
DRILL_DOWN_AUTHOR = "Beto da Feira"
EXPORT_STAMP = dt.date(2026, 7, 1)


def load_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table of the archive stored in ``folder``."""
    return cleaning.clean_mentions(read_archive(spark, folder))


def load_dedup(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The extractor's de-duplicated table: first clean row per (bill, source).

    A report names the ``columns`` it uses, so that only these are read and shuffled besides the key and the row id.
    """
    clean = load_clean(spark, folder)
    if not columns:
        return dedup.dedup_clean(clean)
    return dedup.dedup_mentions(clean.select(*dict.fromkeys(["row_id", *dedup.DEDUP_KEY, *columns])))


def selected(spark: SparkSession, folder: str, view: Filters | None) -> DataFrame:
    """The clean table, or its part that ``view`` selects."""
    clean = load_clean(spark, folder)
    return clean if view is None else filters.dashboard_filters(clean, view)


def saved_view(spark: SparkSession, folder: str, view: Filters = SAVED_VIEW) -> tuple[DataFrame, DataFrame]:
    clean = load_clean(spark, folder)
    return clean, filters.dashboard_filters(clean, view)


# Load steps ----------------------------------------------------------------

TRIMMED_COLUMNS = ["row_id", "session_date", "bill_id", "author", "status"]


def coerce_and_trim(spark, folder):
    return cleaning.coerce_and_trim(read_archive(spark, folder)).select(TRIMMED_COLUMNS)


def valid_sessions(spark, folder):
    return cleaning.valid_sessions(cleaning.coerce_and_trim(read_archive(spark, folder))).select(TRIMMED_COLUMNS)


def calendar_columns(spark, folder):
    return load_clean(spark, folder).select("row_id", "session_date", "year", "month", "month_name", "quarter")


def clean_mentions(spark, folder, out_folder: str | None = None):
    """Store the clean table for reuse, by year, and return it as stored."""
    out = out_folder or sinks.fresh_folder(spark, "clean")
    return sinks.store(load_clean(spark, folder), f"{out}/clean", partition_by=["year"])


def clean_rejects(spark, folder, out_folder: str | None = None):
    """Store the rows that the load drops, apart from the clean table, and return them as stored."""
    out = out_folder or sinks.fresh_folder(spark, "rejects")
    return sinks.store(cleaning.clean_rejects(read_archive(spark, folder)), f"{out}/rejects")


def save_clean(spark: SparkSession, folder: str, out_folder: str) -> dict[str, str]:
    """Write the clean table and the rejected rows as Parquet under ``out_folder``.

    The clean table is partitioned by year, so later period filters prune files.
    """
    out = out_folder.rstrip("/")
    clean_mentions(spark, folder, out)
    clean_rejects(spark, folder, out)
    return {"clean": f"{out}/clean", "rejects": f"{out}/rejects"}


# Filters -------------------------------------------------------------------

def period_filter(spark, folder, period: str = "last_30"):
    return filters.period_filter(load_clean(spark, folder), period)


def author_filter(spark, folder, authors=PICKED_AUTHORS):
    return filters.author_filter(load_clean(spark, folder), authors)


def status_filter(spark, folder, statuses=PICKED_STATUSES):
    return filters.status_filter(load_clean(spark, folder), statuses)


def bill_filter(spark, folder, pattern: str = PICKED_BILL_PATTERN):
    return filters.bill_filter(load_clean(spark, folder), pattern)


def dashboard_filters(spark, folder, view: Filters = SAVED_VIEW):
    return saved_view(spark, folder, view)[1]


def author_lookup(spark, folder, term: str = AUTHOR_SEARCH_TERM):
    return filters.author_lookup(load_clean(spark, folder), term)


def search_mentions(spark, folder, term: str = SEARCH_TERM):
    return filters.search_mentions(load_clean(spark, folder), term)


# Indicators and reports ------------------------------------------------------

def date_bounds(spark, folder):
    return reports.date_bounds(load_clean(spark, folder))


def facet_values(spark, folder):
    return reports.facet_values(load_clean(spark, folder))


def kpi_event_count(spark, folder, view: Filters = SAVED_VIEW):
    return reports.kpi_event_count(load_clean(spark, folder), view)


def kpi_distinct_counts(spark, folder):
    return reports.kpi_distinct_counts(load_clean(spark, folder))


def kpi_approval_rate(spark, folder):
    return reports.kpi_approval_rate(load_clean(spark, folder))


def status_distribution(spark, folder, view: Filters | None = None):
    return reports.status_distribution(selected(spark, folder, view))


def monthly_counts(spark, folder, view: Filters | None = None):
    return reports.monthly_counts(selected(spark, folder, view))


def author_profile(spark, folder, view: Filters | None = None):
    return reports.author_profile(selected(spark, folder, view))


def author_status_counts(spark, folder):
    return reports.author_status_counts(load_clean(spark, folder))


def author_monthly_counts(spark, folder):
    return reports.author_monthly_counts(load_clean(spark, folder))


def activity_pivot(spark, folder, years=(2024, 2025, 2026), view: Filters | None = None):
    return reports.activity_pivot(selected(spark, folder, view), years)


def top_authors(spark, folder, view: Filters | None = None):
    return reports.top_authors(selected(spark, folder, view))


def most_active_author(spark, folder, view: Filters = SAVED_VIEW):
    return reports.most_active_author(dashboard_filters(spark, folder, view))


def approval_ranking(spark, folder, view: Filters | None = None):
    """The flagship: ten best approval rates among authors with at least three rows."""
    return reports.approval_ranking(selected(spark, folder, view))


def author_bills(spark, folder, author: str = DRILL_DOWN_AUTHOR):
    return reports.author_bills(load_clean(spark, folder), author)


def sorted_detail(spark, folder, key: str = "session_date", ascending: bool = False):
    return reports.sorted_detail(load_clean(spark, folder), key, ascending)


def dashboard_kpis(spark, folder, view: Filters = SAVED_VIEW):
    return reports.dashboard_kpis(load_clean(spark, folder), view)


def preset_period_kpis(spark, folder):
    return reports.preset_period_kpis(load_clean(spark, folder))


def selection_report(spark, folder, view: Filters = SAVED_VIEW, out_folder: str | None = None):
    """Store the columns of the view that the charts use, and return all charts and rankings over them."""
    used = dashboard_filters(spark, folder, view).select("row_id", "session_date", "year", "month", "author", "status")
    return reports.selection_report(sinks.store(used, f"{out_folder or sinks.fresh_folder(spark, 'selection')}/view"))


def approx_monthly_distinct_bills(spark, folder):
    return approx.approx_monthly_distinct_bills(load_clean(spark, folder))


def approx_author_distinct_bills(spark, folder):
    return approx.approx_author_distinct_bills(load_clean(spark, folder))


# Histories -------------------------------------------------------------------

def bill_lifecycle(spark, folder, view: Filters = SAVED_VIEW):
    clean, filtered = saved_view(spark, folder, view)
    return history.bill_lifecycle(clean, filtered)


def bill_timeline(spark, folder, view: Filters = SAVED_VIEW):
    clean, filtered = saved_view(spark, folder, view)
    return history.bill_timeline(clean, filtered)


def search_summary(spark, folder, term: str = SEARCH_TERM):
    return history.search_summary(search_mentions(spark, folder, term))


def search_history(spark, folder, term: str = SEARCH_TERM):
    return history.search_history(search_mentions(spark, folder, term))


def bill_outcome_latency(spark, folder):
    """Days from each bill's first mention to its first approved mention, for bills ever approved."""
    return history.bill_outcome_latency(load_clean(spark, folder))


def status_transitions(spark, folder):
    return history.status_transitions(load_clean(spark, folder))


def status_reversals(spark, folder):
    return history.status_reversals(load_clean(spark, folder))


# Pairs -----------------------------------------------------------------------

def session_author_pairs(spark, folder):
    return pairs.session_author_pairs(load_clean(spark, folder))


def top_partnerships(spark, folder, view: Filters | None = None):
    return pairs.top_partnerships(selected(spark, folder, view))


def top_partnerships_oriented(spark, folder):
    return pairs.top_partnerships_oriented(load_clean(spark, folder))


# De-duplicated table reports ---------------------------------------------------

def dedup_mentions(spark, folder):
    return load_dedup(spark, folder)


def duplicate_report(spark, folder):
    return dedup.duplicate_report(load_clean(spark, folder))


def mention_status_distribution(spark, folder):
    return reports.status_distribution(load_dedup(spark, folder, "status"))


def mention_monthly_counts(spark, folder):
    return reports.monthly_counts(load_dedup(spark, folder, "session_date"))


def mention_top_authors(spark, folder):
    return quality.mention_top_authors(load_dedup(spark, folder, "author"))


def chronological_preview(spark, folder):
    return quality.chronological_preview(load_dedup(spark, folder))


def quality_score(spark, folder):
    return quality.quality_score(load_dedup(spark, folder, "status", "attendees"))


def summary_report(spark, folder):
    return quality.summary_report(load_dedup(spark, folder, "session_date", "author", "status", "attendees"))


def quality_by_source(spark, folder):
    return quality.quality_by_source(load_dedup(spark, folder, "status", "attendees"))


# Checks against the roster -----------------------------------------------------

def unknown_authors(spark, folder):
    return quality.unknown_authors(load_clean(spark, folder), read_roster(spark, folder))


def attendee_roster_check(spark, folder):
    return quality.attendee_roster_check(load_clean(spark, folder), read_roster(spark, folder))


def member_attendance(spark, folder):
    return quality.member_attendance(load_clean(spark, folder))


# Export ------------------------------------------------------------------------

EXPORT_COLUMNS = [c for c in cleaning.CLEAN_COLUMNS if c != "row_id"]


def export_view(view: DataFrame) -> DataFrame:
    """The export rows: all clean columns but row id, newest first, with their line position."""
    ranked = global_position(view, ["session_date", "row_id"], descending=["session_date"])
    return ranked.select("position", *EXPORT_COLUMNS)


def write_export(view: DataFrame, out_folder: str, stamp: dt.date = EXPORT_STAMP) -> str:
    """Write the sorted view as ``mentions_YYYYMMDD.csv`` in ``out_folder``; returns its path."""
    return write_export_rows(export_view(view), out_folder, stamp)


def write_export_rows(rows: DataFrame, out_folder: str, stamp: dt.date) -> str:
    ordered = rows.orderBy("position").select(*EXPORT_COLUMNS)
    return sinks.write_single_csv(ordered, out_folder, f"mentions_{stamp:%Y%m%d}.csv")


def filtered_export(spark, folder, stamp: dt.date = EXPORT_STAMP, out_folder: str | None = None,
                    view: Filters | None = None):
    """Write the export CSV named with ``stamp``, and return its rows with their line positions."""
    out = out_folder or sinks.fresh_folder(spark, "export")
    rows = sinks.store(export_view(selected(spark, folder, view)), f"{out}/rows")
    write_export_rows(rows, out, stamp)
    return rows
