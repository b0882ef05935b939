"""Each dashboard job against its reference SQL run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from plenario.plans import archive_upkeep, dashboard, dashboard_sql
from tests.compare import assert_same_rows

CASES = {
    "coerce_and_trim": (dashboard.coerce_and_trim, dashboard_sql.COERCE_AND_TRIM),
    "valid_sessions": (dashboard.valid_sessions, dashboard_sql.VALID_SESSIONS),
    "calendar_columns": (dashboard.calendar_columns, dashboard_sql.CALENDAR_COLUMNS),
    "clean_mentions": (dashboard.clean_mentions, dashboard_sql.CLEAN_MENTIONS),
    "clean_rejects": (dashboard.clean_rejects, dashboard_sql.CLEAN_REJECTS),
    "period_filter": (dashboard.period_filter, dashboard_sql.PERIOD_FILTER),
    "author_filter": (dashboard.author_filter, dashboard_sql.AUTHOR_FILTER),
    "status_filter": (dashboard.status_filter, dashboard_sql.STATUS_FILTER),
    "bill_filter": (dashboard.bill_filter, dashboard_sql.BILL_FILTER),
    "author_lookup": (dashboard.author_lookup, dashboard_sql.AUTHOR_LOOKUP),
    "search_mentions": (dashboard.search_mentions, dashboard_sql.SEARCH_MENTIONS),
    "dashboard_filters": (dashboard.dashboard_filters, dashboard_sql.DASHBOARD_FILTERS),
    "date_bounds": (dashboard.date_bounds, dashboard_sql.DATE_BOUNDS),
    "facet_values": (dashboard.facet_values, dashboard_sql.FACET_VALUES),
    "kpi_event_count": (dashboard.kpi_event_count, dashboard_sql.KPI_EVENT_COUNT),
    "kpi_distinct_counts": (dashboard.kpi_distinct_counts, dashboard_sql.KPI_DISTINCT_COUNTS),
    "kpi_approval_rate": (dashboard.kpi_approval_rate, dashboard_sql.KPI_APPROVAL_RATE),
    "status_distribution": (dashboard.status_distribution, dashboard_sql.STATUS_DISTRIBUTION),
    "monthly_counts": (dashboard.monthly_counts, dashboard_sql.MONTHLY_COUNTS),
    "author_profile": (dashboard.author_profile, dashboard_sql.AUTHOR_PROFILE),
    "author_status_counts": (dashboard.author_status_counts, dashboard_sql.AUTHOR_STATUS_COUNTS),
    "author_monthly_counts": (dashboard.author_monthly_counts, dashboard_sql.AUTHOR_MONTHLY_COUNTS),
    "activity_pivot": (dashboard.activity_pivot, dashboard_sql.ACTIVITY_PIVOT),
    "top_authors": (dashboard.top_authors, dashboard_sql.TOP_AUTHORS),
    "most_active_author": (dashboard.most_active_author, dashboard_sql.MOST_ACTIVE_AUTHOR),
    "approval_ranking": (dashboard.approval_ranking, dashboard_sql.APPROVAL_RANKING),
    "author_bills": (dashboard.author_bills, dashboard_sql.AUTHOR_BILLS),
    "sorted_detail": (dashboard.sorted_detail, dashboard_sql.SORTED_DETAIL),
    "preset_period_kpis": (dashboard.preset_period_kpis, dashboard_sql.PRESET_PERIOD_KPIS),
    "dashboard_kpis": (dashboard.dashboard_kpis, dashboard_sql.DASHBOARD_KPIS),
    "bill_lifecycle": (dashboard.bill_lifecycle, dashboard_sql.BILL_LIFECYCLE),
    "bill_timeline": (dashboard.bill_timeline, dashboard_sql.BILL_TIMELINE),
    "search_summary": (dashboard.search_summary, dashboard_sql.SEARCH_SUMMARY),
    "search_history": (dashboard.search_history, dashboard_sql.SEARCH_HISTORY),
    "status_reversals": (dashboard.status_reversals, dashboard_sql.STATUS_REVERSALS),
    "status_transitions": (dashboard.status_transitions, dashboard_sql.STATUS_TRANSITIONS),
    "canonical_mentions": (archive_upkeep.canonical_mentions, dashboard_sql.CANONICAL_MENTIONS),
    "selection_report": (dashboard.selection_report, dashboard_sql.SELECTION_REPORT),
    "bill_outcome_latency": (dashboard.bill_outcome_latency, dashboard_sql.BILL_OUTCOME_LATENCY),
    "session_author_pairs": (dashboard.session_author_pairs, dashboard_sql.SESSION_AUTHOR_PAIRS),
    "top_partnerships": (dashboard.top_partnerships, dashboard_sql.TOP_PARTNERSHIPS),
    "top_partnerships_oriented": (dashboard.top_partnerships_oriented, dashboard_sql.TOP_PARTNERSHIPS_ORIENTED),
    "dedup_mentions": (dashboard.dedup_mentions, dashboard_sql.DEDUP_MENTIONS),
    "duplicate_report": (dashboard.duplicate_report, dashboard_sql.DUPLICATE_REPORT),
    "mention_status_distribution": (dashboard.mention_status_distribution, dashboard_sql.MENTION_STATUS_DISTRIBUTION),
    "mention_monthly_counts": (dashboard.mention_monthly_counts, dashboard_sql.MENTION_MONTHLY_COUNTS),
    "mention_top_authors": (dashboard.mention_top_authors, dashboard_sql.MENTION_TOP_AUTHORS),
    "chronological_preview": (dashboard.chronological_preview, dashboard_sql.CHRONOLOGICAL_PREVIEW),
    "quality_score": (dashboard.quality_score, dashboard_sql.QUALITY_SCORE),
    "quality_by_source": (dashboard.quality_by_source, dashboard_sql.QUALITY_BY_SOURCE),
    "summary_report": (dashboard.summary_report, dashboard_sql.SUMMARY_REPORT),
    "unknown_authors": (dashboard.unknown_authors, dashboard_sql.UNKNOWN_AUTHORS),
    "member_attendance": (dashboard.member_attendance, dashboard_sql.MEMBER_ATTENDANCE),
    "attendee_roster_check": (dashboard.attendee_roster_check, dashboard_sql.ATTENDEE_ROSTER_CHECK),
    "filtered_export": (dashboard.filtered_export, dashboard_sql.FILTERED_EXPORT),
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in ("mention_records", "council_members"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder_name, name):
    root = os.path.dirname(data_root.rstrip("/")) if folder_name == "odd" and not os.path.isdir(
        os.path.join(data_root, "odd")) else data_root
    folder = os.path.join(root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    job, sql = CASES[name]
    actual = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(actual, duckdb_rows(folder, sql), f"{name} @ {folder_name}")
