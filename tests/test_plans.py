"""Physical-plan checks: no Python evaluation, no Cartesian product, no nested-loop join, pruned scans."""

import contextlib
import io
import os

import pytest

from plenario.plans import archive_upkeep, corpus_reports, dashboard, extraction

JOBS = {
    **{name: getattr(dashboard, name) for name in [
        "date_bounds", "facet_values", "kpi_event_count", "kpi_distinct_counts", "kpi_approval_rate",
        "status_distribution", "monthly_counts", "author_profile", "author_status_counts", "author_monthly_counts",
        "activity_pivot", "top_authors", "most_active_author", "approval_ranking", "author_bills", "sorted_detail",
        "preset_period_kpis", "dashboard_kpis", "bill_lifecycle", "bill_timeline", "search_summary",
        "search_history", "status_reversals", "bill_outcome_latency", "session_author_pairs", "top_partnerships",
        "top_partnerships_oriented", "dedup_mentions", "duplicate_report", "quality_score", "summary_report",
        "quality_by_source", "unknown_authors", "attendee_roster_check", "member_attendance", "filtered_export",
        "approx_monthly_distinct_bills", "approx_author_distinct_bills", "status_transitions", "selection_report"]},
    **{name: getattr(archive_upkeep, name) for name in ["canonical_mentions", "archive_drift"]},
    **{name: getattr(corpus_reports, name) for name in [
        "corpus_listing", "duplicate_transcripts", "extraction_log", "session_digest", "title_fetch_list", "transcript_search"]},
    **{name: getattr(extraction, name) for name in [
        "transcript_scan", "corpus_inventory", "video_ids", "page_titles", "title_dates", "body_dates",
        "session_dates", "title_lookup", "bill_mentions", "first_mentions", "mention_contexts", "mention_status",
        "roll_call_blocks", "numeric_dates", "formal_bill_refs", "vote_blocks", "author_by_cue",
        "author_by_proximity", "attendance", "mention_authors", "extract_mentions", "extraction_stats",
        "files_per_date", "member_attendance_rate", "extracted_author_summary"]},
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_forbidden_operator(spark, data_root, name):
    plan = plan_text(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_flagship_reads_only_the_columns_it_needs(spark, data_root):
    plan = plan_text(dashboard.approval_ranking(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<session_date:string,author:string,status:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_inventory_does_not_read_contents(spark, data_root):
    plan = plan_text(extraction.corpus_inventory(spark, os.path.join(data_root, "sf0.001")))
    assert "content" not in plan.split("ReadSchema:")[1].splitlines()[0]


@pytest.mark.parametrize("name", ["attendance", "mention_authors", "extraction_stats", "member_attendance_rate",
                                  "extraction_log", "session_digest", "transcript_search"])
def test_extraction_reads_the_corpus_once(spark, data_root, name):
    plan = plan_text(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    assert sum("ReadSchema:" in line and "content:binary" in line for line in plan.splitlines()) == 1


def test_deduplicated_report_reads_only_the_columns_it_needs(spark, data_root):
    plan = plan_text(dashboard.mention_monthly_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<row_no:bigint,session_date:string,bill_id:string,source:string>" in plan


@pytest.mark.parametrize("name", ["kpi_event_count", "dashboard_kpis"])
def test_headline_figures_read_the_archive_at_most_twice(spark, data_root, name):
    plan = plan_text(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    assert 1 <= sum("ReadSchema:" in line for line in plan.splitlines()) <= 2


@pytest.mark.parametrize("name", ["facet_values", "sorted_detail", "author_bills", "bill_timeline", "search_history",
                                  "status_reversals", "status_transitions"])
def test_ordered_jobs_store_nothing_in_between(spark, data_root, name):
    assert "ExistingRDD" not in plan_text(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
