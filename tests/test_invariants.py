"""Invariants over the stored test tables: totals agree, results survive repartitioning, re-runs change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from plenario.operators import cleaning, dedup, reports
from plenario.plans import dashboard, extraction
from plenario.sources.tables import read_archive, read_roster, read_transcript_files, read_video_pages


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_distributions_sum_to_the_row_count(spark, folder):
    clean = dashboard.load_clean(spark, folder)
    n = clean.count()
    assert total(reports.status_distribution(clean), "n") == n
    assert total(reports.monthly_counts(clean), "n") == n
    assert abs(total(reports.status_distribution(clean), "pct") - 100.0) < 1e-9
    pivot = reports.activity_pivot(clean)
    in_years = clean.where(F.col("year").isin(2024, 2025, 2026)).count()
    assert total(pivot, "y2024") + total(pivot, "y2025") + total(pivot, "y2026") == in_years
    per_author = reports.author_status_counts(clean).groupBy("author").agg(F.sum("pct").alias("p")).collect()
    assert all(abs(r["p"] - 100.0) < 1e-9 for r in per_author)


def test_clean_and_rejects_partition_the_archive(spark, folder):
    archive = read_archive(spark, folder)
    assert cleaning.clean_mentions(archive).count() + cleaning.clean_rejects(archive).count() == archive.count()


def test_dashboard_results_do_not_depend_on_partitioning(spark, folder):
    archive = read_archive(spark, folder)
    clean_a = cleaning.clean_mentions(archive)
    clean_b = cleaning.clean_mentions(archive.repartition(7, "author"))
    for job in (reports.approval_ranking, reports.top_authors, dedup.dedup_clean):
        a = sorted(map(tuple, job(clean_a).collect()))
        b = sorted(map(tuple, job(clean_b).collect()))
        assert a == b, job.__name__


def test_dedup_is_idempotent_on_the_archive(spark, folder):
    once = dashboard.load_dedup(spark, folder)
    twice = dedup.dedup_clean(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_extraction_does_not_depend_on_partitioning(spark, folder):
    files = read_transcript_files(spark, folder)
    pages, roster = read_video_pages(spark, folder), read_roster(spark, folder)
    a = extraction.mentions_from_outcomes(extraction.file_outcomes(
        extraction.scan_files(files), pages, roster)).collect()
    b = extraction.mentions_from_outcomes(extraction.file_outcomes(
        extraction.scan_files(files.repartition(5)), pages.repartition(3), roster)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    stats = extraction.extraction_stats(spark, folder).first()
    assert stats["n_mentions"] == len(a)
    assert stats["n_dated_body"] + stats["n_dated_title"] + stats["n_undated"] + stats["n_unreadable"] == \
        stats["n_files"]
