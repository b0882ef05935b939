"""Reports over a filtered view, and the error of the approximate distinct counts."""

import os

import pytest
from pyspark.sql import functions as F

from plenario.config import Filters
from plenario.plans import dashboard

VIEW = Filters(authors=("Beto da Feira", "Alda Correia"), bill_pattern="/2025")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_reports_cover_only_the_selected_rows(spark, folder):
    chosen = [r for r in dashboard.load_clean(spark, folder).collect() if r["author"] in VIEW.authors and "/2025" in r["bill_id"]]
    assert chosen
    for job in (dashboard.status_distribution, dashboard.monthly_counts, dashboard.author_profile, dashboard.top_authors):
        assert sum(r["n"] for r in job(spark, folder, view=VIEW).collect()) == len(chosen), job.__name__
    assert {r["author"] for r in dashboard.approval_ranking(spark, folder, view=VIEW).collect()} <= set(VIEW.authors)
    assert dashboard.top_partnerships(spark, folder, view=VIEW).count() <= 1
    assert dashboard.activity_pivot(spark, folder, view=VIEW).count() > 0


@pytest.mark.parametrize("job, key", [
    (dashboard.approx_monthly_distinct_bills, "trunc(session_date, 'month')"),
    (dashboard.approx_author_distinct_bills, "author"),
])
def test_approximate_counts_stay_within_five_percent(spark, folder, job, key):
    exact = dict(map(tuple, dashboard.load_clean(spark, folder).groupBy(F.expr(key)).agg(F.count_distinct("bill_id")).collect()))
    estimated = {r[0]: r[1] for r in job(spark, folder).collect()}
    assert estimated.keys() == exact.keys()
    for group, n in exact.items():
        assert abs(estimated[group] - n) <= max(1, 0.05 * n), group
