"""Approximate distinct counts for very large archives.

HyperLogLog++ sketches merge map-side, so the shuffle carries one small
sketch per group and partition instead of the distinct values themselves.
With a relative standard deviation of 1% the estimates stay far inside a 5%
error bound; small groups are counted exactly by the sketch's sparse mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenario.operators.reports import month_start

DEFAULT_RSD = 0.01


def approx_monthly_distinct_bills(view: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct bills per calendar month that has any row."""
    return view.groupBy(month_start()).agg(
        F.approx_count_distinct("bill_id", rsd).cast("double").alias("n_bills_est"))


def approx_author_distinct_bills(view: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct bills and session dates per author."""
    return view.groupBy("author").agg(
        F.approx_count_distinct("bill_id", rsd).cast("double").alias("n_bills_est"),
        F.approx_count_distinct("session_date", rsd).cast("double").alias("n_sessions_est"))
