"""Indicators, distributions, rankings and drill-downs over a mention view.

Each function takes a view (the clean table or a filtered view of it) and
returns an aggregate. Aggregates are grouped counts with map-side partial
aggregation; shares over a whole result are taken on the aggregated rows, never
on the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenario.config import PERIOD_PRESETS, Filters
from plenario.functions.text import first_word
from plenario.operators.filters import filters_condition, latest_date
from plenario.operators.ordering import global_position, position_within, rank_small, top_k
from plenario.operators.pairs import top_partnerships


def is_approved() -> Column:
    """A row is approved when its status contains 'aprovado' in any case."""
    return F.lower(F.col("status")).contains("aprovado")


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as an unrounded double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def in_view(clean: DataFrame, filters: Filters) -> Column:
    """Whether a row of ``clean`` is in the view that ``filters`` selects."""
    condition = filters_condition(clean, filters)
    return F.lit(True) if condition is None else condition


def month_start() -> Column:
    return F.trunc(F.col("session_date"), "month").alias("month_start")


def date_bounds(view: DataFrame) -> DataFrame:
    """Earliest and latest session date (both null on an empty view)."""
    return view.agg(F.min("session_date").alias("min_date"), F.max("session_date").alias("max_date"))


def facet_values(view: DataFrame) -> DataFrame:
    """Sorted distinct authors, statuses and bills, ranked within each facet by code point.

    Only distinct values are ranked, in buckets of values that begin alike, so
    a facet with a very large vocabulary (dirty bill ids) is spread over many
    tasks instead of one window partition.
    """
    facets = None
    for facet, column in (("author", "author"), ("status", "status"), ("bill", "bill_id")):
        part = view.select(F.lit(facet).alias("facet"), F.col(column).alias("value")).distinct()
        facets = part if facets is None else facets.unionByName(part)
    ranked = position_within(facets, ["facet"], ["value"], "rank")
    return ranked.select("facet", "value", F.col("rank").cast("int").alias("rank"))


def kpi_event_count(clean: DataFrame, filters: Filters) -> DataFrame:
    """Rows of ``clean`` that ``filters`` selects, and that count minus all rows (null when equal)."""
    n_events = F.count_if(in_view(clean, filters))
    return clean.agg(n_events.alias("n_events"), F.nullif(n_events - F.count(F.lit(1)), F.lit(0)).alias("delta"))


def kpi_distinct_counts(view: DataFrame) -> DataFrame:
    """Distinct bills and distinct session dates (a session is a date, not a file)."""
    return view.agg(
        F.count_distinct("bill_id").alias("n_bills"),
        F.count_distinct("session_date").alias("n_sessions"),
    )


def kpi_approval_rate(view: DataFrame) -> DataFrame:
    """Approved rows and their percentage of the view; 0 when the view is empty."""
    n = F.count(F.lit(1))
    approved = F.count_if(is_approved())
    return view.agg(
        approved.alias("n_approved"),
        F.coalesce(percent(approved, n), F.lit(0.0)).alias("approval_pct"),
    )


def status_distribution(view: DataFrame) -> DataFrame:
    """Rows and share per status, ranked largest first, ties by status."""
    counts = view.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.withColumn("pct", percent(F.col("n"), total))
    return rank_small(shares, [F.desc("n"), F.col("status")]).select("status", "n", "pct", "rank")


def monthly_counts(view: DataFrame) -> DataFrame:
    """Rows per calendar month that has any; empty months are absent."""
    return view.groupBy(month_start()).agg(F.count(F.lit(1)).alias("n"))


def author_profile(view: DataFrame) -> DataFrame:
    """Per author: rows, approved rows, approval rate, first and last date."""
    n = F.count(F.lit(1))
    approved = F.count_if(is_approved())
    return view.groupBy("author").agg(
        n.alias("n"),
        approved.alias("n_approved"),
        percent(approved, n).alias("approval_pct"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
    )


def author_status_counts(view: DataFrame) -> DataFrame:
    """Rows per (author, status) and each status's share of the author's rows."""
    counts = view.groupBy("author", "status").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("author").agg(F.sum("n").alias("__author_n"))
    return (
        counts.join(totals, "author")
        .select("author", "status", "n", percent(F.col("n"), F.col("__author_n")).alias("pct"))
    )


def author_monthly_counts(view: DataFrame) -> DataFrame:
    """Rows per (author, month) that has any."""
    return view.groupBy("author", month_start()).agg(F.count(F.lit(1)).alias("n"))


def activity_pivot(view: DataFrame, years: Sequence[int] = (2024, 2025, 2026)) -> DataFrame:
    """Month-by-year counts labelled by true month number; missing cells are 0.

    The years are given, so the pivot needs no extra job to find them.
    """
    years = list(years)
    pivot = (
        view.where(F.col("year").isin(years))
        .groupBy("month")
        .pivot("year", years)
        .agg(F.count(F.lit(1)))
    )
    cols = [F.col("month").cast("int").alias("month")]
    for y in years:
        cols.append(F.coalesce(F.col(str(y)), F.lit(0)).cast("long").alias(f"y{y}"))
    return pivot.select(cols)


def top_authors(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most rows, ties by author, ranked 1..k."""
    counts = view.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.desc("n"), F.col("author")]).select("rank", "author", "n")


def most_active_author(view: DataFrame) -> DataFrame:
    """The author with the most rows, its first word and count; ``'N/A'`` when empty.

    The top-1 of the per-author counts is folded by a global aggregate into
    exactly one row, so an empty view still yields a row.
    """
    counts = view.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, 1, [F.desc("n"), F.col("author")])
    folded = top.agg(F.first("author", ignorenulls=True).alias("author"), F.first("n", ignorenulls=True).alias("n"))
    return folded.select(
        F.coalesce(F.col("author"), F.lit("N/A")).alias("author"),
        F.coalesce(first_word(F.col("author")), F.lit("N/A")).alias("first_word"),
        F.col("n").cast("long").alias("n"),
    )


def approval_ranking(view: DataFrame, k: int = 10, min_rows: int = 3) -> DataFrame:
    """The ``k`` highest approval rates among authors with at least ``min_rows`` rows."""
    profile = author_profile(view).where(F.col("n") >= min_rows)
    return top_k(profile, k, [F.desc("approval_pct"), F.col("author")]).select(
        "rank", "author", "approval_pct", "n", "n_approved")


def author_bills(view: DataFrame, author: str) -> DataFrame:
    """One author's rows newest first: date, bill and status with a 1-based position."""
    rows = view.where(F.col("author") == author).select("row_id", "session_date", "bill_id", "status")
    ranked = global_position(rows, ["session_date", "row_id"], descending=["session_date"])
    return ranked.select("position", "session_date", "bill_id", "status")


SORT_KEYS = ("session_date", "bill_id", "author", "status")


def sorted_detail(view: DataFrame, key: str = "session_date", ascending: bool = False) -> DataFrame:
    """The detail table: rows sorted by ``key`` (then row id), without the votes column."""
    if key not in SORT_KEYS:
        raise ValueError(f"cannot sort by {key!r}")
    rows = view.select("row_id", "session_date", "bill_id", "author", "status", "attendees", "source")
    ranked = global_position(rows, [key, "row_id"], descending=[] if ascending else [key])
    return ranked.select("position", "session_date", "bill_id", "author", "status", "attendees", "source")


REPORT_COLUMNS = {"rank": "int", "label": "string", "n": "long", "pct": "double", "first_date": "date", "last_date": "date"}


def selection_report(view: DataFrame) -> DataFrame:
    """Every chart and ranking of the dashboard over ``view``, as one table of (report, rank, label, figures).

    Reports without a rank of their own are numbered by label. ``view`` is read once per report, so a costly one should be
    stored first.
    """
    month = F.date_format("month_start", "yyyy-MM")
    months = monthly_counts(view).select(month.alias("label"), "n")
    pivot = activity_pivot(view)
    cells = pivot.select(F.explode(F.array(*[
        F.struct(F.concat(F.lit(f"{c[1:]}-"), F.lpad(F.col("month").cast("string"), 2, "0")).alias("label"), F.col(c).alias("n"))
        for c in pivot.columns if c != "month"])).alias("cell")).select("cell.*")
    profile = author_profile(view).select(F.col("author").alias("label"), "n", F.col("approval_pct").alias("pct"), "first_date", "last_date")
    parts = {
        "status_distribution": status_distribution(view).withColumnRenamed("status", "label"),
        "monthly_counts": rank_small(months, ["label"]),
        "top_authors": top_authors(view).withColumnRenamed("author", "label"),
        "author_profile": global_position(profile, ["label"], "rank"),
        "approval_ranking": approval_ranking(view).withColumnsRenamed({"author": "label", "approval_pct": "pct"}),
        "activity_pivot": rank_small(cells, ["label"]),
        "top_partnerships": top_partnerships(view).withColumnRenamed("n_sessions", "n"),
    }
    tables = [
        part.select(F.lit(name).alias("report"), *[
            (F.col(c) if c in part.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS.items()])
        for name, part in parts.items()]
    return reduce(DataFrame.unionByName, tables)


def headline_counts(view: DataFrame) -> list[Column]:
    """The shared headline aggregates: rows, distinct bills and dates, approvals."""
    n = F.count(F.lit(1))
    approved = F.count_if(is_approved())
    return [
        n.alias("n_events"),
        F.count_distinct("bill_id").alias("n_bills"),
        F.count_distinct("session_date").alias("n_sessions"),
        approved.alias("n_approved"),
        F.coalesce(percent(approved, n), F.lit(0.0)).alias("approval_pct"),
    ]


def preset_period_kpis(clean: DataFrame) -> DataFrame:
    """Headline counts for each period preset at once.

    Each row is tagged with every preset it belongs to (at most four), so one
    grouped aggregate serves all presets in a single scan.
    """
    top = latest_date(clean)
    d = F.col("session_date")
    tags = []
    for preset, days in PERIOD_PRESETS.items():
        if days is None:
            tags.append(F.lit(preset))
        else:
            tags.append(F.when(d >= F.date_sub(top, days), F.lit(preset)))
    tagged = clean.select("*", F.explode(F.array_compact(F.array(*tags))).alias("preset"))
    agg = tagged.groupBy("preset").agg(*headline_counts(tagged))
    presets = clean.sparkSession.createDataFrame([(p,) for p in PERIOD_PRESETS], "preset string")
    return (
        presets.join(agg, "preset", "left")
        .select(
            "preset",
            F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
            F.coalesce("n_bills", F.lit(0)).cast("long").alias("n_bills"),
            F.coalesce("n_sessions", F.lit(0)).cast("long").alias("n_sessions"),
            F.coalesce("n_approved", F.lit(0)).cast("long").alias("n_approved"),
            F.coalesce("approval_pct", F.lit(0.0)).alias("approval_pct"),
        )
    )


def dashboard_kpis(clean: DataFrame, filters: Filters) -> DataFrame:
    """All headline figures of the view that ``filters`` selects, in one row.

    Every row counts once for its author, its bill and its date, so one pass over the table gives the rows, the distinct
    bills and dates, and the most active author.
    """
    facets = {"author": F.col("author"), "bill": F.col("bill_id"), "date": F.col("session_date").cast("string")}
    tagged = clean.select(
        in_view(clean, filters).alias("chosen"), is_approved().alias("approved"), "session_date",
        F.explode(F.array(*[F.struct(F.lit(k).alias("facet"), v.alias("value")) for k, v in facets.items()])).alias("of"))
    values = tagged.groupBy("of.facet", "of.value").agg(
        F.count_if("chosen").alias("n"), F.count_if(F.col("chosen") & F.col("approved")).alias("n_approved"),
        F.count(F.lit(1)).alias("n_all"), F.max("session_date").alias("last_date"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("facet") == "author", F.col(column))), F.lit(0))

    def distinct(facet: str) -> Column:
        return F.count_if((F.col("facet") == facet) & (F.col("n") > 0))

    rank = F.when((F.col("facet") == "author") & (F.col("n") > 0), F.struct(-F.col("n"), "value"))
    top = F.min_by(F.struct("value", "n"), rank)
    return values.agg(
        total("n").alias("n_events"), total("n_all").alias("n_clean"), distinct("bill").alias("n_bills"),
        distinct("date").alias("n_sessions"), total("n_approved").alias("n_approved"), top.alias("top"),
        F.max("last_date").alias("max_date"),
    ).select(
        "n_events", F.nullif(F.col("n_events") - F.col("n_clean"), F.lit(0)).alias("delta"),
        "n_bills", "n_sessions", "n_approved",
        F.coalesce(percent(F.col("n_approved"), F.col("n_events")), F.lit(0.0)).alias("approval_pct"),
        F.coalesce(first_word(F.col("top.value")), F.lit("N/A")).alias("top_author_word"),
        F.col("top.n").alias("top_author_n"), "max_date",
    )
