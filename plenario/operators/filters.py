"""The dashboard's filters over the clean table.

A period is measured back from the table's latest session date. That date is
computed once as an uncorrelated scalar subquery, so the filter needs neither a
join nor a global window. Filters that are not set are left out of the plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenario.config import PERIOD_PRESETS, Filters
from plenario.functions.text import java_quote


def latest_date(clean: DataFrame) -> Column:
    """The latest session date of ``clean``, as a scalar subquery column."""
    return clean.select(F.max("session_date")).scalar()


def period_condition(clean: DataFrame, period: str, start: dt.date | None = None,
                     end: dt.date | None = None) -> Column | None:
    """Predicate for a preset (``last_30``, ``last_90``, ``last_180``, ``all``) or ``custom``.

    Both ends are inclusive, so "last 30 days" spans 31 calendar days. A preset ends at the latest date of ``clean``, which no
    row exceeds.
    """
    d = F.col("session_date")
    if period == "custom":
        if start is None or end is None:
            raise ValueError("a custom period needs both start and end")
        return d.between(F.lit(start), F.lit(end))
    if period not in PERIOD_PRESETS:
        raise ValueError(f"unknown period {period!r}")
    days = PERIOD_PRESETS[period]
    if days is None:
        return None
    return d >= F.date_sub(latest_date(clean), days)


def period_filter(clean: DataFrame, period: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    cond = period_condition(clean, period, start, end)
    return clean if cond is None else clean.where(cond)


def author_condition(authors: Sequence[str]) -> Column | None:
    return F.col("author").isin(list(authors)) if authors else None


def author_filter(view: DataFrame, authors: Sequence[str]) -> DataFrame:
    """Rows whose author equals one of ``authors``; an empty selection keeps all."""
    cond = author_condition(authors)
    return view if cond is None else view.where(cond)


def status_condition(statuses: Sequence[str]) -> Column | None:
    return F.col("status").isin(list(statuses)) if statuses else None


def status_filter(view: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Rows whose status equals one of ``statuses``; an empty selection keeps all."""
    cond = status_condition(statuses)
    return view if cond is None else view.where(cond)


def search_pattern(term: str, literal: bool = False) -> str:
    """Unanchored, case-insensitive Java pattern for a search term, with Unicode classes."""
    return "(?iuU)" + (java_quote(term) if literal else term)


def bill_condition(pattern: str, literal: bool = False) -> Column | None:
    return F.col("bill_id").rlike(search_pattern(pattern, literal)) if pattern else None


def bill_filter(view: DataFrame, pattern: str, literal: bool = False) -> DataFrame:
    """Rows whose bill id contains a match of ``pattern``; an empty pattern keeps all."""
    cond = bill_condition(pattern, literal)
    return view if cond is None else view.where(cond)


def filters_condition(clean: DataFrame, filters: Filters) -> Column | None:
    """All set filters of ``filters`` combined with AND; None when none is set."""
    parts = [
        period_condition(clean, filters.period, filters.start, filters.end),
        author_condition(filters.authors),
        status_condition(filters.statuses),
        bill_condition(filters.bill_pattern),
    ]
    cond = None
    for part in parts:
        if part is not None:
            cond = part if cond is None else cond & part
    return cond


def dashboard_filters(clean: DataFrame, filters: Filters) -> DataFrame:
    """The dashboard's filtered view of ``clean``."""
    cond = filters_condition(clean, filters)
    return clean if cond is None else clean.where(cond)


def author_lookup(view: DataFrame, term: str) -> DataFrame:
    """Distinct authors containing ``term`` as a literal, case-insensitive substring."""
    authors = view.select("author").distinct()
    if not term:
        return authors
    return authors.where(F.lower("author").contains(term.lower()))


def search_mentions(clean: DataFrame, term: str, literal: bool = False) -> DataFrame:
    """Clean rows whose bill id, author or status matches ``term``; filters are ignored.

    An empty term finds nothing.
    """
    if not term:
        return clean.where(F.lit(False))
    p = search_pattern(term, literal)
    return clean.where(F.col("bill_id").rlike(p) | F.col("author").rlike(p) | F.col("status").rlike(p))
