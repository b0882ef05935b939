"""Date expressions of the extraction rules: long-form, numeric and title dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plenario.config import MONTHS_PT, ExtractionRules
from plenario.functions import patterns


def month_number(name: Column) -> Column:
    """Month number of a Portuguese month name in any case."""
    months = F.create_map(*[F.lit(x) for i, m in enumerate(MONTHS_PT) for x in (m, i + 1)])
    return F.try_element_at(months, F.lower(name))


def make_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar date from parts; null for an impossible date or unparsable parts."""
    y, m, d = (c.try_cast("int") for c in (year, month, day))
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def _in_window(year: Column, rules: ExtractionRules) -> Column:
    return year.between(rules.first_year, rules.last_year)


def body_date(text: Column, rules: ExtractionRules = ExtractionRules()) -> Column:
    """First long-form date with day 1-31 in the first ``rules.body_date_chars`` characters.

    Matches are found left to right without overlap; a match with an impossible
    calendar date (31 de fevereiro) gives null rather than moving on.
    """
    head = F.substring(text, 1, rules.body_date_chars)
    p = F.lit(patterns.long_date(rules))
    found = F.arrays_zip(
        F.regexp_extract_all(head, p, 1).alias("day"),
        F.regexp_extract_all(head, p, 2).alias("month"),
        F.regexp_extract_all(head, p, 3).alias("year"),
    )
    plausible = F.filter(found, lambda x: x["day"].try_cast("int").between(1, 31))
    first = F.get(plausible, 0)
    return make_date(first["year"], month_number(first["month"]), first["day"])


def title_date(title: Column, rules: ExtractionRules = ExtractionRules()) -> Column:
    """Date of a page title by three formats in priority order.

    Only the first match of each format is examined. A format whose first
    match has a year outside the window (or no match) passes to the next; a
    format that applies gives its calendar date, or null if impossible.
    """
    def group(pattern: str, i: int) -> Column:
        return F.regexp_extract(title, pattern, i)

    full_year = F.nullif(group(patterns.TITLE_DATE_FULL_YEAR, 3), F.lit("")).try_cast("int")
    short = F.nullif(group(patterns.TITLE_DATE_SHORT_YEAR, 3), F.lit("")).try_cast("int")
    short_year = F.lit(2000) + short
    long_form = patterns.long_date(rules)
    long_day = F.nullif(group(long_form, 1), F.lit(""))
    return (
        F.when(_in_window(full_year, rules),
               make_date(full_year, group(patterns.TITLE_DATE_FULL_YEAR, 2), group(patterns.TITLE_DATE_FULL_YEAR, 1)))
        .when(_in_window(short_year, rules),
              make_date(short_year, group(patterns.TITLE_DATE_SHORT_YEAR, 2), group(patterns.TITLE_DATE_SHORT_YEAR, 1)))
        .when(long_day.isNotNull(),
              make_date(group(long_form, 3), month_number(group(long_form, 2)), long_day))
    )


def numeric_date(text: Column) -> Column:
    """First ``DD/MM/YYYY`` anywhere, any year; null when impossible or absent."""
    p = patterns.NUMERIC_DATE
    return make_date(F.regexp_extract(text, p, 3), F.regexp_extract(text, p, 2), F.regexp_extract(text, p, 1))
