"""Dashboard load: coerce, trim, keep valid sessions, add calendar columns.

Input is the stored archive (``row_no`` plus seven text columns). Every step is
a narrow projection or filter, so the whole load is one scan stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenario.config import CLEAN_MIN_DATE, MISSING_TEXT, VOTES_NOT_AVAILABLE
from plenario.functions.text import strip_space

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

CLEAN_COLUMNS = [
    "row_id", "session_date", "bill_id", "author", "status", "votes",
    "attendees", "source", "year", "month", "month_name", "quarter",
]
BASE_COLUMNS = CLEAN_COLUMNS[:8]


def parse_iso_date(raw: Column) -> Column:
    """Strict ``yyyy-MM-dd`` after trimming; anything else, or an impossible date, is null."""
    text = strip_space(raw)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def text_or_missing(raw: Column) -> Column:
    """Null or empty becomes ``'nan'``; otherwise edge white space is stripped."""
    return F.when(raw.isNull() | (raw == ""), F.lit(MISSING_TEXT)).otherwise(strip_space(raw))


def coerce_and_trim(archive: DataFrame) -> DataFrame:
    """Typed, trimmed archive rows; no row is dropped."""
    votes = F.col("votes")
    return archive.select(
        F.col("row_no").alias("row_id"),
        parse_iso_date(F.col("session_date")).alias("session_date"),
        text_or_missing(F.col("bill_id")).alias("bill_id"),
        text_or_missing(F.col("author")).alias("author"),
        text_or_missing(F.col("status")).alias("status"),
        F.when(votes.isNull() | votes.isin("", VOTES_NOT_AVAILABLE), F.lit(None).cast("string"))
        .otherwise(votes).alias("votes"),
        F.nullif(F.col("attendees"), F.lit("")).alias("attendees"),
        F.nullif(F.col("source"), F.lit("")).alias("source"),
    )


def valid_sessions(rows: DataFrame, min_date: dt.date = CLEAN_MIN_DATE) -> DataFrame:
    """Rows with a parsed date on or after ``min_date``; there is no upper bound."""
    return rows.where(F.col("session_date") >= F.lit(min_date))


def calendar_columns(rows: DataFrame) -> DataFrame:
    """Add year, month, English month name and quarter of ``session_date``."""
    d = F.col("session_date")
    return rows.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
    })


def clean_mentions(archive: DataFrame, min_date: dt.date = CLEAN_MIN_DATE) -> DataFrame:
    """The clean table the dashboard works on: P1, P2 and P3 in one pass."""
    return calendar_columns(valid_sessions(coerce_and_trim(archive), min_date)).select(CLEAN_COLUMNS)


def clean_rejects(archive: DataFrame, min_date: dt.date = CLEAN_MIN_DATE) -> DataFrame:
    """Archive rows the load drops, with the reason: ``bad_date`` or ``before_cutoff``."""
    parsed = parse_iso_date(F.col("session_date"))
    return (
        archive.select(
            F.col("row_no").alias("row_id"),
            F.col("session_date").alias("raw_date"),
            F.when(parsed.isNull(), F.lit("bad_date"))
            .when(parsed < F.lit(min_date), F.lit("before_cutoff"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
