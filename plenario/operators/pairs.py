"""Author co-occurrence: pairs of authors who share a session date.

Rows are first reduced to distinct (date, author), so the self-join on the
date pairs up authors, not rows: a date holding a huge number of rows still
has only as many entries as it has distinct authors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenario.operators.ordering import top_k


def session_authors(view: DataFrame) -> DataFrame:
    """One row per (session_date, author) with the author's first row id on that date."""
    return view.groupBy("session_date", "author").agg(F.min("row_id").alias("first_row"))


def session_author_pairs(view: DataFrame) -> DataFrame:
    """Every unordered pair of different authors on each date; ``author_1`` sorts first."""
    sa = session_authors(view)
    a = sa.select("session_date", F.col("author").alias("author_1"))
    b = sa.select("session_date", F.col("author").alias("author_2"))
    return a.join(b, "session_date").where(F.col("author_1") < F.col("author_2")).select(
        "author_1", "author_2", "session_date")


def oriented_session_pairs(view: DataFrame) -> DataFrame:
    """Pairs oriented by which author appears first (smallest row id) on each date."""
    sa = session_authors(view)
    a = sa.select("session_date", F.col("author").alias("author_1"), F.col("first_row").alias("row_1"))
    b = sa.select("session_date", F.col("author").alias("author_2"), F.col("first_row").alias("row_2"))
    return a.join(b, "session_date").where(F.col("row_1") < F.col("row_2")).select(
        "author_1", "author_2", "session_date")


def _top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    counts = pairs.groupBy("author_1", "author_2").agg(F.count(F.lit(1)).alias("n_sessions"))
    ranked = top_k(counts, k, [F.desc("n_sessions"), F.col("author_1"), F.col("author_2")])
    return ranked.select(
        "rank", "author_1", "author_2", "n_sessions",
        F.concat_ws(" & ", "author_1", "author_2").alias("label"))


def top_partnerships(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` unordered pairs sharing the most dates, labelled ``'A & B'``."""
    return _top_pairs(session_author_pairs(view), k)


def top_partnerships_oriented(view: DataFrame, k: int = 10) -> DataFrame:
    """As ``top_partnerships`` but (A, B) and (B, A) count apart, by first appearance."""
    return _top_pairs(oriented_session_pairs(view), k)
