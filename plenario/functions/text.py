"""Text column expressions shared by the operators.

All matching is done with Java regular expressions inside Spark. The flags
used throughout: ``i`` case-insensitive, ``u`` Unicode case folding, ``U``
Unicode classes for ``\\s`` and ``\\d``, ``s`` dot matches line ends, ``d``
only LF ends a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: the Unicode White_Space
# characters plus the four information separators U+001C..U+001F.
WHITE_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"

# A letter, digit or underscore: what may not touch a whole-word match.
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"

_EDGE_SPACE = r"(?U)^" + WHITE_SPACE_CLASS + r"+|" + WHITE_SPACE_CLASS + r"+$"


def strip_space(col: Column) -> Column:
    """Remove Unicode white space from both ends; inner text is kept."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def java_quote(literal: str) -> str:
    """Quote ``literal`` for a Java pattern, as ``Pattern.quote`` does."""
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def first_match(col: Column, pattern: str, group: int = 0) -> Column:
    """First match of ``pattern`` (or one of its groups), null when none."""
    return F.nullif(F.regexp_extract(col, pattern, group), F.lit(""))


def normalise_line_ends(col: Column) -> Column:
    """Each CRLF, then each lone CR, becomes LF."""
    return F.regexp_replace(col, r"\r\n?", "\n")


def first_word(col: Column) -> Column:
    """Text before the first white space; the whole text when there is none."""
    return F.regexp_extract(col, r"(?U)^[^\s\x{1c}-\x{1f}]*", 0)


def inline_rows(array_col: str, key: str) -> tuple[Column, Column]:
    """Generator and filter that turn an array of structs into rows.

    The outer generator is used on purpose: a plain ``inline`` makes the
    optimizer infer a ``size(array) > 0`` filter and push it below the
    projections that build the array, which evaluates the whole array twice
    (and before any repartition). ``key`` is a struct field that is never null
    in a real element; the filter drops the null row that empty arrays give.
    """
    return F.inline_outer(array_col), F.col(key).isNotNull()
