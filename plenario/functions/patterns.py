"""Java regular expressions of the extraction rules.

Patterns are built from ``ExtractionRules`` so the year window and prefixes
stay parameters. Flags: ``i`` case-insensitive, ``u`` Unicode case folding,
``U`` Unicode ``\\s``/``\\d``, ``s`` dot matches LF, ``d`` only LF ends a line.
"""

from __future__ import annotations

from plenario.config import MONTHS_PT, ExtractionRules
from plenario.functions.text import WORD_CHAR_CLASS, java_quote

# Spellings of the optional "number" word after a bill keyword.
BILL_NUMBER_WORDS = ("número", "nºmero", "nú", "nº")

# Roll-call call phrase and the words that end the passage.
ROLL_CALL_START = r"chamada\s+dos\s+vereadores"
ROLL_CALL_END_WORDS = ("questão", "peço", "execução", "hino")

# Outcome words that close a voting passage.
VOTE_OUTCOME_WORDS = ("aprovado", "rejeitado", "encaminhado para comissão")


def years(rules: ExtractionRules) -> str:
    return "(?:" + rules.year_alternation() + ")"


def month_names() -> str:
    return "(" + "|".join(MONTHS_PT) + ")"


def bill_mention(rules: ExtractionRules) -> str:
    """A bill reference; group 1 is ``number/year`` with leading zeros kept."""
    number_word = "(?:" + "|".join(BILL_NUMBER_WORDS) + ")?"
    return (r"(?iuU)(?:projeto\s+de\s+lei|pl)\s+" + number_word
            + r"\s*(\d{1,3}/" + years(rules) + ")")


def long_date(rules: ExtractionRules) -> str:
    """``D de <month> de YYYY``: groups day, month name, year (window years only)."""
    return r"(?iuU)(\d{1,2})\s+de\s+" + month_names() + r"\s+de\s+(" + rules.year_alternation() + ")"


# Title date formats 1 and 2: day, month, year with '-', '/' or '.' separators.
TITLE_DATE_FULL_YEAR = r"(?U)(\d{2})[-/.](\d{2})[-/.](\d{4})"
TITLE_DATE_SHORT_YEAR = r"(?U)(\d{2})[-/.](\d{2})[-/.](\d{2})(?!" + WORD_CHAR_CLASS + ")"

# First "title":"..." value with at least one character.
PAGE_TITLE = r'"title":"([^"]+)"'

# Simple readings: numeric date, formal bill reference, voting passages.
NUMERIC_DATE = r"(?U)(\d{2})/(\d{2})/(\d{4})"
FORMAL_BILL_REF = r"(?U)Projeto de Lei n[º°] (\d+/\d{4})"


def vote_block() -> str:
    """From 'votação do projeto' to just before the nearest outcome word; group 1 is the block."""
    return r"(?isu)(votação do projeto.*?)(?:" + "|".join(VOTE_OUTCOME_WORDS) + ")"


def roll_call() -> str:
    """The first roll-call passage, end word included."""
    return r"(?isuU)" + ROLL_CALL_START + r".*?(?:" + "|".join(ROLL_CALL_END_WORDS) + ")"


def watch_url(rules: ExtractionRules) -> str:
    """Video id right after the watch prefix: 11 characters of ``[a-zA-Z0-9_-]``."""
    return java_quote(rules.watch_prefix) + r"([a-zA-Z0-9_-]{11})"


FILE_NAME_VIDEO_ID = r"video-([a-zA-Z0-9_-]{11})"

# What a bill is about, up to the end of the clause; group 1 is the subject.
BILL_SUBJECT = r"(?iuU)dispõe\s+sobre\s+([^.;]*)"

# The chair gives someone the floor.
FLOOR_GIVEN = r"(?iuU:com\s+a\s+palavra)"

WEB_ADDRESS = r"(?iuU)https?://\S*"
WORD = r"[\p{L}\p{M}]+"


def loose_bill_reference(rules: ExtractionRules) -> str:
    """From the nearest words for a bill to a bill number that begins at most 20 characters after them."""
    words = f"(?<!{WORD_CHAR_CLASS})(?:projeto\\s+de\\s+lei|pl)(?!{WORD_CHAR_CLASS})"
    return f"(?iuU){words}(?:(?!{words})[^0-9]){{0,20}}[0-9]+/{years(rules)}(?![0-9])"
