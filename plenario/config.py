"""Parameters and fixed vocabulary of the mention data model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Status labels written by the extractor, verbatim.
STATUS_APPROVED = "Aprovado (Votação Simbólica)"
STATUS_REJECTED = "Rejeitado"
STATUS_REFERRED = "Encaminhado para Comissão"
STATUS_DISCUSSION = "Em Discussão"
STATUS_UNKNOWN = "Não identificado"

# Attendee text written when a transcript has no roll call.
NO_ROLL_CALL = "Chamada não identificada"

# Text stored in the votes column; no vote is ever counted.
VOTES_NOT_AVAILABLE = "N/A"

# Text that a missing bill, author or status becomes on load.
MISSING_TEXT = "nan"

# Timeline marker per status, with a default for any other value.
STATUS_MARKERS = {
    STATUS_APPROVED: "✅",
    STATUS_DISCUSSION: "💬",
    STATUS_UNKNOWN: "❓",
    STATUS_REFERRED: "📤",
    STATUS_REJECTED: "❌",
}
DEFAULT_MARKER = "📋"

# Portuguese month names in calendar order (January first).
MONTHS_PT = (
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)

# Period presets of the dashboard, in days back from the latest session date.
PERIOD_PRESETS = {"last_30": 30, "last_90": 90, "last_180": 180, "all": None}


@dataclass(frozen=True)
class ExtractionRules:
    """Tunable values of the transcript extraction rules.

    Defaults reproduce the extractor: bills and dates from 2024-2026, a
    5,000-character body-date search, a 1,000/2,000-character context, a
    500-character authorship window and a 200-character proximity window whose
    match must start before position 150. A bill's subject is looked for in the
    500 characters from its reference on.
    """

    first_year: int = 2024
    last_year: int = 2026
    watch_prefix: str = "videos.example.invalid/watch?v="
    url_lines: int = 5
    body_date_chars: int = 5000
    context_before: int = 1000
    context_after: int = 2000
    cue_window: int = 500
    proximity_window: int = 200
    proximity_start_limit: int = 150
    subject_window: int = 500

    def year_alternation(self) -> str:
        return "|".join(str(y) for y in range(self.first_year, self.last_year + 1))


@dataclass(frozen=True)
class Filters:
    """The dashboard's filter state.

    ``period`` is a preset name from ``PERIOD_PRESETS`` or ``"custom"`` with
    ``start``/``end`` both inclusive. Empty selections keep every row; an empty
    ``bill_pattern`` keeps every row.
    """

    period: str = "all"
    start: dt.date | None = None
    end: dt.date | None = None
    authors: tuple[str, ...] = field(default_factory=tuple)
    statuses: tuple[str, ...] = field(default_factory=tuple)
    bill_pattern: str = ""


CLEAN_MIN_DATE = dt.date(2024, 1, 1)
