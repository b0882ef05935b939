"""The member roster: flattened aliases, and matching of members in text.

The roster becomes one array of members in priority order, each with its three patterns. A scalar subquery puts that array
beside every row, and matching runs inside the row: no join, no shuffle, and the same rules for a roster of any size. The
array holds the council's members only, so it does not grow with the corpus. Roster order (``member_rank``) decides between
members; within a member any alias may match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenario.config import ExtractionRules
from plenario.functions.patterns import FLOOR_GIVEN
from plenario.functions.text import WORD_CHAR_CLASS

NOT_AFTER_WORD = f"(?<!{WORD_CHAR_CLASS})"
NOT_BEFORE_WORD = f"(?!{WORD_CHAR_CLASS})"


def roster_aliases(roster: DataFrame) -> DataFrame:
    """One row per member alias with the member's rank and the alias's 1-based rank."""
    return roster.select(
        "member", "member_rank", F.posexplode("aliases").alias("pos", "alias")
    ).select("member", "member_rank", "alias", (F.col("pos") + 1).cast("int").alias("alias_rank"))


def quoted(alias: Column) -> Column:
    """The alias as a quoted Java pattern literal (``\\Q...\\E``)."""
    return F.concat(F.lit(r"\Q"), F.replace(alias, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def member_patterns(roster: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """One row with the array ``members``: (member_rank, member, listed, cue, near, floor) in roster order.

    ``listed`` finds an alias as a whole word. ``cue`` finds an authorship phrase: 'autor' (which 'de autoria' and
    'autoriza' also contain), later 'vereador', later an alias as a whole word, all on one line. ``near`` finds
    'vereador(a) <alias>' that starts before ``proximity_start_limit``. ``floor`` finds a text that begins by giving the member
    the floor. Null and empty aliases match nothing.
    """
    spellings = F.array_distinct(F.filter("aliases", lambda a: a.isNotNull() & (a != "")))
    # Longest first, so that no alias is shadowed by its own beginning.
    by_length = F.array_sort(F.transform(spellings, lambda a: F.struct((-F.length(a)).alias("order"), a.alias("alias"))))
    any_alias = F.concat(F.lit("(?:"), F.array_join(F.transform(by_length, lambda s: quoted(s["alias"])), "|"), F.lit(")"))
    before_limit = r"(?iuU)^(?s:.{0," + str(rules.proximity_start_limit - 1) + r"})vereadora?\s+"
    after = F.lit(NOT_BEFORE_WORD)
    member = F.struct(
        "member_rank", "member",
        F.concat(F.lit("(?iu)" + NOT_AFTER_WORD), any_alias, after).alias("listed"),
        F.concat(F.lit("(?iud)autor.*?vereador.*?" + NOT_AFTER_WORD), any_alias, after).alias("cue"),
        F.concat(F.lit(before_limit), any_alias, after).alias("near"),
        F.concat(F.lit(rf"(?iuU)^{FLOOR_GIVEN},?\s+(?:[oa]\s+)?vereadora?\s+"), any_alias, after).alias("floor"),
    )
    return roster.where(F.size(spellings) > 0).agg(F.array_sort(F.collect_list(member)).alias("members"))


def with_members(rows: DataFrame, roster: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Add ``members``, the roster's patterns, to every row."""
    return rows.withColumn("members", member_patterns(roster, rules).scalar())


def present(block: Column) -> Column:
    """Members with any alias as a whole word in ``block``, once each, in roster order."""
    hits = F.filter("members", lambda m: F.regexp_like(block, m["listed"]))
    return F.transform(hits, lambda m: m["member"])


def author_by_cue(window: Column) -> Column:
    """First member whose authorship phrase holds in ``window``; null if none."""
    low = F.lower(window)
    hits = F.filter("members", lambda m: F.regexp_like(window, m["cue"]))
    return F.when(low.contains("autor") & low.contains("vereador"), F.get(hits, 0)["member"])


def author_by_proximity(window: Column) -> Column:
    """First member named as 'vereador(a) <alias>' near the start of ``window``; null if none."""
    hits = F.filter("members", lambda m: F.regexp_like(window, m["near"]))
    return F.when(F.lower(window).contains("vereador"), F.get(hits, 0)["member"])


def given_floor(speech: Column) -> Column:
    """First member who is given the floor at the start of ``speech``; null if none."""
    return F.get(F.filter("members", lambda m: F.regexp_like(speech, m["floor"])), 0)["member"]
