"""Bill mentions, their context windows, outcome status, authors and attendance.

All of it is row-local work on one transcript: the text is scanned once per
pattern inside the row, the first mention of each bill is kept in an array of
small structs, and only those structs (never the text) are exploded into rows.

Offsets count code points from 0. ``split`` on the mention pattern gives the
text between matches and ``regexp_extract_all`` the matches themselves; a
mention's offset is the running sum of the lengths before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenario.config import (
    NO_ROLL_CALL, STATUS_APPROVED, STATUS_DISCUSSION, STATUS_REFERRED, STATUS_REJECTED, STATUS_UNKNOWN,
    ExtractionRules,
)
from plenario.functions import patterns
from plenario.functions.dates import body_date
from plenario.functions.text import first_match, inline_rows
from plenario.operators.dating import video_id
from plenario.operators import roster as members


#: Matches of a text are collected in blocks of two to this power.
BLOCK_BITS = 7


def _first_mentions_of(mentions: Column, ids: Column) -> Column:
    return F.filter(mentions, lambda x, i: F.array_position(ids, x["bill_id"]) == i + 1)


def with_matches(docs: DataFrame, pattern: str, text: str = "text", name: str = "matches") -> DataFrame:
    """Add ``name``: every match of ``pattern`` in ``text``, left to right, as (hit, offset).

    Each step is its own projection over columns, so every whole-text scan
    runs once per row (expressions inside array lambdas are not shared).
    Matches are collected block by block, because each addition to an array
    copies it.
    """
    staged = docs.withColumns({
        "__hits": F.regexp_extract_all(F.col(text), F.lit(pattern), 0),
        "__gaps": F.split(F.col(text), pattern, -1),
    })
    staged = staged.withColumn("__pairs", F.slice(
        F.arrays_zip(F.col("__gaps").alias("gap"), F.col("__hits").alias("hit")), 1, F.size("__hits")))
    last = F.shiftright(F.greatest(F.size("__pairs"), F.lit(1)) - 1, BLOCK_BITS)
    staged = staged.withColumn("__blocks", F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(
        F.col("__pairs"), F.shiftleft(b, BLOCK_BITS) + 1, 1 << BLOCK_BITS)))
    none = F.array().cast("array<struct<hit:string,offset:bigint>>")

    def add_match(acc, x):
        begin = acc["end"] + F.length(x["gap"])
        return F.struct((begin + F.length(x["hit"])).alias("end"),
                        F.concat(acc["found"], F.array(F.struct(x["hit"].alias("hit"), begin.alias("offset")))).alias("found"))

    def add_block(acc, block):
        found = F.aggregate(block, F.struct(acc["end"].alias("end"), none.alias("found")), add_match)
        return F.struct(found["end"].alias("end"), F.concat(acc["found"], found["found"]).alias("found"))

    start = F.struct(F.lit(0).cast("long").alias("end"), none.alias("found"))
    return staged.withColumn(name, F.aggregate("__blocks", start, add_block, lambda acc: acc["found"])).drop(
        "__hits", "__gaps", "__pairs", "__blocks")


def with_all_mentions(docs: DataFrame, rules: ExtractionRules = ExtractionRules(), text: str = "text",
                      name: str = "all_mentions") -> DataFrame:
    """Add ``name``: every bill reference in ``text``, left to right, as (bill_id, offset)."""
    p = patterns.bill_mention(rules)
    return with_matches(docs, p, text, "__matches").withColumn(name, F.transform("__matches", lambda m: F.struct(
        F.regexp_extract(m["hit"], p, 1).alias("bill_id"), m["offset"].alias("offset")))).drop("__matches")


def with_first_mentions(docs: DataFrame, rules: ExtractionRules = ExtractionRules(), text: str = "text",
                        name: str = "first_mentions") -> DataFrame:
    """Add ``name``: the first reference of each bill (exact text), in text order."""
    staged = with_all_mentions(docs, rules, text, "__all")
    staged = staged.withColumn("__ids", F.transform("__all", lambda x: x["bill_id"]))
    return staged.withColumn(name, _first_mentions_of(F.col("__all"), F.col("__ids"))).drop("__all", "__ids")


def status_of(context: Column, bill_id: Column) -> Column:
    """Outcome of a mention by the ordered phrase rules on its context.

    1. the bill id, then 'aprovado' anywhere after it;
    2. 'em votação', then 'aprovado' later on the same line;
    3. 'rejeitado' anywhere;
    4. 'encaminhado(s)/encaminhada(s) para/à/às comissã…/comissõ…/ccj';
    5. 'em discussão' or 'em discussao'; otherwise unknown.
    All on the lower-cased context, with no word boundaries.
    """
    ctx = F.lower(context)
    at = F.instr(ctx, bill_id)
    after = F.call_function("locate", F.lit("aprovado"), ctx, at + F.length(bill_id))
    return (
        F.when((at > 0) & (after > 0), F.lit(STATUS_APPROVED))
        .when(ctx.rlike(r"(?Ud)em\s+votação.*?aprovado"), F.lit(STATUS_APPROVED))
        .when(ctx.contains("rejeitado"), F.lit(STATUS_REJECTED))
        .when(ctx.rlike(r"(?U)encaminhad[oa]s?\s+(?:para|à|às)\s+(?:comiss[ãõ]|ccj)"), F.lit(STATUS_REFERRED))
        .when(ctx.rlike(r"(?U)em\s+discuss[ãa]o"), F.lit(STATUS_DISCUSSION))
        .otherwise(F.lit(STATUS_UNKNOWN))
    )


def roll_call_block(text: Column) -> Column:
    """The first roll-call passage through the nearest end word; null if none."""
    return first_match(text, patterns.roll_call())


def _attendees(roll_call: Column) -> Column:
    """Members named in the roll call; an empty list without one."""
    return F.coalesce(F.when(roll_call.isNotNull(), members.present(roll_call)), F.array().cast("array<string>"))


def attendee_text(attendees: Column) -> Column:
    return F.when(F.size(attendees) > 0, F.array_join(attendees, ", ")).otherwise(F.lit(NO_ROLL_CALL))


def with_mention_windows(docs: DataFrame, rules: ExtractionRules = ExtractionRules(), text: str = "text",
                         name: str = "windows") -> DataFrame:
    """Add ``name``: first mentions with their text windows.

    Array of (bill_id, offset, context, cue, near): ``context`` runs from
    ``context_before`` characters before the mention start to
    ``context_after`` after it, clipped to the text; ``cue`` and ``near`` are
    the authorship and proximity windows starting at the mention. Only the
    context is cut from the whole text (``substring`` clips at its end); the
    two short windows are cut from the context.
    """
    staged = with_first_mentions(docs, rules, text, "__firsts")
    body = F.col(text)

    def cut(m):
        offset = m["offset"]
        start = F.greatest(F.lit(0).cast("long"), offset - rules.context_before)
        return F.struct(
            m["bill_id"].alias("bill_id"),
            offset.alias("offset"),
            F.substring(body, (start + 1).cast("int"), (offset + rules.context_after - start).cast("int"))
            .alias("context"),
            (offset - start + 1).cast("int").alias("rel"),
        )

    def windows(w):
        return F.struct(
            w["bill_id"].alias("bill_id"), w["offset"].alias("offset"), w["context"].alias("context"),
            F.substring(w["context"], w["rel"], rules.cue_window).alias("cue"),
            F.substring(w["context"], w["rel"], rules.proximity_window).alias("near"),
        )

    staged = staged.withColumn("__cut", F.transform("__firsts", cut)).drop("__firsts")
    return staged.withColumn(name, F.transform("__cut", windows)).drop("__cut")


def exploded_windows(scan: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """One row per first mention of each readable transcript: source, bill_id, offset, context, cue, near."""
    docs = scan.where(F.col("readable")).select("source", "text")
    gen, keep = inline_rows("windows", "bill_id")
    return with_mention_windows(docs, rules).select("source", gen).where(keep)


def transcript_features(scan: DataFrame, roster: DataFrame, rules: ExtractionRules = ExtractionRules(),
                        include_unreadable: bool = False) -> DataFrame:
    """One small row per transcript; the text is not carried on.

    Columns: source, modified_at, readable, body_date, video_id, attendees,
    attendee_text and mentions (first mentions with author and status,
    without their context). Members are matched inside the row. With
    ``include_unreadable`` the unreadable files stay in the same single pass,
    with null features, so the corpus is read once.
    """
    docs = scan if include_unreadable else scan.where(F.col("readable"))
    docs = docs.select("source", "modified_at", "readable", "text")
    docs = docs.withColumn("__roll_call", roll_call_block(F.col("text")))
    docs = members.with_members(with_mention_windows(docs, rules), roster, rules)

    def analyse(w):
        return F.struct(
            w["bill_id"].alias("bill_id"), w["offset"].alias("offset"),
            F.coalesce(members.author_by_cue(w["cue"]), members.author_by_proximity(w["near"])).alias("author"),
            status_of(w["context"], w["bill_id"]).alias("status"))

    docs = docs.select(
        "source", "modified_at", "readable",
        body_date(F.col("text"), rules).alias("body_date"),
        video_id(F.col("text"), F.col("source"), rules).alias("video_id"),
        _attendees(F.col("__roll_call")).alias("attendees"),
        F.transform("windows", analyse).alias("mentions"),
    )
    return _finish_features(docs)


def _finish_features(docs: DataFrame) -> DataFrame:
    """Attendee text, and null features for unreadable files (never dated, never listed)."""
    readable = F.col("readable")
    return docs.select(
        "source", "modified_at", "readable", "body_date",
        F.when(readable, F.col("video_id")).alias("video_id"),
        F.when(readable, F.col("attendees")).alias("attendees"),
        F.when(readable, attendee_text(F.col("attendees"))).alias("attendee_text"),
        F.when(readable, F.col("mentions")).alias("mentions"),
    )


def bill_mentions(scan: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Every bill reference of every readable transcript with its code-point offset."""
    docs = scan.where(F.col("readable")).select("source", "text")
    gen, keep = inline_rows("all_mentions", "bill_id")
    return with_all_mentions(docs, rules).select("source", gen).where(keep).select("source", "offset", "bill_id")


def first_mentions(scan: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """The first reference of each bill in each transcript."""
    docs = scan.where(F.col("readable")).select("source", "text")
    gen, keep = inline_rows("first_mentions", "bill_id")
    return with_first_mentions(docs, rules).select("source", gen).where(keep).select("source", "bill_id", "offset")


def mention_contexts(scan: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Each first mention with its context window."""
    return exploded_windows(scan, rules).select("source", "bill_id", "offset", "context")


def mention_status(scan: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Each first mention's outcome status."""
    w = exploded_windows(scan, rules)
    return w.select("source", "bill_id", status_of(F.col("context"), F.col("bill_id")).alias("status"))


def mention_author_candidates(scan: DataFrame, roster: DataFrame,
                              rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Each first mention with its authorship-phrase and proximity authors."""
    w = members.with_members(exploded_windows(scan, rules), roster, rules)
    return w.select(
        "source", "bill_id",
        members.author_by_cue(F.col("cue")).alias("author_cue"),
        members.author_by_proximity(F.col("near")).alias("author_proximity"),
    )


def author_by_cue(scan: DataFrame, roster: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    return mention_author_candidates(scan, roster, rules).select(
        "source", "bill_id", F.col("author_cue").alias("author"))


def author_by_proximity(scan: DataFrame, roster: DataFrame,
                        rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Proximity authors of the first mentions that have no authorship-phrase author."""
    return mention_author_candidates(scan, roster, rules).where(F.col("author_cue").isNull()).select(
        "source", "bill_id", F.col("author_proximity").alias("author"))


def mention_authors(scan: DataFrame, roster: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Final author of each first mention; mentions with no author are left out."""
    c = mention_author_candidates(scan, roster, rules)
    return c.select("source", "bill_id", F.coalesce("author_cue", "author_proximity").alias("author")).where(
        F.col("author").isNotNull())


def roll_call_blocks(scan: DataFrame) -> DataFrame:
    """Each readable transcript's first roll-call passage (or null)."""
    return scan.where(F.col("readable")).select("source", roll_call_block(F.col("text")).alias("roll_call"))


def attendance(scan: DataFrame, roster: DataFrame) -> DataFrame:
    """Members present per transcript, in roster order, and the joined attendee text."""
    blocks = scan.where(F.col("readable")).select("source", roll_call_block(F.col("text")).alias("roll_call"))
    present = members.with_members(blocks, roster).select("source", _attendees(F.col("roll_call")).alias("attendees"))
    return present.withColumn("attendee_text", attendee_text(F.col("attendees")))
