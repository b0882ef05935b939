"""Dating transcripts: body dates, video ids, stored page titles and title dates.

The body date is tried first because it is cheap and local to the row. Only
transcripts without one look up their video's stored page title. That lookup
is an equi-join on ``video_id`` against pages pre-reduced to one row per video
(the latest fetch with a title), so repeated fetches collapse map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenario.config import ExtractionRules
from plenario.functions import dates, patterns
from plenario.functions.text import first_match


def video_id(text: Column, source: Column, rules: ExtractionRules = ExtractionRules()) -> Column:
    """Video id from a watch URL in the first lines, else from the file name, else null."""
    head = F.substring_index(text, "\n", rules.url_lines)
    return F.coalesce(
        first_match(head, patterns.watch_url(rules), 1),
        first_match(source, patterns.FILE_NAME_VIDEO_ID, 1),
    )


def video_ids(scan: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """One row per readable transcript with its video id (or null)."""
    return scan.where(F.col("readable")).select(
        "source", video_id(F.col("text"), F.col("source"), rules).alias("video_id"))


def body_dates(scan: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """One row per readable transcript with its body date (or null)."""
    return scan.where(F.col("readable")).select(
        "source", dates.body_date(F.col("text"), rules).alias("body_date"))


def unescape_json_string(raw: Column) -> Column:
    """Decode a JSON string body (``\\uXXXX``, ``\\"``, ``\\\\``, ``\\/``...); null if malformed."""
    return F.get_json_object(F.concat(F.lit('{"t":"'), raw, F.lit('"}')), "$.t")


def html_title() -> Column:
    """The video title in a page's ``html``."""
    return unescape_json_string(first_match(F.col("html"), patterns.PAGE_TITLE, 1))


def fetch_titles(pages: DataFrame) -> DataFrame:
    """Title of every successful fetch row, repeated fetches included (narrow, no shuffle)."""
    ok = pages.where((F.col("status_code") == 200) & F.col("html").isNotNull())
    return ok.select("video_id", "fetched_at", html_title().alias("title"))


def page_titles(pages: DataFrame) -> DataFrame:
    """Title of each successful fetch, one row per (video_id, fetched_at).

    The title is cut from the page first, so only small rows are de-duplicated:
    rows equal in (video_id, fetched_at) are copies of one fetch.
    """
    return fetch_titles(pages).groupBy("video_id", "fetched_at").agg(F.max("title").alias("title"))


def latest_titles(titles: DataFrame) -> DataFrame:
    """Per video: the title of its latest fetch that has one.

    Copies of one fetch share its time and title, so repeated rows need no
    de-duplication first; ``max_by`` combines them map-side.
    """
    return titles.where(F.col("title").isNotNull()).groupBy("video_id").agg(
        F.max_by("title", "fetched_at").alias("title"))


def title_dates(titles: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Date of each titled fetch by the three title formats."""
    return titles.where(F.col("title").isNotNull()).select(
        "video_id", "fetched_at", dates.title_date(F.col("title"), rules).alias("title_date"))


def attach_titles(docs: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``title`` to per-transcript rows that have no body date.

    Dated rows get a join key that cannot match any video id (ids never hold
    '#'), so they pass through the join evenly spread over partitions instead
    of piling up on a null key.
    """
    key = F.when(F.col("body_date").isNull() & F.col("video_id").isNotNull(), F.col("video_id")).otherwise(
        F.concat(F.lit("#"), F.col("source")))
    latest = latest_titles(titles).select(F.col("video_id").alias("__key"), "title")
    return docs.withColumn("__key", key).join(latest, "__key", "left").drop("__key")


def title_lookup(features: DataFrame, titles: DataFrame) -> DataFrame:
    """Transcripts with no body date and a video id, with their stored title (or null)."""
    undated = features.where(F.col("body_date").isNull() & F.col("video_id").isNotNull())
    return attach_titles(undated, titles).select("source", "video_id", "title")


def title_fetch_list(features: DataFrame, pages: DataFrame) -> DataFrame:
    """Videos that undated transcripts need and that have no stored title, with what earlier fetches returned.

    Transcripts and fetches are both reduced to one row per video before the join.
    """
    undated = features.where(F.col("body_date").isNull() & F.col("video_id").isNotNull())
    needed = undated.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_files"))
    fetches = pages.groupBy("video_id", "fetched_at").agg(
        F.max("status_code").alias("status"), F.max(F.when(F.col("status_code") == 200, html_title())).alias("title"))
    videos = fetches.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", "fetched_at").alias("last_status"), F.max("title").alias("title"))
    return needed.join(videos, "video_id", "left").where(F.col("title").isNull()).select(
        "video_id", "n_files", F.coalesce("fetches", F.lit(0)).cast("long").alias("n_fetches"), "last_fetched_at", "last_status")


def with_session_date(docs: DataFrame, titles: DataFrame, rules: ExtractionRules = ExtractionRules()) -> DataFrame:
    """Add ``session_date`` and ``date_origin`` ('body' or 'title') to per-transcript rows."""
    titled = attach_titles(docs, titles)
    from_title = dates.title_date(F.col("title"), rules)
    return titled.withColumns({
        "session_date": F.coalesce(F.col("body_date"), from_title),
        "date_origin": F.when(F.col("body_date").isNotNull(), F.lit("body"))
        .when(from_title.isNotNull(), F.lit("title")),
    })
