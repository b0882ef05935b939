"""Incremental extraction with rising cutoffs, safe to stop and restart.

State lives in one folder:

* ``outcomes/run=<id>/``, ``mentions/run=<id>/`` and ``report/run=<id>/`` hold
  what a run extracted, and are written first;
* ``commits/`` gets one row (``run_id``, ``cutoff``) in one file, once all
  these are complete: this is the commit record.

A run reads only files that landed after the latest committed cutoff, up to
its own. A run that stops before its commit leaves folders that readers
ignore; the next run extracts those files again under a new id. The stored
table and the run report are those of the committed runs. A source that landed
again is taken from its latest run, which is the upsert by (bill, source).
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.config import ExtractionRules
from plenario.plans.extraction import MENTION_COLUMNS, file_outcomes, mentions_from_outcomes, stats_from_outcomes
from plenario.sources.sinks import path_exists, store, write_parquet
from plenario.sources.transcripts import transcript_scan

COMMIT_SCHEMA = "run_id string, cutoff timestamp_ntz"


def _paths(state: str) -> dict[str, str]:
    base = state.rstrip("/")
    return {"outcomes": f"{base}/outcomes", "mentions": f"{base}/mentions", "commits": f"{base}/commits",
            "report": f"{base}/report"}


def committed_runs(spark: SparkSession, state: str) -> DataFrame:
    """Each committed run's id and cutoff."""
    commits = _paths(state)["commits"]
    if path_exists(spark, commits):
        return spark.read.schema(COMMIT_SCHEMA).parquet(commits)
    return spark.createDataFrame([], COMMIT_SCHEMA)


def pending_files(spark: SparkSession, files: DataFrame, state: str, cutoff: dt.datetime) -> DataFrame:
    """Files that landed after the latest committed cutoff, up to ``cutoff``; both bounds reach the scan."""
    landed = files.where(F.col("modified_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    last = committed_runs(spark, state).agg(F.max("cutoff")).first()[0]
    return landed if last is None else landed.where(F.col("modified_at") > F.lit(last).cast("timestamp_ntz"))


def run_increment(spark: SparkSession, files: DataFrame, pages: DataFrame, roster: DataFrame, state: str,
                  cutoff: dt.datetime, rules: ExtractionRules = ExtractionRules(),
                  stop_before_commit: bool = False) -> str:
    """Extract the pending files up to ``cutoff`` and commit them; returns the run id.

    ``stop_before_commit`` ends the run after its outputs are written and before
    the commit record, as a crash at that point would.
    """
    paths = _paths(state)
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    pending = pending_files(spark, files, state, cutoff)
    outcomes = store(file_outcomes(transcript_scan(pending), pages, roster, rules), f"{paths['outcomes']}/run={run_id}")
    write_parquet(mentions_from_outcomes(outcomes).select(MENTION_COLUMNS), f"{paths['mentions']}/run={run_id}")
    write_parquet(stats_from_outcomes(outcomes), f"{paths['report']}/run={run_id}")
    if not stop_before_commit:
        commit = spark.createDataFrame([(run_id, cutoff)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(paths["commits"])
    return run_id


def _of_runs(spark: SparkSession, path: str) -> DataFrame:
    """The rows that all runs wrote below ``path``, with their run's id."""
    return spark.read.parquet(path).withColumn("run_id", F.col("run").cast("string")).drop("run")


def run_report(spark: SparkSession, state: str) -> DataFrame:
    """The extraction figures of each committed run, with its cutoff."""
    return committed_runs(spark, state).join(_of_runs(spark, _paths(state)["report"]), "run_id")


def stored_mentions(spark: SparkSession, state: str) -> DataFrame:
    """The mention table of all committed runs, each source from its latest run."""
    paths = _paths(state)
    runs = committed_runs(spark, state).select("run_id")
    sources = _of_runs(spark, paths["outcomes"]).select("source", "run_id").join(runs, "run_id", "left_semi")
    latest = sources.groupBy("source").agg(F.max("run_id").alias("run_id"))
    return _of_runs(spark, paths["mentions"]).join(latest, ["source", "run_id"], "left_semi").select(MENTION_COLUMNS)
