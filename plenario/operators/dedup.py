"""First row per (bill, source), as the extractor's table keeps after an append."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenario.operators.cleaning import CLEAN_COLUMNS

DEDUP_KEY = ("bill_id", "source")


def dedup_mentions(clean: DataFrame, key=DEDUP_KEY, order: str = "row_id") -> DataFrame:
    """Keep the row with the smallest ``order`` per ``key``; nulls in the key compare equal.

    ``min_by`` over a struct of the row aggregates partially before the
    shuffle, so repeated keys collapse map-side and a hot key never lands
    whole in one task. Idempotent.
    """
    columns = [c for c in clean.columns]
    keep = F.min_by(F.struct(*columns), F.col(order)).alias("__first")
    return clean.groupBy(*key).agg(keep).select("__first.*")


def duplicate_report(clean: DataFrame, key=DEDUP_KEY) -> DataFrame:
    """Rows before and after ``dedup_mentions`` and how many it removes."""
    sizes = clean.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    n_before, n_after = F.coalesce(F.sum("n"), F.lit(0).cast("long")), F.count(F.lit(1))
    return sizes.agg(n_before.alias("n_before"), n_after.alias("n_after"), (n_before - n_after).alias("n_dropped"))


def dedup_clean(clean: DataFrame) -> DataFrame:
    return dedup_mentions(clean).select(CLEAN_COLUMNS)
