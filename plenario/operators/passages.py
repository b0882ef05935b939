"""Simple per-transcript readings: numeric dates, formal bill references, voting passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenario.functions import patterns
from plenario.functions.dates import numeric_date
from plenario.functions.text import first_match


def numeric_dates(scan: DataFrame) -> DataFrame:
    """First ``DD/MM/YYYY`` date of each readable transcript, any year."""
    return scan.where(F.col("readable")).select("source", numeric_date(F.col("text")).alias("numeric_date"))


def formal_bill_refs(scan: DataFrame) -> DataFrame:
    """First formally worded bill reference ('Projeto de Lei nº 123/2024') of each transcript."""
    return scan.where(F.col("readable")).select(
        "source", first_match(F.col("text"), patterns.FORMAL_BILL_REF, 1).alias("bill_ref"))


def vote_blocks(scan: DataFrame) -> DataFrame:
    """Voting passages of each transcript, numbered 1.. in text order."""
    blocks = F.regexp_extract_all(F.col("text"), F.lit(patterns.vote_block()), 1)
    rows = scan.where(F.col("readable")).select("source", F.posexplode_outer(blocks).alias("pos", "block"))
    return rows.where(F.col("pos").isNotNull()).select(
        "source", (F.col("pos") + 1).cast("int").alias("block_no"), "block")
