"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenario.llm.shared import shared_folder


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(`node`, `component`) for every node of a link, with the smallest node reachable as its component.

    Every round links each node's neighbours to the smallest of them, first those above the node, then those below, so that
    components shrink to stars in a logarithmic number of rounds. Links with a null end and links of a node to itself are
    ignored; no links give no rows.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = edges.where(edges[2]).select("high", "low").distinct()
    shared_folder(links.sparkSession)
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        edges = small.select("e.*").where("high != low").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
