"""A Merkle manifest of a dataset: one digest for all documents, and a witness per document that proves it belongs.

Documents are appended in order to the trees of their groups. Aligned blocks of leaves are appended side by side, one task
each; the roots of blocks are appended in turn, until one node per group is left. Runs of leaves carry their witnesses, which
every subtree that closes above them extends, first within the block and then above it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenario.llm.shared import shared_folder

#: Nodes below one parent, and levels that a block of nodes spans.
WIDTH, LEVELS = 8, 4
BLOCK = WIDTH**LEVELS


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 in hexadecimal of the values as text, each after its length in UTF-8 and a colon; a null is a dash."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)).cast("binary"), 256)


def folded(leaf: Column | str, witness: Column | str = "witness") -> Column:
    """The root that a leaf and its witness lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


@dataclass
class Run:
    """Neighbouring leaves of one parent, with what their witnesses hold so far above that parent."""

    leaves: int
    steps: list[dict[str, str]] = field(default_factory=list)


class Frontier:
    """The open subtrees of a block: at each level, the nodes that still lack their parent, and the runs below each."""

    def __init__(self, levels: int):
        self.levels, self.runs = levels, []
        self.open: list[list[tuple[str, list[Run]]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, level: int = 0, below: Sequence[Run] = ()) -> None:
        self.open[level].append((digest, below))
        if len(self.open[level]) == WIDTH and level < self.levels:
            self.close(level)

    def close(self, level: int) -> None:
        """Give the open nodes of a level their parent and extend the witnesses below them."""
        nodes, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in nodes]
        if level == 0:
            below = [Run(len(nodes))]
            self.runs += below
        else:
            for at, (_, runs) in enumerate(nodes):
                step = {"before": "".join(digests[:at]), "after": "".join(digests[at + 1 :])}
                for run in runs:
                    run.steps.append(step)
            below = [run for _, runs in nodes for run in runs]
        self.append(sha256("".join(digests).encode()).hexdigest(), level + 1, below)

    def finish(self) -> str:
        """Close what is open and return the block's root."""
        for level in range(self.levels):
            if self.open[level]:
                self.close(level)
        if not self.levels:
            self.runs = [Run(1)]
        return self.open[self.levels][0][0]


def _numbered(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, row) with `position` from 0 in their tree, by the fields of `row`, and the tree's `size`.

    A range of rows is numbered as it is read, after the number of rows that earlier ranges hold of its tree. Rows that are
    equal in all fields are told apart by where they are stored, so a key with very many rows is split too.
    """
    nodes = nodes.checkpoint().withColumn("stored", F.monotonically_increasing_id())
    order = ["tree", "row", "stored"]
    ranged = nodes.repartitionByRange(*order).sortWithinPartitions(*order).drop("stored").withColumn("at", F.monotonically_increasing_id())
    ranged = ranged.withColumn("part", F.shiftright("at", 33)).checkpoint()
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ranged.join(parts, ["tree", "part"]).select("tree", "row", (F.col("at") - F.col("shift")).alias("position"), "size")


def _append(nodes: DataFrame) -> DataFrame:
    """Append the nodes (tree, position, size, row) of each block in order.

    Each row is a run of nodes below one parent: the position of its `first` one, the rows of all as `members`, the `levels` of
    its block, the `steps` of their witnesses above their parent, and the block's `root` in its first run alone.
    """

    def close(rows: pa.Table) -> pa.RecordBatch:
        columns = {name: rows[name].combine_chunks() for name in rows.column_names}
        frontier = Frontier(columns["levels"][0].as_py())
        for digest in columns["row"].field("digest").to_pylist():
            frontier.append(digest)
        root = frontier.finish()
        ends = np.concatenate(([0], np.cumsum([run.leaves for run in frontier.runs]))).astype(np.int32)
        same = [columns[name].take(pa.array(ends[:-1])) for name in ("tree", "position", "size", "levels")]
        steps = pa.array([run.steps for run in frontier.runs], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        roots = pa.array([root] + [None] * (len(frontier.runs) - 1), pa.string())
        return pa.RecordBatch.from_arrays([*same, pa.ListArray.from_arrays(ends, columns["row"]), steps, roots], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            opens = np.flatnonzero(batch.column("position").to_numpy() % BLOCK == 0)
            bounds = np.unique(np.concatenate(([0], opens, [len(batch)]))).tolist()
            for start, end in zip(bounds, bounds[1:]):
                if waiting and start in opens:
                    yield close(pa.concat_tables(waiting))
                    waiting = []
                waiting.append(pa.Table.from_batches([batch.slice(start, end - start)]))
        if waiting:
            yield close(pa.concat_tables(waiting))

    names = ["tree", "first", "size", "levels", "members", "steps", "root"]
    levels = F.lit(LEVELS)
    for fewer in reversed(range(LEVELS)):
        levels = F.when(F.col("size") <= WIDTH**fewer, fewer).otherwise(levels)
    nodes = nodes.select("tree", "position", "size", levels.alias("levels"), "row", F.floor(F.col("position") / BLOCK).alias("block"))
    tree, row = (nodes.schema[name].dataType.simpleString() for name in ("tree", "row"))
    kinds = [tree, "long", "long", "int", f"array<{row}>", "array<struct<before:string,after:string>>", "string"]
    together = nodes.repartition("tree", "block").sortWithinPartitions("tree", "position").drop("block")
    return together.mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))


def _witnesses(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node (tree, row) with its whole `witness`, and each tree's `root`. The fields of `row` order the nodes of a tree."""
    levels, nodes = [], _numbered(nodes)
    block = F.floor(F.col("first") / BLOCK)
    while True:
        levels.append(_append(nodes).checkpoint())
        roots = levels[-1].where("root is not null")
        if roots.where(block > 0).isEmpty():
            break
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = roots.select("tree", F.struct(F.col("root").alias("digest")).alias("row"), block.alias("position"), size)
    above = None
    for runs in reversed(levels):
        if above is not None:
            higher = above.select("tree", F.col("position").alias("block"), "witness")
            runs = runs.withColumn("block", block).join(higher, ["tree", "block"]).withColumn("steps", F.concat("steps", "witness"))
        digests = F.transform("members", lambda member: member["digest"]).alias("digests")
        split = runs.select("tree", "first", "levels", "steps", digests, F.posexplode("members").alias("at", "row"))
        before, after = F.slice("digests", F.lit(1), F.col("at")), F.slice("digests", F.col("at") + 2, F.lit(WIDTH))
        own = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        witness = F.when(F.col("levels") > 0, F.concat(F.array(own), "steps")).otherwise(F.col("steps"))
        above = split.select("tree", (F.col("first") + F.col("at")).alias("position"), "row", witness.alias("witness"))
    return above.drop("position"), levels[-1].where("root is not null").select("tree", "root")


def build_manifest(docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "lang", keep: Column | None = None) -> DataFrame:
    """One row per document: its key and group, `leaf`, `witness`, its group's `subroot`, the dataset's `root`, and `kept`.

    A leaf is the `leaf_digest` of the document's `fields`. The leaves of a group, by key, and then the groups' subroots, null
    first and by their UTF-8 bytes, are joined by up to eight at a time until one is left. `witness` has a step per level up to
    the root: the digests `before` and `after` the document's own branch, so that `folded(leaf, witness)` gives the root.
    `keep` is a value of each document to hand on.

    A null key sorts first. Rows that repeat a key are leaves of their own, ordered by digest. Texts are digested where they are
    stored and not moved, so their length does not matter. An empty table gives no rows. Other columns are left out, whatever
    their names.
    """
    shared_folder(docs.sparkSession)
    kept = F.lit(None).cast("string") if keep is None else keep
    leaves = docs.select(F.struct(F.col(group).alias("group")).alias("tree"), F.struct(F.col(key).alias("key"), leaf_digest(*fields).alias("digest"), kept.alias("kept")).alias("row"))
    leaves, subroots = _witnesses(leaves)
    tops, root = _witnesses(subroots.select(F.struct(F.lit(0).alias("group")).alias("tree"), F.struct("tree.group", F.col("root").alias("digest")).alias("row")))
    whole = root.first()
    tops = tops.select(F.struct("row.group").alias("tree"), F.col("row.digest").alias("subroot"), F.col("witness").alias("upper"))
    return leaves.join(tops, "tree").select(
        F.col("row.key").alias(key), F.col("tree.group").alias(group), F.col("row.digest").alias("leaf"), F.concat("witness", "upper").alias("witness"),
        "subroot", F.lit(whole.root if whole else None).cast("string").alias("root"), F.col("row.kept").alias("kept"),
    )
