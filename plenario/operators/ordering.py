"""Positions and neighbours in a total order, without sending a hot group to one task.

Rows fall into buckets that follow each other in the order: equal values of every key but the last, and a block of the
last one (a range of row numbers, or the first characters of a text). Each bucket is numbered on its own, and a running
sum over the bucket sizes gives the rows before it. A group that holds most rows thus spreads over many buckets, the
rows are shuffled once, and nothing is stored in between.
"""

from __future__ import annotations

import tempfile
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BITS = 22
BLOCK_CHARS = 6
_BUCKET = "__bucket"


def ensure_checkpoint_dir(spark) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must name shared storage and is required. Only a local
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is not None:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="plenario-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _directed(column: str, name: str, descending: Collection[str]) -> Column:
    return F.desc(column) if name in descending else F.asc(column)


def _bucketed(df: DataFrame, group: Sequence[str], order: Sequence[str],
              descending: Collection[str]) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """``df`` with its bucket, the window inside a bucket, and the window over a group's buckets."""
    *leading, last = order
    whole = isinstance(df.schema[last].dataType, (T.IntegerType, T.LongType))
    block = F.shiftright(last, BLOCK_BITS) if whole else F.substring(last, 1, BLOCK_CHARS)
    bucket = F.struct(F.struct(F.lit(0).alias("all"), *group).alias("group"), *leading, block.alias(last))
    inside = Window.partitionBy(_BUCKET).orderBy(_directed(last, last, descending))
    across = Window.partitionBy(f"{_BUCKET}.group").orderBy(*[_directed(f"{_BUCKET}.{c}", c, descending) for c in order])
    return df.withColumn(_BUCKET, bucket), inside, across


def position_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position",
                    descending: Collection[str] = ()) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its ``group``, sorted by the columns ``order``.

    ``order`` must end with a column that is unique inside the group; those in ``descending`` sort from high to low.
    """
    rows, inside, across = _bucketed(df, group, order, descending)
    sizes = rows.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__size"))
    before = F.sum("__size").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__size")
    numbered = rows.withColumn("__inside", F.row_number().over(inside))
    return numbered.join(sizes.select(_BUCKET, before.alias("__before")), _BUCKET).withColumn(
        name, F.col("__before") + F.col("__inside")).drop(_BUCKET, "__before", "__inside")


def global_position(df: DataFrame, order: Sequence[str], name: str = "position",
                    descending: Collection[str] = ()) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the whole table; see ``position_within``."""
    return position_within(df, [], order, name, descending)


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str],
                  name: str = "previous") -> DataFrame:
    """Add the struct ``name``: ``columns`` of the row before in the group's ``order``; null for a group's first row.

    A bucket's first row takes them from the last row of the bucket before.
    """
    rows, inside, across = _bucketed(df, group, order, ())
    lasts = rows.groupBy(_BUCKET).agg(F.max_by(F.struct(*columns), order[-1]).alias("__last"))
    carried = lasts.select(_BUCKET, F.lag("__last").over(across).alias("__carried"))
    linked = rows.withColumn("__near", F.lag(F.struct(*columns)).over(inside))
    return linked.join(carried, _BUCKET).withColumn(name, F.coalesce("__near", "__carried")).drop(
        _BUCKET, "__near", "__carried")


def top_k(df: DataFrame, k: int, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based rank.

    The limit runs first (a take-ordered over partial top-k lists), so the
    ranking window only ever sees ``k`` rows.
    """
    return rank_small(df.orderBy(*order).limit(k), order, name)


def rank_small(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """1-based rank over an aggregated result whose size is bounded by its key domain."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
