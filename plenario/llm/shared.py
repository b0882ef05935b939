"""What operators share: the folder that all executors see, and a join that spreads frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A key with more than one in so many rows is split. There are always fewer such keys than this.
FREQUENT = 1000


def shared_folder(spark: SparkSession) -> str:
    """The context's checkpoint folder; where it has none yet, the folder that `spark.checkpoint.dir` names becomes it."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def join_counted(rows: DataFrame, keys: DataFrame, on: str, times: str = "times") -> DataFrame:
    """Inner join of `rows` with `keys`, which has one row per value of `on` and in `times` how many of the rows have it.

    The rows of a frequent key are dealt to several tasks, and its one row goes to each of them. All executors are told which
    keys these are, fewer than FREQUENT. `keys` is read more than once, so it should be stored.
    """
    share = (keys.agg(F.sum(times)).first()[0] or 0) / FREQUENT
    parts = F.when(F.col(times) > share, F.ceil(F.col(times) / max(share, 1.0))).otherwise(1).cast("int")
    frequent = keys.where(F.col(times) > share).select(on, parts.alias("__parts"))
    rows = rows.join(F.broadcast(frequent), on, "left")
    rows = rows.withColumn("__part", F.coalesce(F.floor(F.rand(1) * F.col("__parts")), F.lit(0)).cast("int")).drop("__parts")
    keys = keys.withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return rows.join(keys, [on, "__part"]).drop("__part")
