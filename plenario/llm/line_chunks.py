"""Line de-duplication by content-defined chunks, with Spark's own functions alone.

A rolling hash over the hashes of two neighbouring lines chooses where chunks begin: wherever it is not above both of its
neighbours. The choice depends on the lines around alone, so a passage that occurs again is cut alike, however far it has moved,
and every three of its lines hold the beginning of a chunk. Chunk hashes that occur more than once are joined, the lines behind
them are compared byte for byte, and a match goes on into the line before and after it where these are equal too. As chunks
begin at most two lines apart, this covers a repeated passage of three lines or more from its first line to its last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.llm.shared import join_counted, shared_folder


def line_hash(*values: Column) -> Column:
    return F.xxhash64(*values)


def _lines() -> Column:
    """The lines of `text` that have a word, with their number."""
    numbered = F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    return F.filter(numbered, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))


def _chunks(docs: DataFrame) -> DataFrame:
    """Each chunk's document, its first line `n` among those with a word, and the hash of its two lines."""
    def after(name: str) -> Column:
        return F.slice(name, 2, F.greatest(F.size(name), F.lit(0)))

    rows = docs.where("key is not null").select("key", "version", F.transform(_lines(), lambda x: line_hash(x["line"])).alias("lines"))
    rows = rows.select("key", "version", F.zip_with("lines", after("lines"), lambda a, b: F.when(b.isNotNull(), line_hash(a, b))).alias("rolling"))
    around = F.zip_with(F.concat(F.array(F.lit(None).cast("long")), F.col("rolling")), after("rolling"), lambda a, b: F.greatest(a, b))
    begins = F.zip_with("rolling", around, lambda own, other: F.when(F.coalesce(own <= other, F.lit(True)), own))
    # The outer generator keeps the optimizer from repeating all this in a filter before it.
    return rows.select("key", "version", F.posexplode_outer(begins).alias("n", "chunk")).where("chunk is not null")


def _line(lines: str, n: Column) -> Column:
    return F.when(n >= 0, F.get(lines, n))


def _cleaned(docs: DataFrame) -> DataFrame:
    """`docs` (key, text, row) with the text cleaned, `n_lines` and `n_removed`."""
    shared_folder(docs.sparkSession)
    docs = docs.withColumn("version", F.xxhash64("text"))
    chunks = _chunks(docs)
    firsts = chunks.groupBy("chunk").agg(F.min(F.struct("key", "version", "n")).alias("first"), F.count("*").alias("times")).where("times > 1")

    # The lines of each repeated chunk's first occurrence, and the ones around them.
    wanted = firsts.groupBy("first.key", "first.version").agg(F.collect_list(F.struct("chunk", "times", "first.n")).alias("wanted"))
    found = docs.select("key", "version", "text").join(wanted, ["key", "version"]).select("key", "version", "wanted", _lines().alias("lines"))
    found = found.select("key", "version", "lines", F.explode("wanted").alias("at"))
    texts = F.transform(F.sequence(F.lit(-1), F.lit(2)), lambda k: _line("lines", F.col("at.n") + k)["line"])
    originals = found.select("at.chunk", "at.times", F.struct("key", "version", "at.n").alias("first"), texts.alias("texts")).dropDuplicates(["chunk"]).checkpoint()

    repeats = join_counted(chunks, originals, "chunk").where(F.struct("key", "version", "n") != F.col("first"))
    # A line that stands three times in a row makes a chunk overlap its own first occurrence, which stays whole.
    same = (F.col("key") == F.col("first.key")) & (F.col("version") == F.col("first.version"))
    stays = F.when(same, F.col("first.n") + 1).otherwise(-1)
    repeats = repeats.groupBy("key", "version").agg(F.collect_list(F.struct("n", stays.alias("stays"), "texts")).alias("repeats"))

    def span(repeat: Column) -> Column:
        """First and last line number to remove, or null where only the hashes are equal."""
        n, texts = repeat["n"], repeat["texts"]
        equal = [F.coalesce(_line("filled", n + k)["line"] == F.get(texts, F.lit(k + 1)), F.lit(False)) for k in range(-1, 3)]
        start = F.greatest(F.when(equal[0], n - 1).otherwise(n), repeat["stays"] + 1)
        end = F.when(equal[3], n + 2).otherwise(n + 1)
        return F.when(equal[1] & equal[2] & (start <= end), F.sequence(_line("filled", start)["at"], _line("filled", end)["at"]))

    joined = docs.join(repeats, ["key", "version"], "left").withColumn("filled", F.when(F.col("repeats").isNotNull(), _lines()))
    spans = F.filter(F.transform("repeats", span), lambda x: x.isNotNull())
    joined = joined.withColumn("removed", F.array_sort(F.array_distinct(F.flatten(spans)))).drop("repeats", "filled")
    gaps = F.zip_with("removed", F.concat(F.array(F.lit(-1)), F.col("removed")), lambda at, before: F.concat(F.array_repeat(F.lit(False), at - before - 1), F.array(F.lit(True))))
    joined = joined.withColumn("flags", F.flatten(F.filter(gaps, lambda gap: gap.isNotNull())))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, at: ~F.coalesce(F.get("flags", at), F.lit(False)))
    removed = F.coalesce(F.size("removed"), F.lit(0))
    return joined.select(
        "key", F.when(removed == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), removed.alias("n_removed"), "row",
    )


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, its text without repeated passages of three lines or more, `n_lines` and `n_removed`.

    A passage of two lines goes only if a chunk begins with it in both places, which depends on the lines around; else it stays whole.
    The first occurrence of each line, by key and then line, stays. Lines without a word do not count, but go with the passage
    around them. A null text stays null and has no lines; an empty table gives no rows. Rows with a null key keep their text and
    do not make others repeats. Rows that repeat both key and text are one document; of rows that repeat only the key, each is a
    document of its own. A text is handled whole in one row, however long. Other columns are left out, whatever their names.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(None).alias("row"))
    return _cleaned(docs).drop("row").withColumnsRenamed({"key": key, "text": text})


def drop_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all their columns and the text cleaned; those that lose every word are dropped.

    Other cases are as in `remove_repeated_chunks`.
    """
    cleaned = _cleaned(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.struct("*").alias("row")))
    # The row number keeps the optimizer from cleaning every text again, once per use, in a filter below.
    left = cleaned.withColumn("place", F.monotonically_increasing_id())
    left = left.where((F.col("place") >= 0) & ((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    return left.select(*(F.col("text").alias(text) if name == text else F.col("row")[name].alias(name) for name in docs.columns))


def documents_without_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents without passages of several lines that an earlier document holds."""
    return remove_repeated_chunks(spark.read.parquet(f"{folder}/documents.parquet"))
