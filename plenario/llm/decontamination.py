"""Benchmark decontamination by templates, with Spark's own functions alone.

Numbers, names and units of benchmark items and documents become typed placeholders, so an item that was re-used with other
values still matches. Windows of consecutive words are joined by hash; an item counts as found where enough of its windows
lie in a row, but for a few words put in or left out, and each of its values has become one value throughout.

Every text is read in two forms: word by word, and with neighbouring names or numbers as one, so that a longer name fits too.
A window that is little more than placeholders would fit any list of names or numbers, so only windows with enough other words
count. Items that have few of these, such as lists, are looked for word by word as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.llm.shared import shared_folder

#: Units of measurement that count as a slot after a number.
UNITS = "km|m|cm|mm|kg|g|mg|l|ml|h|min|s|miles|feet|inches|pounds|hours|minutes|seconds|days|years|dollars|euros"
#: Words in a window, a power of two.
WINDOW = 8
#: Words of a window that must not be placeholders.
LITERALS = 3
#: Word by word with placeholders, neighbouring placeholders of a kind as one, and word by word as written.
TEMPLATE, JOINED, VERBATIM = range(3)
#: Parts of an item count together if at most so many words were put in or left out between them.
DRIFT = 8
SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Templates:
    """share: least share of an item's windows that must match in a row; broadcast_windows: most benchmark windows that are
    sent to every executor; beyond it both sides are shuffled.
    """

    share: float = 0.6
    broadcast_windows: int = 500_000


def canonical(text: Column) -> Column:
    """The text with placeholders inside its words, so that their number and order stay."""
    text = F.regexp_replace(text, rf"(?<=\d[\x20\x09-\x0D])(?:{UNITS})(?![\p{{L}}\d])", "<unit>")
    text = F.regexp_replace(text, r"\d+(?:[.,:/]\d+)*", "<number>")
    return F.regexp_replace(text, r"(?<![\p{L}\p{M}<])\p{Lu}[\p{L}\p{M}]*", "<name>")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def _forms(rows: DataFrame, *keys: str, verbatim: bool = False) -> DataFrame:
    """Each text's words (word, mark) in either form with placeholders, or as they are written.

    In the form JOINED the last of several neighbouring names or numbers stands for all. Generators are outer ones, here and
    below, because the optimizer would repeat all work in a filter before the others.
    """
    if verbatim:
        words = F.transform(_words(F.col("text")), lambda word: F.struct(word.alias("word"), word.alias("mark")))
        return rows.select(*keys, F.lit(VERBATIM).alias("form"), words.alias("words"))
    marked = F.zip_with(_words(F.col("text")), _words(canonical(F.col("text"))), lambda word, mark: F.struct(word.alias("word"), mark.alias("mark")))
    rows = rows.select(*keys, marked.alias("marked"))

    def runs_on(a: Column, b: Column) -> Column:
        return F.coalesce(a["mark"].isin("<name>", "<number>") & b["mark"].startswith(a["mark"]), F.lit(False))

    later = F.slice("marked", 2, F.greatest(F.size("marked"), F.lit(0)))
    joined = F.filter(F.zip_with("marked", later, lambda a, b: F.when(~runs_on(a, b), a)), lambda word: word.isNotNull())
    return rows.select(*keys, F.posexplode_outer(F.array("marked", joined)).alias("form", "words"))


def _windows(forms: DataFrame, *keys: str) -> DataFrame:
    """Hash of each run of WINDOW words and its first word `at`. Shorter texts have none.

    Windows double: two hashes make the hash of two words, two of these that of four, and so on.
    """
    rows = forms.select(*keys, F.transform("words", lambda x: F.xxhash64(x["mark"])).alias("hashes"))
    step = 1
    while step < WINDOW:
        later = F.slice("hashes", step + 1, F.greatest(F.size("hashes"), F.lit(0)))
        rows = rows.select(*keys, F.zip_with("hashes", later, lambda a, b: F.xxhash64(a, b)).alias("hashes"))
        step *= 2
    whole = F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    return rows.select(*keys, F.posexplode_outer(whole).alias("at", "window")).where("window is not null")


def _item_windows(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The windows to look for, with the number of them in their item and form, and each item's words in each form.

    A slot is a word with a placeholder. The last one of a JOINED form may run on into the text after it, so it is `open`.
    """
    def slots(word: Column, at: Column) -> Column:
        is_open = (F.col("form") == JOINED) & (at == F.size("words") - 1)
        return F.struct(word["word"].alias("word"), word["mark"].alias("mark"), (word["mark"] != word["word"]).alias("slot"), is_open.alias("open"))

    forms = _forms(items, "item").unionByName(_forms(items, "item", verbatim=True))
    forms = forms.select("item", "form", F.transform("words", slots).alias("words"))
    windows = _windows(forms, "item", "form", "words")
    literals = F.size(F.filter(F.slice("words", F.col("at") + 1, WINDOW), lambda word: ~word["slot"]))
    windows = windows.select("item", "form", "window", "at", (literals >= LITERALS).alias("counts"))
    share = windows.where(F.col("form") == TEMPLATE).groupBy("item").agg(F.avg(F.col("counts").cast("int")).alias("share"))
    windows = windows.join(share, "item").where("counts").where((F.col("form") == VERBATIM) == (F.col("share") < 0.5))
    sizes = windows.groupBy("item", "form").agg(F.count("*").alias("windows"))
    windows = windows.join(sizes, ["item", "form"]).select("item", "form", "window", F.col("at").alias("item_at"), "windows")
    return windows, forms.select("item", "form", F.col("words").alias("item_words"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, templates: Templates = Templates(), key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it: both keys, `matched`, the share of the item's windows, and `changed`,
    true if a slot holds another value than in the item.

    Items and texts with fewer words than a window, and null texts, match nothing. Rows with a null key are left out. Repeated
    rows give one result; of rows that repeat a key with other texts, each is searched. Only hashes of windows are joined, so a
    text may be of any length; the texts themselves are read again where an item may be. Empty tables give no rows. Other
    columns are left out, whatever their names.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null").withColumn("version", F.xxhash64("text"))
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("item is not null").distinct()
    wanted, item_words = _item_windows(items)
    wanted = wanted.checkpoint()
    small = wanted.count() <= templates.broadcast_windows
    ids = ["doc", "version", "item", "form"]

    def hits(verbatim: bool) -> DataFrame:
        """Windows of documents that an item has, by the `shift` from the item's words to the document's."""
        items = wanted.where((F.col("form") == VERBATIM) == F.lit(verbatim))
        found = _windows(_forms(docs, "doc", "version", verbatim=verbatim), "doc", "version", "form")
        found = found.join(F.broadcast(items) if small else items, ["form", "window"])
        return found.select(*ids, "windows", "item_at", (F.col("at") - F.col("item_at")).alias("shift"))

    found = hits(False)
    if not wanted.where(F.col("form") == VERBATIM).isEmpty():
        found = found.unionByName(hits(True))
    found = found.groupBy(*ids, "shift").agg(F.max("windows").alias("windows"), F.collect_set("item_at").alias("hits"))

    # A place is one shift, or a stretch of shifts; stretches overlap by half, so that shifts up to DRIFT apart share one.
    stretch = [F.floor((F.col("shift") + start) / (2 * DRIFT)) for start in (0, DRIFT)]
    places = F.array(*(F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in enumerate((F.col("shift"), *stretch))))
    found = found.select(*ids, "windows", F.struct(F.size("hits").alias("size"), "shift").alias("weight"), "hits", F.explode(places).alias("place"))
    found = found.select(*ids, "windows", "weight", "place", F.explode("hits").alias("item_at"))
    found = found.groupBy(*ids, "place", "item_at").agg(F.max("windows").alias("windows"), F.max("weight").alias("weight"))
    found = found.groupBy(*ids, "place").agg(
        F.count("*").alias("matched"), F.max("windows").alias("windows"), F.collect_list(F.struct("item_at", F.col("weight.shift").alias("shift"))).alias("hits")
    ).where(F.col("matched") >= templates.share * F.col("windows")).checkpoint()

    texts = docs.join(found.select("doc", "version").distinct(), ["doc", "version"], "left_semi").dropDuplicates(["doc", "version"])
    texts = _forms(texts, "doc", "version").unionByName(_forms(texts, "doc", "version", verbatim=True))
    found = found.join(texts, ["doc", "version", "form"]).join(item_words, ["item", "form"])

    def bare(word: Column) -> Column:
        """A slot's value without the punctuation around it."""
        return F.lower(F.regexp_replace(word, r"[^\p{L}\p{M}\d]", ""))

    def values(hit: Column) -> Column:
        """The slots of a window that was hit, with their value in the item and in the document."""
        pairs = F.zip_with(F.slice("item_words", hit["item_at"] + 1, WINDOW), F.slice("words", (hit["item_at"] + hit["shift"] + 1).cast("int"), WINDOW), lambda a, b: F.when(
            a["slot"], F.struct(a["open"].alias("open"), bare(a["word"]).alias("was"), bare(b["word"]).alias("now"))))
        return F.filter(pairs, lambda pair: pair.isNotNull())

    found = found.select("doc", "item", "matched", "windows", F.array_distinct(F.flatten(F.transform("hits", values))).alias("slots"))
    before = F.transform(F.filter("slots", lambda slot: ~slot["open"]), lambda slot: slot["was"])
    found = found.where(F.size(F.array_distinct(before)) == F.size(before)).groupBy("doc", "item").agg(
        F.max(F.col("matched") / F.col("windows")).alias("matched"), F.min(F.exists("slots", lambda slot: slot["was"] != slot["now"])).alias("changed")
    )
    return found.withColumnsRenamed({"doc": key, "item": item})


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document that holds a benchmark item, as it is or with other values."""
    return find_benchmark(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
