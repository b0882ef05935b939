"""Near-duplicate documents by min-max hashing.

A document is its set of five-word shingles. Each permutation of the shingle hashes gives two signature values, its minimum
and its maximum. Bands of four values bring candidates together, a longer sketch drops most of them, and the full sets
decide. Documents with equal sets are one class, which takes part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.llm.components import connected_components
from plenario.llm.shared import shared_folder
from plenario.llm.words import Texts, mix, row_reduce, row_sums, span_hashes, text_slices, window_hashes, word_spans

BANDS, BAND_SIZE = 16, 4
PERMUTATIONS = 128
#: Members of a bucket that meet in one task at a time.
BLOCK = 512

_random = np.random.default_rng(23)
_FACTORS = _random.integers(0, 1 << 31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, PERMUTATIONS, np.uint32)


@dataclass(frozen=True)
class Similarity:
    """Documents are linked from `percent` shared shingles, of the shingles that either has; `words` make one shingle."""

    percent: int = 80
    words: int = 5


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and where each text's begin. A text with fewer words has one for them all."""
    starts, ends, offsets = word_spans(texts)
    words = span_hashes(texts.data, starts, ends, lower=True)
    counts = np.diff(offsets)
    row = np.repeat(np.arange(len(texts)), counts)
    whole = window_hashes(words, size)
    inside = np.arange(len(whole)) + size <= offsets[1:][row[: len(whole)]]
    short = np.flatnonzero((counts > 0) & (counts < size))
    place = np.arange(len(words)) - offsets[:-1][row]
    joined = row_sums(mix(words + place.astype(np.uint64)), offsets)[short]
    hashes = np.concatenate((whole[inside], mix(joined + counts[short].astype(np.uint64))))
    rows = np.concatenate((row[: len(whole)][inside], short))
    _, first = np.unique(mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    first = first[np.argsort(rows[first], kind="stable")]
    return hashes[first], np.searchsorted(rows[first], np.arange(len(texts) + 1))


def extremes(hashes: np.ndarray, offsets: np.ndarray, permutations: int) -> np.ndarray:
    """The minimum and the maximum of each text's shingles under each permutation, side by side."""
    values = np.empty((len(offsets) - 1, permutations, 2), np.uint32)
    codes = (hashes >> np.uint64(32)).astype(np.uint32)
    for k in range(permutations):
        mixed = codes * _FACTORS[k] + _TERMS[k]
        values[:, k, 0] = row_reduce(np.minimum, mixed, offsets, 0)
        values[:, k, 1] = row_reduce(np.maximum, mixed, offsets, 0)
    return values.reshape(len(values), -1)


def print_of(hashes: np.ndarray, offsets: np.ndarray, number: int) -> np.ndarray:
    """A fingerprint of each text's set."""
    return row_sums(mix(hashes + np.uint64(number)), offsets).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: its number of shingles, two fingerprints of the set and a hash per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                hashes, offsets = shingles(texts, size)
                banded = extremes(hashes, offsets, BANDS * BAND_SIZE // 2).reshape(-1, BAND_SIZE).astype(np.uint64)
                keys = np.zeros(len(banded), np.uint64)
                for k in range(BAND_SIZE):
                    keys = mix(keys + banded[:, k])
                prints = [print_of(hashes, offsets, k) for k in (1, 2)]
                bands = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS, keys.view(np.int64))
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(offsets)), *map(pa.array, prints), bands], names)

    names = ["key", "n_shingles", "print1", "print2", "bands"]
    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(run, f"key {kind}, n_shingles long, print1 long, print2 long, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: its whole set as sorted hashes, and a sketch of one byte for each extreme."""

    def blobs(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                hashes, offsets = shingles(texts, size)
                codes = hashes[np.lexsort((hashes, np.repeat(np.arange(len(texts)), np.diff(offsets))))]
                sketch = np.ascontiguousarray(extremes(hashes, offsets, PERMUTATIONS) >> np.uint32(13)).astype(np.uint8)
                ids = batch.column(0).slice(texts.first, len(texts))
                prints = [pa.array(print_of(hashes, offsets, k)) for k in (1, 2)]
                columns = [ids, *prints, blobs(codes, offsets * 8), blobs(sketch, np.arange(len(texts) + 1) * sketch.shape[1])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "print1", "print2", "codes", "sketch"])

    kind = docs.schema["key"].dataType.simpleString()
    sets = docs.select("key", "text").mapInArrow(run, f"key {kind}, print1 long, print2 long, codes binary, sketch binary")
    return sets.select(F.struct(F.col("key").alias("smallest"), "print1", "print2").alias("class"), "codes", "sketch")


def _linked(percent: int):
    """Compare the members of every group of rows, which arrive sorted by group, and return links that connect them.

    The sketches rule out most pairs, the whole sets decide on the others. A pair counts in its first shared band alone. Links
    between members that earlier links of the group connect are left out, so a group gives fewer links than it has members.
    """
    values, share = 2 * PERMUTATIONS, percent / 100
    least = int(values * share - 5.5 * (values * share * (1 - share)) ** 0.5)

    def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(rows), -1)
        codes = [np.frombuffer(x, np.uint64) for x in rows["codes"].to_pylist()]
        sizes = np.array([len(x) for x in codes])
        bands = np.array(rows["bands"].to_pylist(), np.int64)
        band, part, group = (rows[name].to_numpy() for name in ("band", "part", "group"))
        bounds = np.append(np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))), len(rows))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            # Blocks that differ are compared with each other, a block alone with itself.
            split = start + int((part[start:end] == part[start]).sum())
            label = np.arange(start, end)
            for i in range(start, end if split == end else split):
                others = slice(i + 1, end) if split == end else slice(split, end)
                near = np.flatnonzero((sketch[others] == sketch[i]).sum(1) >= least) + others.start
                near = near[label[near - start] != label[i - start]]
                near = near[(bands[near] == bands[i]).argmax(1) == band[i]]
                if len(near):
                    theirs = np.concatenate([codes[j] for j in near])
                    at = np.minimum(np.searchsorted(codes[i], theirs), sizes[i] - 1)
                    both = row_sums(codes[i][at] == theirs, np.concatenate(([0], np.cumsum(sizes[near]))))
                    near = near[100 * both >= percent * (sizes[i] + sizes[near] - both)]
                    joined, first = np.unique(label[near - start], return_index=True)
                    near = near[first]
                    label[np.isin(label, joined)] = label[i - start]
                    left.append(np.full(len(near), i))
                    right.append(near)
        return np.concatenate(left), np.concatenate(right)

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        keys = rows["class"].combine_chunks()
        return pa.RecordBatch.from_arrays([keys.take(pa.array(side)) for side in compare(rows)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(rows["group"].to_numpy(), rows["group"][-1].as_py()))
            waiting = rows.slice(whole)
            if whole:
                yield pairs(rows.slice(0, whole))
        if waiting is not None:
            yield pairs(waiting)

    return run


def links(docs: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs of classes (smallest key, fingerprints) that are similar enough, found among those that share a band.

    A bucket of any size is cut into blocks that meet two by two, so no task holds a large bucket, and only links become rows.
    """
    members = classes.select("class", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("band", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(buckets, ["band", "bucket"]).checkpoint()
    sets = shingle_sets(docs.join(members.select(F.col("class.smallest").alias("key")).distinct(), "key", "left_semi"), similarity.words)

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = members.join(sets.dropDuplicates(["class"]).join(classes, "class"), "class")
    met = met.withColumn("part", F.pmod(F.xxhash64("class"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    group = F.xxhash64("band", "bucket", F.least("part", "other"), F.greatest("part", "other"))
    met = met.select("class", "band", "part", "bands", "sketch", "codes", group.alias("group"))
    kind = classes.schema["class"].dataType.simpleString()
    return met.repartition("group").sortWithinPartitions("group", "part").mapInArrow(_linked(similarity.percent), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest key that links lead to, the document's own included; `kept` is true where they are equal.
    A document without words is linked with nothing. A row with a null key is neither linked nor dropped and has a null
    component. Rows that repeat a key are one document; its component is the smallest any of them gives. Other columns are
    left out, whatever their names.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = signatures(docs, similarity.words).checkpoint()
    prints = ["print1", "print2", "n_shingles"]
    filled = signed.where("n_shingles > 0 and key is not null")
    # A class is named by its smallest key, and by its fingerprint, as a key may stand in several classes.
    smallest = filled.groupBy(*prints).agg(F.min("key").alias("smallest"))
    classes = smallest.select(*prints, F.struct("smallest", "print1", "print2").alias("class"))
    rows = filled.join(classes, prints)
    members = rows.where("key = class.smallest").select("class", "bands").dropDuplicates(["class"])
    own = rows.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("last")).where("a != last").select("key", "a")
    joined = rows.join(own, "key").select("a", F.col("class").alias("b")).distinct()
    components = connected_components(links(docs, members, similarity).unionByName(joined))
    named = classes.join(components, classes["class"] == components["node"], "left")
    named = named.select(*prints, F.coalesce("component.smallest", "class.smallest").alias("component_id"))
    found = signed.select("key", *prints).join(named, prints, "left")
    found = found.select("key", "n_shingles", "component_id").checkpoint()
    # A row without words shares the component of other rows with its key.
    repeated = found.groupBy("key").agg(F.count("*").alias("rows"), F.min("component_id").alias("shared")).where("rows > 1")
    found = found.join(repeated, "key", "left")
    component = F.when(F.col("key").isNull(), None).otherwise(F.coalesce("component_id", "shared", "key"))
    found = found.select(F.col("key"), "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("key").eqNullSafe(F.col("component_id"))).withColumnRenamed("key", key)


def drop_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all their columns, one of each component; of rows that repeat its key, one stays. Null keys stay."""
    found = near_duplicates(docs, similarity, key, text).where(F.col(key).isNotNull())
    found = found.groupBy(key).agg(F.count("*").alias("rows"), F.first("kept").alias("kept")).where("rows > 1 or not kept").checkpoint()
    once = docs.join(found.select(key), key, "left_anti").select(*docs.columns)
    repeated = found.where("kept").select(key)
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, key, "left_semi").select(*docs.columns).dropDuplicates([key]))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the stored documents that share at least 85 % of their shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(percent=85))
