"""Quality rules on repetition: maximal repeated word sequences of each text, found with a suffix array.

The suffixes of all texts in a slice are ranked together by prefix doubling; a suffix only equals suffixes of its own
text. The longest common prefix of neighbours in that order tells how long each position's longest repeat is, so the
union of these spans is the union of all maximal repeated substrings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.llm.words import SPACE, Texts, mix, row_reduce, row_sums, span_hashes, spans, text_slices, word_spans

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class RepetitionRules:
    """A text is rejected beyond any of these limits.

    min_words: fewest words; max_repeat_percent: most words in repeated 3-word windows;
    span_words: shortest repeat that counts as a span, so that a line printed twice is no fault;
    max_covered: largest share of words inside such spans; max_longest: most words in a single repeat.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    span_words: int = 20
    max_covered: float = 0.2
    max_longest: int = 50


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long, base_failed boolean, kept boolean"


def repeat_lengths(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on occur again elsewhere in the same row (overlaps count)."""
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    end = offsets[1:][row]
    place = np.arange(n)

    # Level k ranks the first 2^k words from each position; a rank is the place of its group in the order.
    key = mix(words + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    rank, active = np.zeros(n, np.int64), place
    levels, width = [], 0
    while len(active):
        order = np.argsort(key, kind="stable")
        key, at = key[order], active[order]
        old, step = rank[at], np.arange(len(at))
        new = np.concatenate(([True], key[1:] != key[:-1]))
        parent = np.concatenate(([True], old[1:] != old[:-1]))
        first = np.maximum.accumulate(np.where(new, step, 0))
        rank = rank.copy()
        rank[at] = old + first - np.maximum.accumulate(np.where(parent, step, 0))
        levels.append(rank.astype(np.int32))
        alone = new & np.concatenate((new[1:], [True]))
        active = at[~alone]
        width = 2 * width or 1
        after = active + width
        second = np.where(after < end[active], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + second

    order = np.empty(n, np.int64)
    order[rank] = place
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    for k in range(len(levels) - 1, -1, -1):
        a, b = left[live] + common[live], right[live] + common[live]
        inside = (a < end[left[live]]) & (b < end[right[live]])
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common[live[same]] += 1 << k
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(lengths: np.ndarray, offsets: np.ndarray, least: int) -> np.ndarray:
    """Words of each row inside a repeat of at least `least` words."""
    place = np.arange(len(lengths))
    reach = np.maximum.accumulate(np.where(lengths >= least, place + lengths, 0)) if len(lengths) else place
    return row_sums(reach > place, offsets)


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each row that have a word and equal an earlier line of the row."""
    starts, ends, offsets = spans(texts.data != 10, texts.offsets)
    word_bytes = np.concatenate(([0], np.cumsum(~SPACE[texts.data])))
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    filled = word_bytes[ends] > word_bytes[starts]
    keys = mix(span_hashes(texts.data, starts, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys[filled], return_index=True)
    row = row[filled]
    return np.bincount(row, minlength=len(texts)) - np.bincount(row[first], minlength=len(texts))


def measure(texts: Texts, rules: RepetitionRules) -> list[np.ndarray]:
    """The columns of MEASURES for a slice of texts."""
    starts, ends, offsets = word_spans(texts)
    words = np.diff(offsets)
    lengths = repeat_lengths(span_hashes(texts.data, starts, ends), offsets)
    characters = row_sums(~SPACE[texts.data] & ((texts.data & 0xC0) != 0x80), texts.offsets)
    symbols = row_sums(SYMBOLS[texts.data], texts.offsets)
    repeated = covered(lengths, offsets, 3)
    in_spans = covered(lengths, offsets, rules.span_words)
    longest = row_reduce(np.maximum, lengths, offsets, 0)
    failed = (words < rules.min_words) | (100 * repeated > rules.max_repeat_percent * words)
    kept = ~failed & (in_spans <= rules.max_covered * words) & (longest <= rules.max_longest)
    return [words, characters, symbols, repeated_lines(texts), repeated, in_spans, longest, failed, kept]


def repetition_rules(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and its repetition measures, with `kept` false where a rule rejects it.

    A null or empty text has no words and fails the word minimum. Repeated rows give repeated results, an empty table
    an empty one. Other columns are left out, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, measure(texts, rules))], names)

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    names = ["key", *(part.split()[0] for part in MEASURES.split(", "))]
    return narrow.mapInArrow(run, f"key {narrow.schema[0].dataType.simpleString()}, {MEASURES}").withColumnRenamed("key", key)


def keep_unrepetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text") -> DataFrame:
    """The rows whose text no rule rejects, with all their columns as they are; see `repetition_rules`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(place)):
                yield batch.slice(texts.first, len(texts)).filter(pa.array(measure(texts, rules)[-1]))

    place = docs.columns.index(text)
    return docs.mapInArrow(run, docs.schema)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every stored document."""
    return repetition_rules(spark.read.parquet(f"{folder}/documents.parquet"))
