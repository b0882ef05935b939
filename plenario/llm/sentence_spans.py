"""Substring de-duplication over sentences.

Every run of several consecutive sentences is hashed and the hashes are joined over the whole corpus. Sentences that lie in a
run which occurred before, in a document with a smaller key or earlier in the same one, are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.llm.shared import join_counted, shared_folder
from plenario.llm.words import SPACE, Texts, mix, row_sums, span_hashes, spans, text_slices, word_spans

ENDS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))


@dataclass(frozen=True)
class Runs:
    """A run is the shortest stretch from a sentence on that has at least so many sentences and words.

    The shortest stretch of whole sentences with `long_words` is a run too, however few sentences it has.
    """

    sentences: int = 3
    words: int = 15
    long_words: int = 25


def sentence_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each sentence, without the white space around it, and each text's first sentence.

    A sentence ends at a line end, or at a word that ends in a full stop, question or exclamation mark.
    """
    starts, ends, offsets = word_spans(texts)
    if not len(starts):
        return starts, ends, offsets
    lines = np.concatenate(([0], np.cumsum(texts.data == 10)))
    last = ENDS[texts.data[ends - 1]]
    last[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    final = np.flatnonzero(last)
    first = np.concatenate(([0], final[:-1] + 1))
    return starts[first], ends[final], np.searchsorted(first, offsets)


def run_hashes(texts: Texts, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run, the sentence it starts from, its number of sentences, and each text's sentences.

    Only words count, so runs that differ in white space alone are equal.
    """
    starts, ends, offsets = sentence_spans(texts)
    word_starts, word_ends, _ = word_spans(texts)
    words = span_hashes(texts.data, word_starts, word_ends)
    first = np.searchsorted(word_starts, starts)
    bounds = np.append(first, len(word_starts))
    place = (np.arange(len(words)) - first[np.searchsorted(first, np.arange(len(words)), "right") - 1]).astype(np.uint64)
    sentences = mix(row_sums(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), bounds))
    several = np.maximum(np.arange(len(starts)) + runs.sentences, np.searchsorted(bounds, bounds[:-1] + runs.words))
    wordy = np.searchsorted(bounds, bounds[:-1] + runs.long_words)
    last = np.repeat(offsets[1:], np.diff(offsets))
    kinds = [np.flatnonzero(several <= last), np.flatnonzero((wordy <= last) & (wordy != several))]
    whole = np.concatenate(kinds)
    size = np.concatenate([several[kinds[0]], wordy[kinds[1]]]) - whole
    total = np.zeros(len(whole), np.uint64)
    for k in range(int(size.max(initial=0))):
        live = size > k
        total[live] = mix(total[live] + sentences[whole[live] + k])
    return total, whole, size, offsets


def _occurrences(docs: DataFrame, runs: Runs) -> DataFrame:
    """Each run's hash with its document and `place`: the text's checksum above, the first sentence and the size below."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                hashes, sentence, size, offsets = run_hashes(texts, runs)
                row = np.searchsorted(offsets, sentence, "right") - 1
                keys = batch.column(0).slice(texts.first, len(texts)).take(pa.array(row))
                versions = batch.column(2).slice(texts.first, len(texts)).take(pa.array(row)).to_numpy()
                place = versions << 32 | (sentence - offsets[row])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), keys, pa.array(place), pa.array(size.astype(np.int32))], ["run", "key", "place", "size"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.where("key is not null").select("key", "text", "version").mapInArrow(run, f"run long, key {kind}, place long, size int")


def remove_repeated_spans(docs: DataFrame, runs: Runs = Runs(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, its text without repeated sentences, `n_sentences` and `n_removed`.

    A removed sentence goes with the white space after it; a text that loses none stays byte for byte. A null text stays null.
    Rows with a null key keep their text and do not make others repeats. Rows that repeat both key and text are one document;
    of rows that repeat only the key, each is a document of its own. A run that very many documents hold is dealt to several
    tasks. An empty table gives no rows. Other columns are left out, whatever their names.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                part = batch.slice(texts.first, len(texts))
                starts, _, offsets = sentence_spans(texts)
                bounds = np.append(starts, len(texts.data))
                cleaned, removed = part.column(1).to_pylist(), np.zeros(len(texts), np.int64)
                for row, spans_of_row in enumerate(part.column(2)):
                    if not spans_of_row.is_valid:
                        continue
                    drop = np.zeros(offsets[row + 1] - offsets[row], bool)
                    for span in spans_of_row.as_py():
                        drop[span["start"] : span["start"] + span["size"]] = True
                    removed[row] = drop.sum()
                    ends = np.append(bounds[offsets[row] + 1 : offsets[row + 1]], texts.offsets[row + 1])
                    kept = [texts.data[a:b].tobytes() for a, b in zip(bounds[offsets[row] : offsets[row + 1]][~drop], ends[~drop])]
                    cleaned[row] = b"".join(kept).decode("utf-8", "replace")
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cleaned, pa.string()), pa.array(np.diff(offsets)), pa.array(removed)], ["key", "text", "n_sentences", "n_removed"])

    shared_folder(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    docs = docs.withColumn("version", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")) % (1 << 31))
    found = _occurrences(docs, runs)
    first = found.groupBy("run").agg(F.min(F.struct("key", "place")).alias("first"), F.count("*").alias("times")).where("times > 1").checkpoint()
    repeats = join_counted(found, first, "run").where("struct(key, place) != first")
    spans_of = F.collect_set(F.struct((F.col("place") % (1 << 32)).cast("int").alias("start"), "size"))
    repeats = repeats.groupBy("key", F.shiftright("place", 32).alias("version")).agg(spans_of.alias("spans"))
    kind = docs.schema["key"].dataType.simpleString()
    joined = docs.join(repeats, ["key", "version"], "left").select("key", "text", "spans")
    cleaned = joined.mapInArrow(clean, f"key {kind}, text string, n_sentences long, n_removed long")
    return cleaned.withColumnsRenamed({"key": key, "text": text})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents without passages that an earlier document holds."""
    return remove_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
