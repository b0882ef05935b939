"""A byte-level convolutional network in numpy that scores the quality of whole texts.

Each filter looks at six neighbouring bytes. Its strongest response in every chunk of 1,024 bytes is kept; chunks overlap by
half and cover the whole text. A text's chunks are averaged and a small dense layer turns them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.llm.words import Texts, text_slices

WIDTH = 6
STEP = 512
KEEP_FROM = 0.3


@dataclass(frozen=True)
class Training:
    """How the network is fitted. `documents` bounds the labelled texts of each class that the fit reads, `longest` their bytes."""

    documents: int = 1000
    longest: int = 1_000_000
    filters: int = 16
    hidden: int = 16
    epochs: int = 5
    batch: int = 32
    rate: float = 0.02
    seed: int = 11


def _layout(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with WIDTH zeros after each text, where each step starts in them, and each text's first step."""
    lengths = np.diff(texts.offsets)
    offsets = np.concatenate(([0], np.cumsum(lengths + WIDTH)))
    padded = np.zeros(offsets[-1] + WIDTH, np.uint8)
    padded[np.arange(len(texts.data)) + np.repeat(np.arange(len(lengths)) * WIDTH, lengths)] = texts.data
    steps = np.maximum(1, -(-lengths // STEP))
    first = np.concatenate(([0], np.cumsum(steps)))
    starts = np.repeat(offsets[:-1], steps) + (np.arange(first[-1]) - np.repeat(first[:-1], steps)) * STEP
    return padded, starts, first


class ByteNetwork:
    """Weights: `taps` (place, byte, filter), then a dense layer with one hidden layer and one output."""

    def __init__(self, training: Training):
        random = np.random.default_rng(training.seed)
        f, h = training.filters, training.hidden
        self.weights = {
            "taps": random.normal(0, 0.3, (WIDTH, 256, f)).astype(np.float32),
            "w1": random.normal(0, (f + 1) ** -0.5, (f + 1, h)).astype(np.float32), "b1": np.zeros(h, np.float32),
            "w2": random.normal(0, h**-0.5, h).astype(np.float32), "b2": np.zeros(1, np.float32),
        }

    def tables(self) -> list[np.ndarray]:
        """What two neighbouring taps add, for each pair of bytes."""
        taps = self.weights["taps"]
        return [(taps[k][:, None] + taps[k + 1][None]).reshape(65536, -1) for k in range(0, WIDTH, 2)]

    def peaks(self, padded: np.ndarray, starts: np.ndarray, tables: list[np.ndarray], places: np.ndarray | None = None) -> np.ndarray:
        """Every filter's strongest response in each step. If given, `places` receives where they are."""
        ends = np.append(starts[1:], len(padded) - WIDTH)
        peaks = np.empty((len(starts), tables[0].shape[1]), np.float32)
        for block in range(0, len(starts), 256):
            begin, end = starts[block], ends[min(block + 256, len(starts)) - 1]
            pairs = padded[begin : end + WIDTH - 1].astype(np.int32) * 256 + padded[begin + 1 : end + WIDTH]
            total = tables[0].take(pairs[: end - begin], axis=0)
            for k, table in enumerate(tables[1:], 1):
                total += table.take(pairs[2 * k : 2 * k + end - begin], axis=0)
            peaks[block : block + 256] = np.maximum.reduceat(total, starts[block : block + 256] - begin, axis=0)
            if places is not None:
                for step in range(block, min(block + 256, len(starts))):
                    places[step] = starts[step] + total[starts[step] - begin : ends[step] - begin].argmax(0)
        return peaks

    def features(self, texts: Texts, tables: list[np.ndarray], places: bool = False) -> tuple[np.ndarray, tuple]:
        """Each text's mean over its chunks of the strongest responses, and its share of a full chunk."""
        padded, starts, first = _layout(texts)
        at = np.zeros((len(starts), tables[0].shape[1]), np.int64) if places else None
        peaks = self.peaks(padded, starts, tables, at)
        last = np.zeros(len(peaks), bool)
        last[first[1:] - 1] = True
        follow = np.arange(len(peaks)) + ~last
        chunk = ~last
        chunk[first[:-1][np.diff(first) == 1]] = True
        second = peaks[follow] > peaks
        chunks = np.where(second, peaks[follow], peaks) * chunk[:, None]
        count = np.maximum(1, np.diff(first) - 1)[:, None]
        pooled = np.tanh(np.add.reduceat(chunks, first[:-1], axis=0) / count / 4)
        share = np.minimum(1, np.diff(texts.offsets) / (2 * STEP)).astype(np.float32)[:, None]
        return np.hstack((pooled, share)), (padded, first, at, follow, chunk, second, count, pooled)

    def head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.maximum(0, features @ w["w1"] + w["b1"])
        return hidden, 1 / (1 + np.exp(-(hidden @ w["w2"] + w["b2"][0]).astype(np.float64)))

    def score(self, texts: Texts, tables: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each text."""
        return self.head(self.features(texts, tables)[0])[1]

    def gradients(self, texts: Texts, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss; through each maximum they reach one window of bytes."""
        w = self.weights
        features, (padded, first, places, follow, chunk, second, count, pooled) = self.features(texts, self.tables(), True)
        hidden, score = self.head(features)
        error = ((score - labels) * weight / len(labels)).astype(np.float32)
        back = np.outer(error, w["w2"]) * (hidden > 0)
        into = (back @ w["w1"].T)[:, :-1] * (1 - pooled**2) / 4 / count
        per_chunk = np.repeat(into, np.diff(first), axis=0) * chunk[:, None]
        per_step = np.where(second, 0, per_chunk)
        np.add.at(per_step, follow, np.where(second, per_chunk, 0))
        taps, filters = np.zeros_like(w["taps"]), np.arange(places.shape[1])
        for k in range(WIDTH):
            np.add.at(taps[k], (padded[places + k], filters), per_step)
        return {"taps": taps, "w1": features.T @ back, "b1": back.sum(0), "w2": hidden.T @ error, "b2": error.sum(keepdims=True)}


def fit(texts: list[bytes], labels: np.ndarray, weight: np.ndarray, training: Training = Training()) -> ByteNetwork:
    """Adam over shuffled batches of whole texts."""
    network, random = ByteNetwork(training), np.random.default_rng(training.seed)
    mean, square = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    at = 0
    total = training.epochs * -(-len(texts) // training.batch)
    for _ in range(training.epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), training.batch):
            rows = order[start : start + training.batch]
            batch = next(text_slices(pa.array([texts[i] for i in rows], pa.large_binary()), 1 << 40))
            at += 1
            rate = training.rate * (1 - at / (total + 1)) * np.sqrt(1 - 0.999**at) / (1 - 0.9**at)
            for k, g in network.gradients(batch, labels[rows], weight[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                network.weights[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return network


def training_rows(labels: DataFrame, label: str, key: str, bound: int) -> DataFrame:
    """Up to `bound` labelled keys of each class, picked by a hash of the key, with the weight that restores the class shares."""
    classes = [labels.where(F.col(label) == value).select(key, F.lit(value).alias("label")) for value in (0, 1)]
    picked = [rows.orderBy(F.xxhash64(key), key).limit(bound) for rows in classes]
    parts = [
        sample.crossJoin(F.broadcast(rows.agg(F.count("*").alias("all")))).crossJoin(F.broadcast(sample.agg(F.count("*").alias("used"))))
        for sample, rows in zip(picked, classes)
    ]
    return parts[0].unionByName(parts[1]).select(key, "label", (F.col("all") / F.col("used")).alias("weight"))


def train_quality(docs: DataFrame, labels: DataFrame, training: Training = Training(), key: str = "doc_id", text: str = "text", label: str = "quality") -> ByteNetwork:
    """Fit the network on labelled documents; only their texts are inputs. Rows with a null key or label are left out.

    The fit runs on the driver and reads at most `training.documents` whole texts of each class, none of them longer than
    `training.longest` bytes. Without labels of both classes there is nothing to tell apart: every text then gets the same score,
    the share of label 1 with one text added to each class. Repeated rows weigh as often as they occur.
    """
    sample = training_rows(labels, label, key, training.documents)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")).where(F.octet_length("text") <= training.longest)
    rows = texts.join(F.broadcast(sample.withColumnRenamed(key, "key")), "key").select("text", "label", "weight").collect()
    if len({row.label for row in rows}) < 2:
        network, ones = ByteNetwork(training), sum(row.label for row in rows)
        network.weights["w2"][:] = 0
        network.weights["b2"][:] = np.log((ones + 1) / (len(rows) - ones + 1))
        return network
    weight = np.array([row.weight for row in rows])
    return fit([bytes(row.text) for row in rows], np.array([row.label for row in rows]), weight / weight.mean(), training)


def score_quality(docs: DataFrame, network: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and the probability that its quality label is 1.

    A null text counts as empty and gets a score too. Texts are scored whole, however long. Repeated rows get equal scores, an
    empty table gives no rows, and other columns are left out, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.tables()
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(network.score(texts, tables))], ["key", "score"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"key {narrow.schema[0].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every stored document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = train_quality(docs, labels.where(~held_out))
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
