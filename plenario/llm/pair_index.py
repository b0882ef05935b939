"""Byte-pair encoding of whole texts over an index of pairs, and decoding.

Each batch of texts is encoded at once: an index holds all positions of every mergeable pair among the batch's distinct words.
The lowest rank that has positions is applied to all of them, which adds positions to the lists of the pairs that appear beside
the merged symbols, until no list is left.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plenario.llm.words import Texts, span_hashes, text_slices, word_spans

#: Words are remembered with their ids until there are so many; then all are forgotten.
REMEMBERED = 1_500_000
#: Bytes of text that are encoded at once, if not a single text is longer.
SLICE = 1 << 20
#: Words with such characters are split on their own.
SPLIT_ALONE = re.compile(r"\s")


def take_spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of all spans, end to end."""
    after = np.cumsum(sizes)
    return values[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]


class PairEncoder:
    """A BPE tokenizer file with word ends: its merges by rank, and the words it has met."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, tokenizer = content["model"], Tokenizer.from_file(path)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.size = max([*vocabulary.values(), *self.added.values()]) + 1
        keys = np.array([a * (self.size + 1) + b for a, b, _ in self.merges], np.int64)
        self.rank_order = np.argsort(keys)
        self.pair_keys = keys[self.rank_order]
        self.ranks = dict(zip(keys.tolist(), range(len(keys))))
        made = {}
        for rank, (_, _, new) in enumerate(self.merges):
            made.setdefault(new, rank)
        if any(made.get(part, -1) > rank for rank, (a, b, _) in enumerate(self.merges) for part in (a, b)) or len(made) < len(self.merges):
            raise ValueError("a merge must come after those that make its parts, and make a token of its own")
        single = {token: i for token, i in vocabulary.items() if len(token.removesuffix(end)) == 1}
        self.inner, self.last = (np.full(512, -1, np.int64) for _ in range(2))
        for token, i in single.items():
            (self.last if token.endswith(end) else self.inner)[ord(token[0])] = i

        self.forget()

    def forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply all merges to `symbols`, in which words are set apart by `self.size`. Merged ones leave -1 behind them."""
        keys = symbols[:-1] * (self.size + 1) + symbols[1:]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = np.flatnonzero(self.pair_keys[at] == keys)
        rank = self.rank_order[at[found]]
        order = np.argsort(rank, kind="stable")
        active, first = np.unique(rank[order], return_index=True)
        index = dict(zip(active.tolist(), map(np.ndarray.tolist, np.split(found[order], first[1:]))))

        ids, ranks, base = symbols.tolist(), self.ranks, self.size + 1
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = list(index)
        heapify(waiting)
        while waiting:
            lowest = heappop(waiting)
            a, b, new = self.merges[lowest]
            for i in sorted(index.pop(lowest)):
                j = after[i]
                if ids[i] != a or ids[j] != b:
                    continue
                ids[i], ids[j] = new, -1
                behind = after[i] = after[j]
                before[behind] = i
                ahead = before[i]
                for place, key in ((ahead, ids[ahead] * base + new), (i, new * base + ids[behind])):
                    rank = ranks.get(key)
                    if rank is not None:
                        if rank in index:
                            index[rank].append(place)
                        else:
                            index[rank] = [place]
                            heappush(waiting, rank)
        return np.array(ids)

    def _pieces(self, word: str) -> list[str | int]:
        """The parts that the tokenizer splits a word into, and the ids of added tokens within it."""
        parts, at = [], 0
        for match in self.added_pattern.finditer(word):
            parts += [piece for piece, _ in self.split(self.normalize(word[at : match.start()]))]
            parts.append(self.added[match.group()])
            at = match.end()
        return parts + [piece for piece, _ in self.split(self.normalize(word[at:]))]

    def _split_words(self, words: list[str]) -> tuple[list[str | int], np.ndarray]:
        """The parts of all words, and how many each word has.

        Words are split in one go, a space between them, but for those that hold an added token or white space beyond ASCII.
        """
        single = [bool(SPLIT_ALONE.search(word) or self.added_pattern.search(word)) for word in words]
        normal = self.normalize(" ".join(word for word, alone in zip(words, single) if not alone))
        found = self.split(normal)
        ends = np.cumsum([len(word) + 1 for word in normal.split(" ")])
        at = np.fromiter((span[0] for _, span in found), np.int64, len(found))
        counts = np.zeros(len(words), np.int64)
        counts[~np.array(single, bool)] = np.bincount(np.searchsorted(ends, at, "right"), minlength=len(ends))[: len(words) - sum(single)]
        parts = [piece for piece, _ in found]
        if any(single):
            joint, before = [], 0
            for k in np.flatnonzero(single).tolist():
                after = before + int(counts[joint[-1][0] + 1 if joint else 0 : k].sum())
                own = self._pieces(words[k])
                joint.append((k, parts[before:after], own))
                before = after
            counts[[k for k, _, _ in joint]] = [len(own) for _, _, own in joint]
            parts = [piece for _, others, own in joint for piece in others + own] + parts[before:]
        return parts, counts

    def learn(self, words: list[str], keys: np.ndarray) -> None:
        """Encode new words and remember their ids by their sorted keys. Equal parts are merged once."""
        flat, parts = self._split_words(words)
        distinct: dict[str | int, int] = {}
        which = np.array([distinct.setdefault(piece, len(distinct)) for piece in flat], np.int64)
        text = [piece if isinstance(piece, str) else "\0" for piece in distinct]
        lengths = np.fromiter(map(len, text), np.int64, len(text))
        codes = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32).astype(np.int64)
        last = np.cumsum(lengths) - 1
        symbols = self.inner[codes]
        symbols[last] = self.last[codes[last]]
        symbols[last[codes[last] == 0]] = [piece for piece in distinct if isinstance(piece, int)]

        # One separator before each part and one after the last.
        spread = np.full(len(symbols) + len(text) + 1, self.size)
        spread[np.arange(len(symbols)) + np.repeat(np.arange(len(text)), lengths) + 1] = symbols
        merged = self.merge(spread)
        kept = (merged >= 0) & (merged < self.size)
        sizes = np.bincount((np.cumsum(merged == self.size) - 1)[kept], minlength=len(text))
        starts = np.cumsum(sizes) - sizes
        ids = take_spans(merged[kept], starts[which], sizes[which]).astype(np.uint32)
        bounds = np.concatenate(([0], np.cumsum(sizes[which])))[np.concatenate(([0], np.cumsum(parts)))]
        at = np.searchsorted(self.known, keys)
        self.known = np.insert(self.known, at, keys)
        self.starts = np.insert(self.starts, at, bounds[:-1] + len(self.ids))
        self.sizes = np.insert(self.sizes, at, np.diff(bounds))
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a slice of texts, and where each text starts in them. White space always ends a token."""
        starts, ends, offsets = word_spans(texts)
        keys, first, which = np.unique(span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~np.isin(keys, self.known, assume_unique=True))
        if len(new):
            raw = texts.data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self.learn([raw[a:b].decode("utf-8", "replace") for a, b in spans], keys[new])
        word = np.searchsorted(self.known, keys)[which]
        sizes = self.sizes[word]
        return take_spans(self.ids, self.starts[word], sizes), np.concatenate(([0], np.cumsum(sizes)))[offsets]


class TokenNames:
    """The tokens of a tokenizer file as it writes them, each with a space after it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        names = {i: token for token, i in content["model"]["vocab"].items()} | {token["id"]: token["content"] for token in content["added_tokens"]}
        self.size = max(names) + 1
        shown = [f"{names.get(i, '')} ".encode() for i in range(self.size)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_sizes = np.array([len(name) for name in shown])
        self.shown_starts = np.cumsum(self.shown_sizes) - self.shown_sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 text of each row of ids, and where each row starts in it: the tokens as the file writes them, a space between."""
        if len(ids) and ids.max() >= self.size:
            raise ValueError("an id is not in the vocabulary")
        sizes = self.shown_sizes[ids]
        text = take_spans(self.shown, self.shown_starts[ids], sizes)
        bounds = np.concatenate(([0], np.cumsum(sizes)))[offsets]
        filled = np.diff(bounds) > 0
        return np.delete(text, bounds[1:][filled] - 1), bounds - np.concatenate(([0], np.cumsum(filled)))


@lru_cache(1)
def load_encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


@lru_cache(1)
def load_names(path: str) -> TokenNames:
    return TokenNames(path)


def _blobs(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))])


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, `n_tokens` and `ids` as little-endian unsigned 32-bit integers.

    `tokenizer` is the JSON file of a BPE tokenizer with word ends that every executor can read. The ids are the tokenizer's own,
    without tokens around the text; strings of added tokens within a text become those tokens. A null, empty or blank text has
    no ids. Texts of any length are encoded whole. Repeated rows are encoded once each, null keys stay, an empty table gives no
    rows, and other columns are left out, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            for texts in text_slices(batch.column(1), SLICE):
                ids, offsets = encoder.encode(texts)
                blobs = _blobs(ids.astype("<u4"), offsets * 4, pa.large_binary()).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(offsets)), blobs], ["key", "n_tokens", "ids"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"key {narrow.schema[0].dataType.simpleString()}, n_tokens long, ids binary").withColumnRenamed("key", key)


def decode_texts(encoded: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per row of `encoded`: its key, `ids` and `text`, the tokens as the tokenizer file writes them with a space between.

    Null or no ids give an empty text; an id beyond the vocabulary raises an error. Repeated rows are decoded once each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = load_names(tokenizer)
        for batch in batches:
            for rows in text_slices(batch.column(1), SLICE):
                text, offsets = names.decode(np.ascontiguousarray(rows.data).view("<u4"), rows.offsets // 4)
                part = batch.slice(rows.first, len(rows))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), _blobs(text, offsets, pa.large_string()).cast(pa.string())], ["key", "ids", "text"])

    narrow = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return narrow.mapInArrow(run, f"key {narrow.schema[0].dataType.simpleString()}, ids binary, text string").withColumnRenamed("key", key)


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every stored document's ids and of the text decoded from them, to compare tokenizers without shipping texts."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    decoded = decode_texts(encoded, tokenizer)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
