"""Sequence packing by powers of two: each document is cut into pieces whose lengths are its token count in binary.

A piece is a sequence of its own, so no sequence crosses documents and none needs padding. Pieces of equal length form
a bucket from which batches are drawn.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.llm.words import SPACE, Texts, span_hashes, text_slices

MAX_LENGTH = 1024
#: How the tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII, in UTF-8.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


class WordEncoder:
    """Byte-level BPE of a rank file that remembers the words it has met, up to `remembered` of them.

    The tokenizer's JSON file, of the same name beside the rank file, lists added tokens. Their strings are tokens of their own.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as file:
            self.added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        longest_first = sorted((token.encode() for token in self.added), key=len, reverse=True)
        self.pattern = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find_added(self, texts: Texts) -> Iterator[tuple[int, int]]:
        """Byte start and end of each added token within a text."""
        at = 0
        while match := self.pattern.search(texts.data, at):
            start, end = match.span()
            inside = end <= texts.offsets[np.searchsorted(texts.offsets, start, "right")]
            at = end if inside else start + 1
            if inside:
                yield start, end

    def lookup(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in `self.ids`, and how many there are. The keys are sorted and distinct."""
        if len(self.keys) > self.remembered:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        new[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != keys[at < len(self.keys)]
        raw, encode = data.tobytes(), self.encoding.encode_ordinary
        words = (raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), ends[new].tolist()))
        found = [[self.added[word]] if word in self.added else encode(word) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.starts = np.insert(self.starts, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at[new], sizes)
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())))
        at = np.searchsorted(self.keys, keys)
        return self.starts[at], self.sizes[at]


@lru_cache(1)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode(texts: Texts, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a slice of texts, an id 0 after each text, and where each text starts in them.

    The splitter never joins a word to the white space after it, so each stretch of white space with its word is encoded
    once, however often it occurs.
    """
    space = SPACE[texts.data]
    cut = np.zeros(len(space) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[[match.end() for match in WIDE_SPACE.finditer(texts.data)]] = False
    for start, end in encoder.find_added(texts):
        cut[start + 1 : end] = False
        cut[[start, end]] = True
    cut[texts.offsets] = True
    bounds = np.flatnonzero(cut)
    starts, ends = bounds[:-1], bounds[1:]
    keys, first, which = np.unique(span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
    begins, sizes = encoder.lookup(keys, texts.data, starts[first], ends[first])

    counts = sizes[which]
    after = np.concatenate(([0], np.cumsum(counts)))
    source = np.repeat(begins[which] - after[:-1], counts) + np.arange(after[-1])
    text_after = after[np.searchsorted(starts, texts.offsets)]
    offsets = text_after + np.arange(len(texts) + 1)
    ids = np.zeros(offsets[-1], np.uint32)
    ids[np.arange(after[-1]) + np.repeat(np.arange(len(texts)), np.diff(text_after))] = encoder.ids[source]
    return ids, offsets


def binary_pieces(lengths: np.ndarray, longest: int = MAX_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of each piece: as many of `longest` as fit, then the rest's powers of two, largest first."""
    rows, starts, sizes = [np.repeat(np.arange(len(lengths)), lengths // longest)], [], []
    full = lengths // longest
    starts.append((np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)) * longest)
    sizes.append(np.full(full.sum(), longest))
    size = longest // 2
    while size:
        row = np.flatnonzero(lengths & size)
        rows.append(row)
        starts.append(lengths[row] & ~(2 * size - 1))
        sizes.append(np.full(len(row), size))
        size //= 2
    row, start, length = map(np.concatenate, (rows, starts, sizes))
    order = np.lexsort((start, row))
    return row[order], start[order], length[order]


def pack(docs: DataFrame, ranks: str, longest: int = MAX_LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per sequence: its document's key, `start` in the document's tokens, `length` (a power of two up to
    `longest`, itself one), `ids` as little-endian unsigned 32-bit integers, and the document's token count.

    `ranks` is a byte-level BPE rank file that every executor can read, with the tokenizer's JSON file beside it. A document ends with an id 0; a null or empty text
    is that id alone. Repeated rows are packed once each, and other columns are left out, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, offsets = encode(texts, encoder)
                row, start, length = binary_pieces(np.diff(offsets), longest)
                # Pieces lie end to end in the ids, so their buffer serves as it is.
                ends = np.concatenate(([0], np.cumsum(length * 4))).astype(np.int32)
                blobs = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                keys = batch.column(0).slice(texts.first, len(texts)).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([keys, pa.array(start), pa.array(length), blobs, pa.array(np.diff(offsets)[row])], names)

    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest length must be a power of two")
    names = ["key", "start", "length", "ids", "doc_tokens"]
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(run, f"key {kind}, start long, length long, ids binary, doc_tokens long").withColumnRenamed("key", key)


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, from which equal-length batches can be read."""
    packed.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document's sequences, with a checksum in place of their ids.

    Each piece is a sequence of its own, so it lies at offset 0 of the sequence that `sequence_id` names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
