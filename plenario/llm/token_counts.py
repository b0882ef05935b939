"""Token counts of a unigram tokenizer without its tokens.

An Aho-Corasick automaton finds every vocabulary entry that ends at a position. Dynamic programming keeps the best score
and its number of pieces there. Words are counted once per slice of text, all of them side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenario.llm.words import Texts, row_sums, span_hashes, text_slices

#: Stands for a space at the start of a word, as in the vocabulary.
MARK = "▁".encode()
#: How far below the worst score an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words of more bytes are counted one by one, in blocks of so many bytes.
LONG, BLOCK = 1024, 1024


def zipf_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log probabilities.

    The file orders its pieces by rank and has no probabilities, so Zipf's law gives them: rank r has a share of 1/(r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = -np.log(np.arange(1, model.vocab_size() + 1))
    scores -= np.log(np.exp(scores).sum())
    return [(model.id_to_piece(i), float(scores[i])) for i in range(model.vocab_size())]


class PieceCounter:
    """The automaton of a vocabulary with byte pieces, as tables over states and bytes.

    follow: next state; size, score and link: the longest entry that ends in a state, its score, and the state of the next
    shorter entry that ends there (0: none).
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        if not {f"<0x{i:02X}>" for i in range(256)} <= {piece for piece, _ in vocabulary}:
            raise ValueError("the vocabulary needs a piece for each byte")
        children, depth, entry = [{}], [0], {}
        for piece, score in vocabulary:
            state = 0
            for byte in piece.encode():
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    depth.append(depth[state] + 1)
                state = children[state][byte]
            if state:
                entry[state] = score
        n = len(children)
        self.follow = np.zeros((n, 256), np.int32)
        self.size, self.score, self.link = np.zeros(n, np.int64), np.zeros(n), np.zeros(n, np.int32)
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        level, fail = np.zeros(1, np.int64), np.zeros(n, np.int64)
        while len(level):
            self.follow[level[level > 0]] = self.follow[fail[level[level > 0]]]
            edges = np.array([(s, b, t) for s in level.tolist() for b, t in children[s].items()], np.int64).reshape(-1, 3)
            parent, byte, level = edges.T
            # Before a parent's own edge is set, its row holds where its suffix goes.
            fail[level] = np.where(parent > 0, self.follow[parent, byte], 0)
            self.follow[parent, byte] = level
            shorter = np.where(self.size[fail[level]] > 0, fail[level], 0)
            for state, below in zip(level.tolist(), shorter.tolist()):
                if state in entry:
                    self.size[state], self.score[state], self.link[state] = depth[state], entry[state], below
                else:
                    self.size[state], self.score[state], self.link[state] = self.size[below], self.score[below], self.link[below]

    def states(self, text: np.ndarray) -> np.ndarray:
        """The automaton's state after each byte, found for all blocks of a text side by side.

        A state depends on no more bytes than the longest entry has, so each block begins so many bytes early.
        """
        early = int(self.size.max())
        at = np.arange(0, len(text), BLOCK)
        state, begin = np.zeros(len(at), np.int64), np.maximum(at - early, 0)
        found = np.zeros(len(text), np.int64)
        for step in range(BLOCK + early):
            here = np.flatnonzero(begin + step < len(text))
            place = begin[here] + step
            state[here] = self.follow[state[here], text[place]]
            own = place >= at[here]
            found[place[own]] = state[here[own]]
        return found

    def long_count(self, text: np.ndarray) -> int:
        """As `counts`, for one long span: all entries in it are found first, then the best scores are added up in order."""
        first = (text & 0xC0) != 0x80
        width = np.arange(len(text)) + 1 - np.maximum.accumulate(np.where(first, np.arange(len(text)), 0))
        alone, to, node = np.zeros(len(text), bool), np.arange(len(text)), self.states(text)
        found = []
        while len(to):
            to, node = to[self.size[node] > 0], node[self.size[node] > 0]
            alone[to[self.size[node] == width[to]]] = True
            found.append((to, self.size[node], self.score[node], np.ones(len(to), np.int64)))
            node = self.link[node]
        to = np.flatnonzero(np.append(first[1:], True) & ~alone)
        found.append((to, width[to], np.full(len(to), self.unknown), width[to]))
        to, size, score, more = map(np.concatenate, zip(*found))
        order = np.argsort(to, kind="stable")
        best, pieces = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        for end, length, value, number in zip((to[order] + 1).tolist(), size[order].tolist(), score[order].tolist(), more[order].tolist()):
            value += best[end - length]
            if value > best[end]:
                best[end], pieces[end] = value, pieces[end - length] + number
        return pieces[-1]

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces in the best segmentation of each byte span. Of equal scores, the piece that starts first wins."""
        lengths = ends - starts
        long = lengths > LONG
        if long.any():
            result = np.empty(len(starts), np.int64)
            result[long] = [self.long_count(data[a:b]) for a, b in zip(starts[long], ends[long])]
            result[~long] = self.counts(data, starts[~long], ends[~long])
            return result
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        base = np.cumsum(lengths + 1) - lengths - 1
        best, pieces = np.full(int((lengths + 1).sum()), -np.inf), np.zeros(int((lengths + 1).sum()), np.int64)
        best[base] = 0
        state, opened = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        live = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
        for at, n in enumerate(live):
            here = starts[:n] + at
            byte = data[here]
            opened[:n] = np.where((byte & 0xC0) != 0x80, at, opened[:n])
            state[:n] = self.follow[state[:n], byte]
            last = at + 1 == lengths[:n]
            closes = last | ((data[np.minimum(here + 1, len(data) - 1)] & 0xC0) != 0x80)
            width = at + 1 - opened[:n]
            alone = np.zeros(n, bool)
            rows, node = np.arange(n), state[:n]
            while True:
                found = self.size[node] > 0
                rows, node = rows[found], node[found]
                if not len(rows):
                    break
                size = self.size[node]
                to, source = base[rows] + at + 1, base[rows] + at + 1 - size
                value = best[source] + self.score[node]
                better = value > best[to]
                best[to[better]], pieces[to[better]] = value[better], pieces[source[better]] + 1
                alone[rows] |= size == width[rows]
                node = self.link[node]
            rows = np.flatnonzero(closes & ~alone)
            to = base[rows] + at + 1
            value = best[to - width[rows]] + self.unknown
            better = value > best[to]
            rows, to = rows[better], to[better]
            best[to], pieces[to] = value[better], pieces[to - width[rows]] + width[rows]
        result = np.empty(len(starts), np.int64)
        result[order] = pieces[base + lengths]
        return result

    def text_counts(self, texts: Texts) -> np.ndarray:
        """Pieces of each text. Every space starts a word, which begins with the mark; so does the text itself."""
        blank = texts.data == 32
        cut = np.zeros(len(blank) + 1, bool)
        cut[:-1] = blank
        cut[texts.offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        starts = starts + blank[starts]
        _, first, which = np.unique(span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        starts, lengths = starts[first], (ends - starts)[first]
        own = np.cumsum(lengths + len(MARK)) - lengths
        marked = np.empty(int(lengths.sum()) + len(MARK) * len(lengths), np.uint8)
        for k, byte in enumerate(MARK):
            marked[own - len(MARK) + k] = byte
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        marked[np.repeat(own, lengths) + step] = texts.data[np.repeat(starts, lengths) + step]
        return row_sums(self.counts(marked, own - len(MARK), own + lengths)[which], np.searchsorted(bounds[:-1], texts.offsets))


@lru_cache(1)
def load_counter(path: str) -> PieceCounter:
    return PieceCounter(zipf_vocabulary(path))


def count_tokens(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and its number of tokens, 0 for a null or empty text.

    `model` is a sentencepiece file that every executor can read. Texts are counted whole, also long ones without spaces.
    Repeated rows are counted once each, an empty table gives no rows, and other columns are left out, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model)
        for batch in batches:
            for texts in text_slices(pc.replace_substring(batch.column(1), MARK.decode(), " ")):
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(counter.text_counts(texts))], ["key", "n_tokens"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"key {narrow.schema[0].dataType.simpleString()}, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every stored document under the 32,000-piece vocabulary."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
