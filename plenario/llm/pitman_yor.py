"""A hierarchical Pitman-Yor language model over whole corpora.

Every word is seated in the restaurant of the two words before it. Restaurants with the same last word share a parent, whose
customers are their tables, and all parents share the root, whose customers are the parents' tables. A new table of the root
serves any known word or the unknown one alike, so the probabilities after a context add up to one, and texts of invented
words score low.

Tokens are dealt to tasks by the word before them, so both kinds of context are whole in one task. Contexts of a very frequent
word are dealt to several tasks, each with a parent of its own. A task seats the contexts of some words at a time, so its
memory does not grow with all that it holds. Only the root is exchanged: each task sends its words' counts by ranges of
hashes and gets back those of all tasks. No text, context or vocabulary is held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from plenario.llm.words import Texts, mix, span_hashes, text_slices, word_spans

START, END = np.uint64(0), np.uint64(1)
#: Customers of a cell that are seated by the exact distribution; later ones arrive in growing groups.
EXACT = 64
#: Bytes of text that are cut into words at a time, and tokens that are dealt at a time.
SLICE, DEALT = 1 << 20, 1 << 20
STRENGTH = 1.0
#: Contexts of a word with fewer tokens stay together, as parents of little text would predict worse.
WHOLE = 1 << 16
#: Tokens of a task that are seated at a time, which bounds its memory. All contexts of a last word are seated together.
BLOCK = 1 << 19
#: Of each of the two words of a context, 40 bits of its hash tell contexts apart within a task.
CONTEXT_BYTES = 5


@dataclass
class Root:
    """Totals of the root restaurant: its words, its customers, and the learned tokens."""

    words: int
    customers: int
    tokens: int
    discount: float

    def chance(self, customers: np.ndarray) -> np.ndarray:
        """Probability of words with so many customers; 0 stands for every unknown word together."""
        new = (STRENGTH + self.discount * self.words) / (self.words + 1)
        return (np.maximum(customers - self.discount, 0) + new) / (STRENGTH + self.customers)


def log_arrangements(discount: float) -> np.ndarray:
    """Log number of ways, weighted by the discount, to seat c customers at t tables, for c and t up to EXACT."""
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[1, 1] = 0
    t = np.arange(EXACT + 1)
    for c in range(1, EXACT):
        stay = np.log(np.maximum(c - discount * t, 1e-300)) + ways[c]
        ways[c + 1] = np.logaddexp(np.concatenate(([-np.inf], ways[c, :-1])), stay)
    return ways


def draw_tables(counts: np.ndarray, weight: np.ndarray, ways: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of each cell, drawn given its customers and the weight of a new table there."""
    tables = np.ones(len(counts), np.int64)
    order = np.argsort(np.minimum(counts, EXACT), kind="stable")
    bounds = np.searchsorted(np.minimum(counts, EXACT)[order], np.arange(2, EXACT + 2))
    for c, (start, end) in enumerate(zip(bounds[:-1], bounds[1:]), 2):
        for block in range(start, end, 5_000):
            cells = order[block : min(end, block + 5_000)]
            chance = np.log(weight[cells])[:, None] * np.arange(1, c + 1) + ways[c, 1 : c + 1]
            chance = np.cumsum(np.exp(chance - chance.max(1, keepdims=True)), axis=1)
            tables[cells] = 1 + (chance < random.random((len(cells), 1)) * chance[:, -1:]).sum(1)
    cells, seated = np.flatnonzero(counts > EXACT), EXACT
    while len(cells):
        group = np.minimum(counts[cells] - seated, seated // 4)
        rate = weight[cells] / (weight[cells] + seated - discount * tables[cells])
        tables[cells] += np.minimum(group, random.poisson(group * rate))
        seated += seated // 4
        cells = cells[counts[cells] > seated]
    return tables


def frequent_words(docs: DataFrame, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Words with over an eighth of a task's even share of all tokens, and to how many tasks each is dealt.

    Each slice of texts names the words that are frequent in it, so there are always fewer than 8 for each partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), SLICE):
                starts, ends, _ = word_spans(texts)
                words, times = np.unique(span_hashes(texts.data, starts, ends, lower=True), return_counts=True)
                total = len(starts) + len(texts)
                words, times = np.append(words, START), np.append(times, len(texts))
                often = times * 8 * partitions > total
                sums = (np.append(words[often].view(np.int64), 0), np.append(times[often], 0), np.append(np.zeros(often.sum(), np.int64), total))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], ["word", "times", "total"])

    counts = docs.select("text").mapInArrow(run, "word long, times long, total long").groupBy("word").agg(F.sum("times").alias("times"), F.sum("total").alias("total"))
    total = F.sum("total").over(Window.partitionBy())
    counts = counts.select("word", F.ceil(F.col("times") / F.greatest(total / (8 * partitions), F.lit(WHOLE))).alias("shares"))
    rows = counts.where("shares > 1").collect()
    words, shares = np.array([r.word for r in rows], np.int64).view(np.uint64), np.array([r.shares for r in rows], np.uint64)
    order = np.argsort(words)
    return words[order], shares[order]


def _planes(hashes: np.ndarray, width: int = 8) -> np.ndarray:
    """The highest `width` bytes of sorted hashes, each place's bytes side by side, which compress better."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 8 - width :].T


def _hashes(planes: np.ndarray, width: int = 8) -> np.ndarray:
    hashes = np.zeros((len(planes) // width, 8), np.uint8)
    hashes[:, 8 - width :] = planes.reshape(width, -1).T
    return hashes.view(np.uint64)[:, 0]


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends, and how many each text has."""
    starts, ends, offsets = word_spans(texts)
    return np.insert(span_hashes(texts.data, starts, ends, lower=True), offsets[1:], END), np.diff(offsets) + 1


def deal(docs: DataFrame, partitions: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Tokens of each slice of texts, packed by the task of their contexts, and one row with the slice's documents."""

    def tasks(names: np.ndarray, last: np.ndarray, before: np.ndarray, doc: np.ndarray) -> np.ndarray:
        shares = np.ones(len(names), np.uint64)
        found = np.isin(names, frequent[0])
        shares[found] = frequent[1][np.searchsorted(frequent[0], names[found])]
        # First words have no other context, so their text chooses.
        salt = np.where(last == 0, mix(doc.astype(np.uint64)), mix(names)[before]) % shares[last]
        return (mix(names[last] + salt) % np.uint64(partitions)).astype(np.int32)

    def pack(hashes: np.ndarray, lengths: np.ndarray, learn: np.ndarray, number: int) -> list[tuple]:
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        names, word = np.unique(hashes, return_inverse=True)
        names, word = np.insert(names, 0, START), (word + 1).astype(np.int32)
        last = np.insert(word[:-1], 0, 0)
        last[offsets[:-1]] = 0
        before = np.insert(last[:-1], 0, 0)
        before[offsets[:-1]] = 0
        doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        target = tasks(names, last, before, doc)
        order = np.lexsort((word, before, last, target))
        target, last, before, word, doc = (x[order] for x in (target, last, before, word, doc))
        # A token that a text repeats after the same words is one entry.
        new = np.concatenate(([True], np.logical_or.reduce([x[1:] != x[:-1] for x in (last, before, word, doc)])))
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, len(new)))
        target, last, before, word, doc = (x[first] for x in (target, last, before, word, doc))
        doc = doc * 2 + learn[doc]
        bounds = np.searchsorted(target, np.arange(partitions + 1))
        rows = []
        for part in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[part], bounds[part + 1])
            contexts, pair = np.unique(np.concatenate((last[own], before[own])), return_inverse=True)
            words, local = np.unique(word[own], return_inverse=True)
            columns = np.concatenate((pair, local, doc[own], times[own])).astype(np.uint32).view(np.uint8).reshape(5, -1, 4)
            planes = (_planes(names[contexts], CONTEXT_BYTES), _planes(names[words]), columns.transpose(0, 2, 1))
            packed = pa.compress(b"".join(np.ascontiguousarray(x).tobytes() for x in planes), "zstd", asbytes=True)
            rows.append((int(part), number, len(contexts), len(words), len(doc[own]), packed))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            first, held = 0, []
            for texts in text_slices(batch.column(1), SLICE):
                held.append(tokens(texts))
                end = texts.first + len(texts)
                if end < len(batch) and sum(len(x) for x, _ in held) < DEALT:
                    continue
                part, (hashes, lengths) = batch.slice(first, end - first), map(np.concatenate, zip(*held))
                first, held = end, []
                rows = pack(hashes, lengths, part.column(2).to_numpy(zero_copy_only=False), number)
                rows.append((number % partitions, number, 0, 0, 0, None))
                columns = [pa.array(column, type_) for column, type_ in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                ends = pa.array([None] * (len(rows) - 1) + [0, len(lengths)], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, x) for x in (part.column(0), pa.array(lengths))]
                yield pa.RecordBatch.from_arrays(columns + lists, ["part", "slice", "contexts", "words", "tokens", "packed", "keys", "lengths"])
                number += 1

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text", "learn").mapInArrow(run, f"part int, slice long, contexts long, words long, tokens long, packed binary, keys array<{kind}>, lengths array<long>")


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 8-byte numbers, all of one length."""
    return pa.compress(b"".join(np.ascontiguousarray(_planes(x)).tobytes() for x in columns), "zstd", asbytes=True)


def _unpack(packed: pa.Buffer, columns: int, rows: int) -> list[np.ndarray]:
    data = np.frombuffer(pa.decompress(packed, 8 * columns * rows, "zstd"), np.uint8)
    return [_hashes(x) for x in data.reshape(columns, -1)]


class Tokens:
    """A task's tokens, slice by slice: ranks of their contexts and words among those of the task, their texts and times."""

    def __init__(self, group: pa.Table):
        packed = group["packed"]
        rows = [k for k in pc.sort_indices(group["slice"]).to_pylist() if packed[k].is_valid]
        self.slices, *sizes = (group[name].take(pa.array(rows, pa.int64())).to_pylist() for name in ("slice", "contexts", "words", "tokens"))
        self.bounds = np.concatenate(([0], np.cumsum(sizes[2], dtype=np.int64)))
        columns = np.empty((5, self.bounds[-1]), np.uint32)
        contexts, words = [], []
        for row, own, n_contexts, n_words, tokens in zip(rows, self._own(), *sizes):
            cuts = np.cumsum([CONTEXT_BYTES * n_contexts, 8 * n_words, 20 * tokens])
            data = np.frombuffer(pa.decompress(packed[row].as_buffer(), cuts[-1], "zstd"), np.uint8)
            contexts.append(_hashes(data[: cuts[0]], CONTEXT_BYTES))
            words.append(_hashes(data[cuts[0] : cuts[1]]))
            columns.view(np.uint8).reshape(5, -1, 4)[:, own] = data[cuts[1] :].reshape(5, 4, tokens).transpose(0, 2, 1)
        self.last, self.before, self.word, self.doc, self.times = columns
        self.contexts = len(self._ranked(contexts, self.last, self.before))
        self.names = self._ranked(words, self.word)

    def _own(self) -> list[slice]:
        return [slice(start, end) for start, end in zip(self.bounds[:-1], self.bounds[1:])]

    def _ranked(self, names: list[np.ndarray], *columns: np.ndarray) -> np.ndarray:
        """All names in order; the columns, which count among the names of their slice, then count among all."""
        found = np.unique(np.concatenate([np.zeros(0, np.uint64), *names]))
        for own, some in zip(self._own(), names):
            ranks = np.searchsorted(found, some).astype(np.uint32)
            for column in columns:
                column[own] = ranks[column[own]]
        return found

    def blocks(self) -> Iterator[np.ndarray]:
        """Places of about BLOCK tokens at a time, with all the contexts of their last words."""
        sizes = np.bincount(self.last, minlength=1)
        edges = np.append(np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // BLOCK, prepend=-1)), len(sizes))
        # Within a slice, tokens are in the order of their last words.
        cuts = np.array([own.start + np.searchsorted(self.last[own], edges.astype(np.uint32)) for own in self._own()])
        for starts, ends in zip(cuts.T[:-1], cuts.T[1:]):
            yield np.concatenate([np.arange(start, end) for start, end in zip(starts, ends)])


class Seating:
    """Two levels of restaurants for some of a task's tokens, as cells of a context and a word."""

    def __init__(self, tokens: Tokens, block: np.ndarray):
        self.size, span = len(tokens.names), tokens.contexts
        learn, times = (tokens.doc[block] & 1).astype(bool), tokens.times[block]
        pairs, context = np.unique(tokens.last[block].astype(np.int64) * span + tokens.before[block], return_inverse=True)
        cells, self.cell = np.unique(context * self.size + tokens.word[block], return_inverse=True)
        del context
        self.cell = self.cell.astype(np.int32)
        self.counts = np.bincount(self.cell[learn], times[learn], len(cells)).astype(np.int64)
        self.context, self.word = cells // self.size, cells % self.size
        upper, self.up = np.unique(pairs[self.context] // span * self.size + self.word, return_inverse=True)
        self.upper_context, self.upper_word = upper // self.size, upper % self.size
        self.tables = np.minimum(self.counts, 1)
        self.customers = self._rise()
        self.upper_tables = np.minimum(self.customers, 1)

    def _rise(self) -> np.ndarray:
        return np.bincount(self.up, self.tables, len(self.upper_word)).astype(np.int64)

    def root_customers(self) -> np.ndarray:
        return np.bincount(self.upper_word, self.upper_tables, self.size).astype(np.int64)

    def learned(self) -> np.ndarray:
        return np.bincount(self.word, self.counts, self.size).astype(np.int64)

    def sweeps(self, number: int, root: Callable[[], np.ndarray], random: np.random.Generator) -> Iterator[np.ndarray]:
        """After each Gibbs sweep over both levels: the probability of each cell's word. `root` gives that of each word."""
        discount, upper_discount = _discount(self.counts), _discount(self.customers)
        ways, upper_ways = log_arrangements(discount), log_arrangements(upper_discount)
        several = np.flatnonzero(self.counts > 1)
        for _ in range(number):
            parent = self._chance(self.customers, self.upper_tables, self.upper_context, upper_discount, root()[self.upper_word])
            opening = STRENGTH + discount * np.bincount(self.context, self.tables)
            weight = opening[self.context[several]] * parent[self.up[several]]
            self.tables[several] = draw_tables(self.counts[several], weight, ways, discount, random)
            self.customers = self._rise()
            self.upper_tables = np.minimum(self.upper_tables, self.customers)
            opening = STRENGTH + upper_discount * np.bincount(self.upper_context, self.upper_tables)
            shared = np.flatnonzero(self.customers > 1)
            weight = opening[self.upper_context[shared]] * root()[self.upper_word[shared]]
            self.upper_tables = np.minimum(self.customers, 1)
            self.upper_tables[shared] = draw_tables(self.customers[shared], weight, upper_ways, upper_discount, random)
            parent = self._chance(self.customers, self.upper_tables, self.upper_context, upper_discount, root()[self.upper_word])
            yield self._chance(self.counts, self.tables, self.context, discount, parent[self.up])

    @staticmethod
    def _chance(customers: np.ndarray, tables: np.ndarray, context: np.ndarray, discount: float, parent: np.ndarray) -> np.ndarray:
        total = STRENGTH + np.bincount(context, customers)
        opening = (STRENGTH + discount * np.bincount(context, tables)) / total
        return (customers - discount * tables) / total[context] + opening[context] * parent


def _discount(counts: np.ndarray) -> float:
    """The usual estimate from how many cells have one customer and how many have two."""
    return discount_of(int((counts == 1).sum()), int((counts == 2).sum()))


def discount_of(once: int, twice: int) -> float:
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def root_words(dealt: DataFrame, partitions: int, sweeps: int, seed: int) -> DataFrame:
    """For each task and range of word hashes: the root's customers for each of the task's words after some sweeps, how often
    the word was learned, and the range's totals.

    Until these are known, each task takes its own parents' tables for the root's customers. The values come back in the order
    of the words' hashes, so no word is sent twice.
    """

    def run(group: pa.Table) -> pa.Table:
        tokens, part = Tokens(group), group["part"][0].as_py()
        customers, learned = (np.zeros(len(tokens.names), np.int64) for _ in range(2))
        random = np.random.default_rng((seed, 0, part))
        for block in tokens.blocks():
            seating = Seating(tokens, block)

            def local() -> np.ndarray:
                now = customers + seating.root_customers()
                once, twice = int((now == 1).sum()), int((now == 2).sum())
                return Root(int((now > 0).sum()), int(now.sum()), 0, discount_of(once, twice)).chance(now)

            for _ in seating.sweeps(sweeps, local, random):
                pass
            customers += seating.root_customers()
            learned += seating.learned()
        ranges = (tokens.names >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)
        bounds = np.searchsorted(ranges, np.arange(partitions + 1, dtype=np.uint64))
        rows = [(part, k, int(end - start), _pack(*(x[start:end] for x in (tokens.names, customers, learned)))) for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])) if end > start]
        return pa.table({name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate((("part", pa.int32()), ("range", pa.int32()), ("size", pa.int64()), ("packed", pa.binary())))})

    def add(group: pa.Table) -> pa.Table:
        parts, sizes = group["part"].to_pylist(), group["size"].to_pylist()
        names, *values = map(np.concatenate, zip(*(_unpack(packed.as_buffer(), 3, size) for packed, size in zip(group["packed"], sizes))))
        names, word = np.unique(names, return_inverse=True)
        customers, learned = (np.bincount(word, x.view(np.int64)).astype(np.int64) for x in values)
        ends = np.cumsum(sizes)
        replies = {part: _pack(customers[word[end - size : end]], learned[word[end - size : end]]) for part, size, end in zip(parts, sizes, ends)}
        sizes = dict(zip(parts, sizes))
        totals = {"words": (learned > 0).sum(), "customers": customers.sum(), "learned": learned.sum(), "once": (customers == 1).sum(), "twice": (customers == 2).sum()}
        columns = {"part": pa.array(np.arange(partitions, dtype=np.int32)), "range": pa.array(np.full(partitions, group["range"][0].as_py(), np.int32))}
        columns |= {"size": pa.array([sizes.get(part, 0) for part in range(partitions)], pa.int64()), "packed": pa.array([replies.get(part) for part in range(partitions)], pa.binary())}
        return pa.table(columns | {name: pa.array(np.full(partitions, total, np.int64)) for name, total in totals.items()})

    found = dealt.groupBy("part").applyInArrow(run, "part int, range int, size long, packed binary")
    return found.groupBy("range").applyInArrow(add, "part int, range int, size long, packed binary, words long, customers long, learned long, once long, twice long")


def score_documents(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", samples: int = 3, seed: int = 5) -> DataFrame:
    """One row per document: its key, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    The model learns from the rows where `learn` is true, a null counting as false, and scores every row. A token is a word,
    A-Z lower-cased, or the end of a text, so a null or empty text has one token. `score` is the log10 probability of the text,
    each token's probability averaged over `samples` Gibbs sweeps. `base_score` is that of single words with 0.1 added to each
    count, unknown words being one more word. Repeated rows count and are scored once each, an empty table gives no rows, and
    other columns are left out, whatever their names. A text of any length is whole in one task while it is cut into words.
    `docs` is read twice and should be stored, as both reads must give the same rows.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    dealt = deal(docs, partitions, frequent_words(docs, partitions))
    shared = root_words(dealt, partitions, 2, seed)

    def score(group: pa.Table, shared: pa.Table) -> pa.Table:
        total = {name: pc.sum(shared[name]).as_py() for name in ("words", "customers", "learned", "once", "twice")}
        root = Root(total["words"], total["customers"], total["learned"], discount_of(total["once"], total["twice"]))
        heads = group.filter(pc.is_valid(group["keys"]))
        empty = [pa.array(np.full(len(heads), root.tokens)), pa.nulls(len(heads), pa.int64()), pa.nulls(len(heads), pa.binary())]
        found = pa.Table.from_arrays([heads["slice"], *empty, heads["keys"], heads["lengths"]], names)
        rows = list(sums(Tokens(group), shared.filter(pc.is_valid(shared["packed"])).sort_by("range"), root))
        columns = [pa.array([row[k] for row in rows], kind) for k, kind in ((0, pa.int64()), (1, pa.int64()), (2, pa.binary()))]
        return pa.concat_tables([found, pa.Table.from_arrays([columns[0], pa.nulls(len(rows), pa.int64()), *columns[1:], pa.nulls(len(rows), key_list), pa.nulls(len(rows), pa.list_(pa.int64()))], names)])

    def sums(tokens: Tokens, shared: pa.Table, root: Root) -> Iterator[tuple[int, int, bytes]]:
        """For each slice, how many of its texts have tokens here, and these texts' sums."""
        if not tokens.slices:
            return
        customers, learned = (np.concatenate(x).view(np.int64) for x in zip(*(_unpack(packed.as_buffer(), 2, size) for packed, size in zip(shared["packed"], shared["size"].to_pylist()))))
        base = np.log10((learned + 0.1) / (root.tokens + 0.1 * (root.words + 1)))
        shared_chance, scores = root.chance(customers), np.empty(len(tokens.word))
        random = np.random.default_rng((seed, 1, shared["part"][0].as_py()))
        for block in tokens.blocks():
            seating = Seating(tokens, block)
            chance = np.zeros(len(seating.word))
            for sweep, found in enumerate(seating.sweeps(samples + 1, lambda: shared_chance, random)):
                if sweep:
                    chance += found
            scores[block] = np.log10(chance / samples)[seating.cell]
        for number, start, end in zip(tokens.slices, tokens.bounds[:-1], tokens.bounds[1:]):
            doc, word, times = tokens.doc[start:end] >> 1, tokens.word[start:end], tokens.times[start:end]
            found = np.flatnonzero(np.bincount(doc))
            known, *values = (np.bincount(doc, x * times)[found] for x in (learned[word] > 0, base[word], scores[start:end]))
            yield number, len(found), _pack(np.diff(found, prepend=0), known.astype(np.int64), *values)

    def gather(group: pa.Table) -> pa.Table:
        heads, parts = group.filter(pc.is_valid(group["keys"])), group.filter(pc.is_valid(group["sums"]))
        keys, lengths = (heads[name].combine_chunks().flatten() for name in ("keys", "lengths"))
        totals = np.zeros((3, len(keys)))
        for packed, size in zip(parts["sums"], parts["texts"].to_pylist()):
            gaps, known, *values = _unpack(packed.as_buffer(), 4, size)
            totals[:, np.cumsum(gaps.view(np.int64))] += [known, *(x.view(np.float64) for x in values)]
        columns = [keys, lengths, pa.array(totals[0].astype(np.int64)), pa.array(np.full(len(keys), heads["train"][0].as_py())), *map(pa.array, totals[1:])]
        return pa.Table.from_arrays(columns, ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    names = ["slice", "train", "texts", "sums", "keys", "lengths"]
    kind, key_list = docs.schema["key"].dataType.simpleString(), pa.list_(to_arrow_type(docs.schema["key"].dataType))
    schema = f"slice long, train long, texts long, sums binary, keys array<{kind}>, lengths array<long>"
    parts = dealt.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(score, schema)
    scored = parts.groupBy("slice").applyInArrow(gather, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("key", key)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every stored document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
