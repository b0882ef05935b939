"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A repaired conversation is empty, or a system turn at most and then user and assistant turns in alternation. Every conversation
gets the cheapest audit, one letter per edit, that makes it so. Dynamic programming goes through its turns in order. The audits
it weighs share their beginnings as linked nodes, each with its ancestors at distances of powers of two and a rolling hash of
all letters up to it, so that two audits of equal cost are compared by a search for their longest common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that stays costs if its text is cut off.
TRUNCATED_COST = 3
#: Faults of a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
#: What a conversation ends with so far. It may end as EMPTY or with ASSISTANT.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of a role, by its initial, and the turn that can be put in after any state.
FOLLOWS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
_BASE, _PRIME = 0x1F3D5B79, (1 << 61) - 1


class Audit:
    """An audit's last letter. `above[k]` is the node 2**k letters before it; `code` stands for all letters up to here."""

    __slots__ = ("letter", "length", "code", "above")

    def __init__(self, letter: str, length: int, code: int, above: tuple[Audit, ...]):
        self.letter, self.length, self.code, self.above = letter, length, code, above


class Audits:
    """The audits of one conversation. Their codes are rolling hashes, checked so that equal codes mean equal letters."""

    def __init__(self):
        self.root = Audit("", 0, 0, ())
        self.meanings: dict[int, tuple[int, str]] = {}

    def extend(self, audit: Audit, letter: str) -> Audit:
        code, meaning = (audit.code * _BASE + ord(letter)) % _PRIME, (audit.code, letter)
        while self.meanings.setdefault(code, meaning) != meaning or not code:
            code = (code + 1) % _PRIME  # another audit has this hash
        above, ancestor, k = [audit], audit, 0
        while len(ancestor.above) > k:
            ancestor = ancestor.above[k]
            above.append(ancestor)
            k += 1
        return Audit(letter, audit.length + 1, code, tuple(above))

    @staticmethod
    def _cut(audit: Audit, length: int) -> Audit:
        """The first `length` letters."""
        while audit.length > length:
            audit = audit.above[(audit.length - length).bit_length() - 1]
        return audit

    def before(self, a: Audit, b: Audit) -> bool:
        """Whether `a` sorts before `b`: by the letter after their longest common prefix, or as a prefix of it."""
        x, y = (self._cut(audit, min(a.length, b.length)) for audit in (a, b))
        if x.code == y.code:
            return a.length < b.length
        for k in range(len(x.above) - 1, -1, -1):
            if k < len(x.above) and x.above[k].code != y.above[k].code:
                x, y = x.above[k], y.above[k]
        return x.letter < y.letter


def letters(audit: Audit) -> str:
    found = []
    while audit.length:
        found.append(audit.letter)
        audit = audit.above[0]
    return "".join(reversed(found))


def cheapest_audit(turns: Iterator[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest audit of turns (role initial, fault), the first in ASCII order among equals."""
    audits = Audits()

    def better(best: tuple[int, Audit, str] | None, cost: int, audit: Audit, letter: str) -> tuple[int, Audit, str]:
        """The cheaper of two ways to the same state, each an audit and the letter to add to it."""
        if best is None or cost < best[0]:
            return cost, audit, letter
        if cost == best[0]:
            ways = [audits.extend(*way) for way in ((audit, letter), best[1:])]
            if audits.before(*ways):
                return cost, audit, letter
        return best

    def insert(states: dict[int, tuple[int, Audit]]) -> dict[int, tuple[int, Audit]]:
        """Put turns in wherever that is the cheapest way to a state. One that is put in twice never is."""
        found = dict(states)
        for target in (USER, ASSISTANT):
            for state in (EMPTY, SYSTEM, USER, ASSISTANT):
                if NEXT[state] == target and state in found:
                    cost, audit = found[state]
                    cost += COSTS[INSERT]
                    if target not in found or cost <= found[target][0]:
                        way = audits.extend(audit, INSERT)
                        if target not in found or cost < found[target][0] or audits.before(way, found[target][1]):
                            found[target] = cost, way
        return found

    states = insert({EMPTY: (0, audits.root)})
    for initial, fault in turns:
        ways: dict[int, tuple[int, Audit, str]] = {}
        stay = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, audit) in states.items():
            ways[state] = better(ways.get(state), cost + COSTS[DELETE], audit, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            kept = FOLLOWS.get(initial, {}).get(state)
            if kept is not None:
                ways[kept] = better(ways.get(kept), cost + stay + COSTS[KEEP], audit, KEEP)
            ways[NEXT[state]] = better(ways.get(NEXT[state]), cost + stay + COSTS[REROLE], audit, REROLE)
        states = insert({state: (cost, audits.extend(audit, letter)) for state, (cost, audit, letter) in ways.items()})
    cost, best = states[EMPTY]
    other_cost, other = states[ASSISTANT]
    if other_cost < cost or other_cost == cost and audits.before(other, best):
        cost, best = other_cost, other
    return cost, letters(best)


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with the names used here, and `digest`, which orders the rows of one turn and role and tells equal texts."""
    turns = turns.select(*(F.col(name).alias(alias) for name, alias in ((conversation, "conv"), (turn, "turn"), (role, "role"), (text, "text"))))
    return turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))}).withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))


def _together(rows: DataFrame, *first: str) -> DataFrame:
    """The rows of each conversation one after the other, sorted by the columns `first` and then in turn."""
    order = [F.asc_nulls_first(name) for name in ("conv", *first, "turn", "role", "digest")]
    return rows.repartition("conv").sortWithinPartitions(*order)


class Stream:
    """Arrow batches read as rows grouped by their first column, and rows written as batches with a key of the same type."""

    def __init__(self, batches: Iterator[pa.RecordBatch], columns: list[tuple[str, pa.DataType]], size: int):
        self.first, self.batches, self.columns, self.size = next(batches, None), batches, columns, size
        self.written: list[tuple] = []

    def groups(self) -> Iterator[tuple[object, Iterator[tuple]]]:
        batches = chain([self.first], self.batches) if self.first is not None else ()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return groupby(rows, lambda row: row[0])

    def write(self, row: tuple | None = None) -> Iterator[pa.RecordBatch]:
        """Add a row and give a batch when there are enough; without a row, give the last batch."""
        if row is not None:
            self.written.append(row)
        if self.written and (row is None or len(self.written) == self.size):
            fields = pa.schema([("conv", self.first.schema.field(0).type), *self.columns])
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*self.written), fields)], schema=fields)
            self.written = []


def audit_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key, `gaps`, `blank`, `duplicate`, `truncated`, `illegal`, `cost` and `audit`.

    Turns are taken by number, nulls first, then by role and a digest of the text. A turn is blank without a character other
    than white space, a duplicate if an earlier one has its role and text, truncated unless its last such character is a full
    stop, question or exclamation mark; the first of these counts. `gaps` are the numbers missing between the first and the last
    turn. `illegal` counts neighbours that are not system and user, user and assistant, or assistant and user, by their initials.
    `audit` has a letter per edit: K keeps a turn, R gives it the role that is due, D deletes it, I puts an empty one in.

    Null roles and texts count as empty, rows with a null key as one conversation. Repeated rows are turns of their own. An
    empty table gives no rows, and other columns are left out, whatever their names. Texts are not moved, so their length does
    not matter; a conversation is read as a stream, one short row per turn.
    """

    def judged(rows: Iterator[tuple], found: dict[str, int]) -> Iterator[tuple[str, int]]:
        """Role initial and fault of each turn, counted in `found`."""
        seen, before, first, last, numbers = set(), None, None, None, 0
        for _, number, name, digest, fault in rows:
            if number is not None and number != last:
                first, last, numbers = number if first is None else first, number, numbers + 1
                found["gaps"] = last - first + 1 - numbers
            if fault != BLANK and (name, digest) in seen:
                fault = DUPLICATE
            seen.add((name, digest))
            initial = name[:1]
            if fault:
                found[COUNTS[fault]] += 1
            found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            yield initial, fault

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = Stream(batches, [*((name, pa.int64()) for name in (*COUNTS, "cost")), ("audit", pa.string())], 5000)
        for key, rows in stream.groups():
            found = dict.fromkeys(COUNTS, 0)
            cost, audit = cheapest_audit(judged(rows, found))
            yield from stream.write((key, *found.values(), cost, audit))
        yield from stream.write()

    rows = _ordered(turns, conversation, turn, role, text)
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(*".!?"), SOUND).otherwise(TRUNCATED)
    rows = rows.select("conv", F.col("turn").cast("long").alias("turn"), "role", "digest", fault.alias("fault"))
    columns = [f"conv {turns.schema[conversation].dataType.simpleString()}", *(f"{name} long" for name in (*COUNTS, "cost")), "audit string"]
    return _together(rows).mapInArrow(run, ", ".join(columns)).withColumnRenamed("conv", conversation)


def repaired_turns(turns: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns after the edits of `audit_conversations`: the conversation's key, `place` from 1 on, `edit`, `role` and `text`.

    The turns of a conversation come one after the other in one partition, whatever its length. Conversations that end up empty
    have no rows. Other cases are as in `audit_conversations`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = Stream(batches, [("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())], 500)
        for key, rows in stream.groups():
            state, place = EMPTY, 0
            for edit in next(rows)[-1]:
                name, content = next(rows)[3:5] if edit != INSERT else ("", "")
                if edit == DELETE:
                    continue
                state = FOLLOWS[name[:1]][state] if edit == KEEP else NEXT[state]
                place += 1
                yield from stream.write((key, place, edit, name if edit == KEEP else ROLES[state], content))
        yield from stream.write()

    rows = _ordered(turns, conversation, turn, role, text).select("conv", F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), "role", "text", "digest", F.lit(None).cast("string").alias("audit"))
    heads = audits.select(F.col(conversation).alias("conv"), F.lit(0).alias("part"), "audit")
    together = _together(heads.unionByName(rows, allowMissingColumns=True), "part").select("conv", "part", "turn", "role", "text", "audit")
    kind = turns.schema[conversation].dataType.simpleString()
    return together.mapInArrow(run, f"conv {kind}, place long, edit string, role string, text string").withColumnRenamed("conv", conversation)
