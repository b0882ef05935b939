"""Conversation repair against a search through all edits. All turns here are made up, faulty ones on purpose."""

import random
import re

import pytest

from plenario.llm import conversations
from plenario.llm.conversations import BLANK, DUPLICATE, SOUND, TRUNCATED

SCHEMA = "conv_id long, turn long, role string, text string, digest int, audit string"
VALID = re.compile(r"(s?(ua)+)?")


def all_audits(turns, most):
    """Every audit of cost `most` at most, with its cost and the role initials it leaves."""
    paths = [("", 0, "", 0)]
    while paths:
        audit, cost, roles, at = paths.pop()
        if cost > most:
            continue
        if at == len(turns) and VALID.fullmatch(roles):
            yield cost, audit
        paths += [(audit + "I", cost + 3, roles + role, at) for role in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            paths.append((audit + "D", cost + 4, roles, at + 1))
            if fault in (SOUND, TRUNCATED):
                stay = 3 * (fault == TRUNCATED)
                paths.append((audit + "K", cost + stay, roles + initial, at + 1))
                paths += [(audit + "R", cost + stay + 3, roles + role, at + 1) for role in "ua"]


def test_audit_is_the_cheapest_and_first():
    pick = random.Random(8)
    for _ in range(250):
        turns = [(pick.choice("uuaasx"), pick.choice([SOUND] * 5 + [BLANK, DUPLICATE, TRUNCATED])) for _ in range(pick.randint(0, 5))]
        found = conversations.cheapest_audit(iter(turns))
        assert found == min(all_audits(turns, found[0])), turns


def test_colliding_hashes_change_nothing(monkeypatch):
    pick = random.Random(9)
    cases = [[(pick.choice("uuaas"), pick.choice([SOUND, SOUND, TRUNCATED])) for _ in range(40)] for _ in range(60)]
    before = [conversations.cheapest_audit(iter(turns)) for turns in cases]
    monkeypatch.setattr(conversations, "_PRIME", 4093)
    monkeypatch.setattr(conversations, "_BASE", 4)
    assert [conversations.cheapest_audit(iter(turns)) for turns in cases] == before


def repair(spark, rows):
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    audits = conversations.audit_conversations(turns).checkpoint()
    kept = {}
    for row in conversations.repaired_turns(turns, audits).collect():
        assert row.place == len(kept.setdefault(row.conv_id, [])) + 1
        kept[row.conv_id].append((row.role, row.text))
    return {row.conv_id: tuple(row)[1:] for row in audits.collect()}, kept


def test_faults_and_repaired_turns(spark):
    audits, kept = repair(spark, [
        (1, 2, "assistant", "Yes."), (1, 1, "user", "Well?"), (1, 5, "assistant", "Yes."), (1, 5, "user", " \n"), (1, 0, "system", "Be brief. "),
        (2, 3, "user", "cut o"), (2, 4, "user", "Whole."), (3, None, "assistant", "Hm."), (None, 1, None, None), (None, 1, None, None),
    ])
    assert audits[1] == (2, 1, 1, 0, 1, 8, "KKKDD")
    assert kept[1] == [("system", "Be brief. "), ("user", "Well?"), ("assistant", "Yes.")]
    assert audits[2] == (0, 0, 0, 1, 1, 6, "KR") and kept[2] == [("user", "cut o"), ("assistant", "Whole.")]
    assert audits[3] == (0, 0, 0, 0, 0, 3, "IK") and kept[3] == [("user", ""), ("assistant", "Hm.")]
    assert audits[None] == (0, 2, 0, 0, 1, 8, "DD") and None not in kept


def test_no_turns_and_very_many(spark):
    assert repair(spark, []) == ({}, {})
    audits, kept = repair(spark, [(1, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 30_002)])
    assert audits[1][5:] == (3, "K" * 30_001 + "I") and len(kept[1]) == 30_002
