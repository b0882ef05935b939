"""Repeated passages of lines against a search of every line's surroundings. All texts here are made up."""

import random

import pytest
from pyspark.sql import functions as F

from plenario.llm import line_chunks
from tests.llm.test_text_operators import sentence, table


def repeated_lines(texts, least):
    """For each text, its lines that lie in a run of `least` lines or more that an earlier place holds too."""
    seen, found = set(), {}
    for key, text in sorted(texts):
        lines, inside = text.split("\n"), set()
        for at in range(len(lines) - least + 1):
            run = tuple(lines[at : at + least])
            if run in seen:
                inside |= set(range(at, at + least))
            seen.add(run)
        found[key] = inside
    return found


def corpus(seed):
    """Documents of lines of their own, with passages of 3 to 40 lines that others hold too."""
    pick = random.Random(seed)
    passages = [[f"{seed} {p} {sentence(1000 * p + i, 4)}" for i in range(pick.randint(3, 40))] for p in range(12)]
    texts = []
    for key in range(60):
        lines = []
        for part in range(3):
            lines += [f"{key} {part} {i} own line" for i in range(pick.randint(1, 6))]
            if pick.random() < 0.7:
                lines += pick.choice(passages)
        texts.append((key, "\n".join([*lines, f"{key} end"])))
    return texts


@pytest.mark.parametrize("seed", range(3))
def test_passages_go_whole_after_their_first_place(spark, seed):
    texts = corpus(seed)
    expected = repeated_lines(texts, 3)
    rows = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(table(spark, texts)).collect()}
    for key, text in texts:
        assert rows[key].text == "\n".join(line for at, line in enumerate(text.split("\n")) if at not in expected[key]), key
        assert rows[key].n_removed == len(expected[key])


def test_equal_hashes_of_other_lines_remove_nothing(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "line_hash", lambda *values: F.xxhash64(*values) % 3)
    texts = [(key, "\n".join(f"{key} {i} own line" for i in range(30))) for key in range(20)]
    rows = line_chunks.remove_repeated_chunks(table(spark, texts)).collect()
    assert {(r.doc_id, r.text, r.n_removed) for r in rows} == {(*row, 0) for row in texts}


def test_a_passage_that_most_documents_hold(spark):
    shared = "\n".join(sentence(i, 5) for i in range(6))
    texts = [(i, f"{i} start\n{shared}\n{i} end") for i in range(3000)]
    rows = line_chunks.remove_repeated_chunks(table(spark, texts)).collect()
    assert {r.n_removed for r in rows if r.doc_id} == {6} and [r.n_removed for r in rows if not r.doc_id] == [0]
