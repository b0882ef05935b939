"""Benchmark items planted in documents, as they are and with other values. All texts here are made up."""

import random

import pytest

from plenario.llm import decontamination
from tests.llm.test_text_operators import sentence, table

NAMES = ["Anna", "Bruno", "Clara", "Dário", "Eva", "Fábio", "Gina", "Hugo"]


def find(spark, texts, items, **templates):
    benchmark = spark.createDataFrame(list(items), "item_id int, text string")
    found = decontamination.find_benchmark(table(spark, texts), benchmark, decontamination.Templates(**templates)).collect()
    return {(r.doc_id, r.item_id, r.changed) for r in found}


def question(seed, values):
    """A question whose words depend on the seed alone; names and numbers come from `values`."""
    pick, slots = random.Random(seed), random.Random(values)
    names, numbers = slots.sample(NAMES, 2), slots.sample(range(2, 99), 2)
    words = [pick.choice("abcdefghij") * pick.randint(1, 4) + pick.choice("klmnop") for _ in range(40)]
    for at in (3, 14, 25):
        words[at] = names[at % 2]
    words[8], words[20], words[33] = str(numbers[0]), str(numbers[1]), f"{numbers[0]}."
    return " ".join(words)


@pytest.mark.parametrize("broadcast", [500_000, 0])
def test_planted_questions_are_found_and_nothing_else(spark, broadcast):
    items = [(i, question(i, i)) for i in range(30)]
    texts, expected = [], set()
    for i in range(30):
        texts.append((3 * i, f"{sentence(i, 100)} {question(i, i)} {sentence(i + 99, 50)}"))
        texts.append((3 * i + 1, f"{sentence(i, 30)}\n{question(i, 1000 + i)}"))
        texts.append((3 * i + 2, f"{question(500 + i, i)} {sentence(i + 7, 80)}"))
        expected |= {(3 * i, i, False), (3 * i + 1, i, True)}
    assert find(spark, texts, items, broadcast_windows=broadcast) == expected


def test_lists_match_only_as_they_are(spark):
    items = [
        (1, "1 2 3 4 5 6 7 8 9 10"), (2, "Paris Rome Berlin Madrid Lisbon Vienna Prague Warsaw Oslo"),
        (3, "In 1999 Anna, Bruno, Clara, Eva, Hugo and Gina had 3, 4, 5, 6, 7 and 8 points"),
    ]
    texts = [
        (1, "Prices: 11 12 13 14 15 16 17 18 19 20 21"), (2, "Smith Jones Brown Taylor Wilson Davies Evans Thomas Johnson Roberts"),
        (3, "First 1 2 3 4 5 6 7 8 9 10 then"), (4, "We saw Paris Rome Berlin Madrid Lisbon Vienna Prague Warsaw Oslo"),
        (5, "In 2001 Eva, Hugo, Gina, Anna, Bruno and Clara had 1, 2, 5, 9, 7 and 3 points"), (6, items[2][1]),
    ]
    assert find(spark, texts, items) == {(3, 1, False), (4, 2, False), (6, 3, False)}


@pytest.mark.parametrize("broadcast", [500_000, 0])
def test_very_long_texts(spark, broadcast):
    long = sentence(1, 100_000)
    texts = [(1, f"{long} {question(1, 2)} {long}"), (2, long), (3, " ".join(map(str, range(100_000))))]
    assert find(spark, texts, [(1, question(1, 1)), (2, "1 2 3 4 5 6 7 8 9 10")], broadcast_windows=broadcast) == {(1, 1, True), (3, 2, False)}


def test_rows_that_repeat_a_key_are_each_searched(spark):
    assert find(spark, [(1, "a"), (1, question(1, 1)), (1, question(1, 1))], [(1, question(1, 1)), (1, question(1, 1)), (2, None)]) == {(1, 1, False)}
