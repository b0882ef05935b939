"""The language model's probabilities. All texts here are made up."""

import itertools
import math
import random
import tracemalloc

import numpy as np

from plenario.llm import pitman_yor
from tests.llm.test_text_operators import sentence, table


def test_probabilities_of_all_texts_add_up_to_one(spark):
    pick = random.Random(5)
    learned = [(i, " ".join(pick.choice("aab") for _ in range(pick.choice([0, 0, 1, 1, 2])))) for i in range(300)]
    # "?" stands for every unknown word, and texts of more than five words are rare.
    texts = [" ".join(words) for size in range(6) for words in itertools.product("ab?", repeat=size)]
    docs = table(spark, [*learned, *((1000 + i, text) for i, text in enumerate(texts))])
    rows = pitman_yor.score_documents(docs, docs.doc_id < 1000).where("doc_id >= 1000").collect()
    assert abs(sum(10**r.score for r in rows) - 1) < 0.03
    total = sum(len(text.split()) + 1 for _, text in learned)
    words = {word: sum(text.split().count(word) for _, text in learned) for word in "ab?"} | {"": 300}
    for r in rows:
        tokens = [*texts[r.doc_id - 1000].split(), ""]
        assert math.isclose(r.base_score, sum(math.log10((words[t] + 0.1) / (total + 0.4)) for t in tokens), rel_tol=1e-12)


def test_invented_words_score_far_below_real_texts(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    invented = table(spark, [(-1, sentence(1, 500)), (-2, sentence(2, 500))]).select("doc_id", "text")
    docs = stored.unionByName(invented)
    rows = pitman_yor.score_documents(docs, (docs.doc_id > 0) & (docs.doc_id % 10 != 0)).where("doc_id % 10 = 0 or doc_id < 0").collect()
    score = {r.doc_id: r.score / r.n_tokens for r in rows}
    real = sorted(value for key, value in score.items() if key >= 0)
    assert max(score[-1], score[-2]) < real[len(real) // 2] - 1


def test_a_frequent_word_is_dealt_to_several_tasks(spark, monkeypatch):
    pick = random.Random(8)
    docs = table(spark, [(i, " ".join(word for _ in range(40) for word in ("the", pick.choice("abcdefgh")))) for i in range(200)])
    learn = docs.doc_id % 4 != 0
    whole = {r.doc_id: r for r in pitman_yor.score_documents(docs, learn).collect()}
    monkeypatch.setattr(pitman_yor, "WHOLE", 500)
    words, shares = pitman_yor.frequent_words(docs.select("text"), 8)
    assert len(words) and shares.max() > 4
    for r in pitman_yor.score_documents(docs, learn).collect():
        other = whole[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (81, 81, 150 * 81) == (other.n_tokens, other.n_known, other.train_tokens)
        assert math.isclose(r.base_score, other.base_score, rel_tol=1e-12) and abs(r.score - other.score) < 0.15 * abs(other.score)


def test_memory_follows_the_tokens_seated_at_a_time(spark, monkeypatch):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    docs = table(spark, [(i, " ".join(pick.choices(words, k=1000))) for i in range(300)])
    docs = docs.select(docs.doc_id.alias("key"), "text", (docs.doc_id % 2 == 0).alias("learn")).coalesce(1)
    group = pitman_yor.deal(docs, 1, pitman_yor.frequent_words(docs, 1)).toArrow()
    peaks = []
    for block in (1 << 30, 10_000):
        monkeypatch.setattr(pitman_yor, "BLOCK", block)
        tokens = pitman_yor.Tokens(group)
        tracemalloc.start()
        places, owners = [], []
        for place in tokens.blocks():
            seating = pitman_yor.Seating(tokens, place)
            for _ in seating.sweeps(1, lambda: np.full(len(tokens.names), 1e-4), np.random.default_rng(1)):
                pass
            places.append(place)
            owners.append(set(tokens.last[place].tolist()))
            del seating
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        # Every token is seated once, and all contexts of a last word together.
        assert sorted(np.concatenate(places).tolist()) == list(range(len(tokens.word))) and tokens.times.sum() == 300 * 1001
        assert sum(map(len, owners)) == len(set().union(*owners)) == 3001
    assert len(places) > 20 and peaks[1] < peaks[0] / 4
