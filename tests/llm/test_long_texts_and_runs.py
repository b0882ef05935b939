"""Long texts without spaces, and repeated sentences against a search of all runs. All texts here are made up."""

import os
import random
import re
import time

from tokenizers import Tokenizer, models, pre_tokenizers

from plenario.llm import sentence_spans, token_counts
from tests.llm.test_text_operators import sentence, table


def test_long_texts_without_spaces_match_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    exact = Tokenizer(models.Unigram(token_counts.zipf_vocabulary(path), 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", True)
    pick = random.Random(4)
    letters = "日本語の文字列が続く。東京都は大きい町です、私たち漢字カタカナabcthein19é🎉"
    texts = ["".join(pick.choice(letters) for _ in range(size)) for size in (300, 342, 1100, 5000, 40_000)] + ["a" * 3000, "the" * 900 + " x"]
    rows = token_counts.count_tokens(table(spark, enumerate(texts)), path).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(exact.encode(text).ids) for i, text in enumerate(texts)}

    counter = token_counts.load_counter(path)
    million = "".join(pick.choice(letters) for _ in range(400_000))
    begin = time.monotonic()
    assert counter.long_count(token_counts.np.frombuffer(f"▁{million}".encode(), "u1")) == len(exact.encode(million).ids)
    assert time.monotonic() - begin < 60


def runs_of(sentences):
    """Start and size of each run: three sentences with 15 words at least, or any number with 25."""
    for start in range(len(sentences)):
        sizes = set()
        for least, words in ((3, 15), (1, 25)):
            fits = [n for n in range(least, len(sentences) - start + 1) if sum(len(s.split()) for s in sentences[start : start + n]) >= words]
            sizes |= set(fits[:1])
        yield from ((start, size) for size in sizes)


def test_repeated_runs_match_a_search_of_all_runs(spark):
    pick = random.Random(7)
    pool = [f"{sentence(i, pick.choice([3, 6, 9, 30]))}." for i in range(60)]
    texts = []
    for key in range(80):
        at = pick.randrange(50)
        texts.append((key, " ".join([f"{sentence(1000 + key, 4)}.", *pool[at : at + pick.randint(1, 8)], f"{sentence(2000 + key, 5)}."])))
    seen, expected = set(), {}
    for key, text in texts:
        sentences, inside = re.split(r"(?<=\.) ", text), set()
        for start, size in runs_of(sentences):
            run = tuple(sentences[start : start + size])
            if run in seen:
                inside |= set(range(start, start + size))
            seen.add(run)
        expected[key] = (" ".join(s for i, s in enumerate(sentences) if i not in inside), len(inside))
    rows = sentence_spans.remove_repeated_spans(table(spark, texts)).collect()
    assert {r.doc_id: (r.text.strip(), r.n_removed) for r in rows} == expected and sum(n for _, n in expected.values()) > 100


def test_a_run_that_all_documents_hold(spark):
    shared = " ".join(f"{sentence(i, 8)}." for i in range(5))
    rows = sentence_spans.remove_repeated_spans(table(spark, [(i, f"{i} own. {shared}") for i in range(4000)])).collect()
    assert sorted(r.n_removed for r in rows) == [0] + [5] * 3999
