"""Text operators against brute force, exact round trips and hand-worked rows. All texts here are made up."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from plenario.llm import decontamination, line_chunks, near_duplicates, packing, pitman_yor, quality, repetition, sentence_spans, token_counts
from plenario.llm.words import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, version int"


def table(spark, texts):
    """Documents with odd extra columns, whose names operators use inside."""
    return spark.createDataFrame([(i, text, "x", 1) for i, text in texts], SCHEMA)


def sentence(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefghij") * pick.randint(1, 6) + pick.choice("klmnop") for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    long = sentence(1, 5000)
    return table(spark, [(1, long), (2, None), (3, ""), (4, " \n\t"), (5, "a b"), (5, "a b"), (None, "a b"), (6, "é漢 🎉   x  y")])


def test_repetition_matches_counting(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choice(["a ", "b ", "c\n", "dé ", "#| "]) for _ in range(pick.randint(0, 80))) for _ in range(200)]
    rows = repetition.repetition_rules(table(spark, enumerate(texts))).collect()
    assert len(rows) == 200
    for row in rows:
        words = WORD.findall(texts[row.doc_id])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        inside = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        lines = [line for line in texts[row.doc_id].split("\n") if WORD.search(line)]
        longest = max((n for n in range(1, len(words)) for at in [collections.Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))] if max(at.values()) > 1), default=0)
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert row.longest_repeat == longest


def test_repetition_verdict(spark):
    clean, passage = sentence(2, 300), sentence(3, 60)
    docs = table(spark, [(1, clean), (2, f"{clean} {passage} x {passage}"), (3, "short text")])
    assert {r.doc_id: r.kept for r in repetition.repetition_rules(docs).collect()} == {1: True, 2: False, 3: False}
    kept = repetition.keep_unrepetitive(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_packing_round_trip(spark, odd):
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack(odd, os.path.join(folder, "byte_bpe_50k.tiktoken"), 64).collect()
    found = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: r.start):
        assert row.length & (row.length - 1) == 0 and row.length <= 64 and len(row.ids) == 4 * row.length
        found[row.doc_id].append(row)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for row in odd.where("doc_id is not null and doc_id != 5").collect():
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in found[row.doc_id]), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
    assert len(found[5]) == 4 and len(found[None]) == 2


def test_packing_keeps_added_tokens_whole(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["a  <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|", ">y\u00a0<|endoftext|>\n\nz", "<|endoftext|>"]
    rows = packing.pack(table(spark, enumerate(texts)).coalesce(1), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_token_counts_match_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    exact = Tokenizer(models.Unigram(token_counts.zipf_vocabulary(path), 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", True)
    pick = random.Random(3)
    texts = ["", " ", "▁▁ x", "<unk> <0x41>", "漢字かな 🎉", "a  b\n\nc", *("".join(pick.choice(" \nthe.é漢9in") for _ in range(40)) for _ in range(300))]
    rows = token_counts.count_tokens(table(spark, [*enumerate(texts), (-1, None)]), path).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {-1: 0} | {i: len(exact.encode(text).ids) for i, text in enumerate(texts)}


def test_near_duplicates_match_pairwise_comparison(spark):
    pick, texts = random.Random(6), {}
    for group in range(12):
        words = sentence(group, 80).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(80)] = pick.choice("qrstuv") * 3
            texts[len(texts)] = " ".join(copy).upper() if pick.random() < 0.3 else " ".join(copy)
    texts |= {1000: "a b", 1001: "A  B", 1002: "", 1003: None, 1004: ""}
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    rows = near_duplicates.near_duplicates(table(spark, [*texts.items(), (None, "a b")]), near_duplicates.Similarity(85)).collect()
    assert {r.doc_id: r.component_id for r in rows} == component | {None: None}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_sentences_go_after_their_first_document(spark):
    passage = "One two three four five six. Seven eight nine ten. Eleven twelve thirteen fourteen fifteen sixteen."
    docs = table(spark, [(1, f"Own start. {passage} Own end."), (2, f"Other start.\n{passage} Other end."), (3, None), (None, passage), (4, "Clean.")])
    rows = {r.doc_id: (r.text, r.n_removed) for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert rows[1] == (f"Own start. {passage} Own end.", 0)
    assert rows[2] == ("Other start.\nOther end.", 3)
    assert rows[3] == (None, 0) and rows[None] == (passage, 0) and rows[4] == ("Clean.", 0)


def test_long_passages_of_two_sentences_go(spark):
    passage = f"{sentence(50, 30)}. {sentence(51, 30)}."
    docs = table(spark, [(1, f"Own start. {passage} Own end."), (2, f"Other start. {passage} Other end.")])
    rows = {r.doc_id: (r.text, r.n_removed) for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert rows == {1: (f"Own start. {passage} Own end.", 0), 2: ("Other start. Other end.", 2)}


def test_repeated_lines_go_after_their_first_document(spark):
    shared = "\n".join(sentence(i, 6) for i in range(40))
    docs = table(spark, [(1, shared), (2, f"own line\n{shared}\nlast line"), (3, None), (4, ""), (None, shared), (5, shared)])
    rows = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert rows[1].text == shared and rows[None].text == shared and rows[3].text is None and rows[4].text == ""
    assert rows[5].n_removed > 20 and rows[2].n_removed > 20
    assert rows[2].text.startswith("own line") and rows[2].text.endswith("last line")
    assert line_chunks.drop_repeated_chunks(docs).columns == docs.columns


def test_short_passages_go_from_the_middle_of_other_documents(spark):
    passages = {size: [sentence(100 * size + i, 6) for i in range(size)] for size in range(2, 11)}
    texts = [(size, "\n".join([f"start {size}", *lines, f"end {size}"])) for size, lines in passages.items()]
    copies = [(100 + size, "\n".join([f"other start {size}", "", *lines, "", f"other end {size}"])) for size, lines in passages.items()]
    rows = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(table(spark, [*texts, *copies, (200, "a\na\na\na\nb")])).collect()}
    for size, text in texts:
        assert (rows[size].text, rows[size].n_removed) == (text, 0)
        # Chunks need not begin at the same place around two lines alone, so these may stay, but whole.
        if size > 2 or rows[102].n_removed:
            assert (rows[100 + size].text, rows[100 + size].n_removed) == (f"other start {size}\n\n\nother end {size}", size)
    assert (rows[200].text, rows[200].n_removed) == ("a\na\nb", 2)


def test_templates_find_items_with_other_values(spark):
    item = "If Anna has 12 apples and walks 15 km to Bob then how many apples does Anna eat"
    other = "x If Carla has 3 apples and walks 7 miles to Dan then how many apples does Carla eat y"
    mixed = "If Carla has 3 apples and walks 7 miles to Dan then how many apples does Eve eat"
    docs = table(spark, [(1, item), (2, other), (3, mixed), (4, None), (5, sentence(1)), (None, item)])
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id int, text string")
    rows = decontamination.find_benchmark(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in rows} == {(1, 7, False), (2, 7, True)}
    few = decontamination.Templates(broadcast_windows=0)
    assert {r.doc_id for r in decontamination.find_benchmark(docs, benchmark, few).collect()} == {1, 2}


def test_templates_find_items_with_equal_or_longer_values_and_new_words(spark):
    item = (
        "Every morning Anna packs 3 apples and 5 pears into a small wooden box and walks slowly along the river to the old market "
        "where Anna sells them to a friendly baker who pays her with fresh bread and some butter before noon"
    )
    texts = {
        1: item.replace("3", "4").replace("5", "4"),
        2: item.replace("Anna", "Anna Maria"),
        3: item.replace("old market", "old covered market"),
        4: item.replace("Anna packs", "Eve packs").replace("Anna sells", "Dan sells"),
        5: f"Read This {item} Then Rest",
    }
    benchmark = spark.createDataFrame([(7, item), (8, "Paris Rome Berlin Madrid Lisbon Vienna Prague Warsaw Oslo")], "item_id int, text string")
    docs = table(spark, [*texts.items(), (6, "We saw Paris Rome Berlin Madrid Lisbon Vienna Prague Warsaw Oslo")])
    rows = decontamination.find_benchmark(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in rows} == {(1, 7, True), (2, 7, True), (3, 7, False), (5, 7, False), (6, 8, False)}


def test_language_model_beats_single_words(spark):
    pick = random.Random(2)
    after = {a: pick.sample("abcdefghij", 2) for a in "abcdefghij"}
    texts = []
    for _ in range(400):
        words = ["a"]
        for _ in range(50):
            words.append(pick.choice(after[words[-1]]))
        texts.append(" ".join(words))
    docs = table(spark, [*enumerate(texts), (1000, None), (None, "new words")])
    rows = pitman_yor.score_documents(docs, docs.doc_id % 5 != 0).collect()
    held = [r for r in rows if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 1000]
    assert len(rows) == 402 and sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    assert {(r.n_tokens, r.n_known) for r in rows if r.doc_id in (1000, None)} == {(1, 1), (3, 1)}


def test_quality_network_learns_held_out_labels():
    texts = [sentence(i, 150) if i % 2 else sentence(i, 150).replace(" ", "## ") for i in range(300)]
    labels = np.arange(300) % 2
    network = quality.fit([text.encode() for text in texts[:200]], labels[:200], np.ones(200))
    scores = np.concatenate([network.score(part, network.tables()) for part in text_slices(pa.array([*texts[200:], None, ""]))])
    assert ((scores[:100] > 0.5) == labels[200:]).mean() > 0.95 and ((scores >= 0) & (scores <= 1)).all()


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [])
    folder = os.environ["TOKENIZER_DIR"]
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for result in (
        repetition.repetition_rules(empty), near_duplicates.near_duplicates(empty), sentence_spans.remove_repeated_spans(empty),
        line_chunks.remove_repeated_chunks(empty), decontamination.find_benchmark(empty, benchmark), pitman_yor.score_documents(empty, empty.doc_id > 0),
        packing.pack(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")), token_counts.count_tokens(empty, os.path.join(folder, "piece_bpe_32k.model")),
    ):
        assert result.count() == 0


def test_odd_rows_keep_their_number(spark, odd):
    for result in (
        repetition.repetition_rules(odd), near_duplicates.near_duplicates(odd), sentence_spans.remove_repeated_spans(odd),
        line_chunks.remove_repeated_chunks(odd), pitman_yor.score_documents(odd, odd.doc_id > 0),
    ):
        assert result.count() == odd.count()


def test_checksums_of_packed_documents(spark, data_root):
    row = packing.packed_documents(spark, f"{data_root}/sf0.001").where("length = 1").first()
    assert row.ids_crc32 == zlib.crc32(bytes(4))


def test_rows_that_repeat_a_key_pass_their_links_on(spark):
    a, b = sentence(1, 200), sentence(2, 200)
    docs = table(spark, [(1, a), (5, a), (5, b), (6, f"{b} more"), (7, ""), (8, None), (8, b), (9, sentence(3)), (9, sentence(3)), (None, a), (None, a)])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 0), (1, 1), (5, 1), (5, 1), (6, 1), (7, 7), (8, 1), (8, 1), (9, 9), (9, 9)]
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 7, 9]
