"""The pair index against the tokenizers library. All texts here are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from plenario.llm import pair_index

SCHEMA = "doc_id long, text string, key string, ids int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def round_trip(spark, path, texts):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in texts], SCHEMA)
    return pair_index.decode_texts(pair_index.encode_texts(docs, path), path).collect()


def test_ids_and_text_equal_the_tokenizer(spark, path):
    pick = random.Random(3)
    letters = "aaabcdeeéßΣİ漢が́ ‍ 🎉'1９%.\n\t\x1c\x85"
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " \n", "end<|endoftext|>World's <|startoftext|><|endof", "a" * 4001, "they've don't 'LL", "ab c" * 20_000]
    tokenizer = Tokenizer.from_file(path)
    rows = round_trip(spark, path, enumerate(texts))
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, texts[row.doc_id]
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_repeated_rows_null_keys_and_empty_tables(spark, path):
    assert round_trip(spark, path, []) == []
    rows = round_trip(spark, path, [(None, "a b"), (1, "a b"), (1, "a b"), (1, None)])
    assert sorted((row.doc_id or 0, row.text) for row in rows) == [(0, "a</w> b</w>"), (1, ""), (1, "a</w> b</w>"), (1, "a</w> b</w>")]


def test_words_are_learned_anew_after_forgetting(spark, path, monkeypatch):
    encoder = pair_index.PairEncoder(path)
    texts = next(pair_index.text_slices(pair_index.pa.array(["one two two", "three"])))
    before = encoder.encode(texts)[0].tolist()
    monkeypatch.setattr(pair_index, "REMEMBERED", 0)
    assert encoder.encode(texts)[0].tolist() == before and len(encoder.known) == 3


def test_digests_of_stored_documents(spark, data_root, path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    tokenizer, rows = Tokenizer.from_file(path), pair_index.round_trip_digests(spark, f"{data_root}/sf0.001").collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == len(docs)
    for doc in docs:
        ids, row = tokenizer.encode(doc.text or "", add_special_tokens=False).ids, found[doc.doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
