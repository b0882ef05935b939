"""Manifests against a tree built in memory. All documents here are made up."""

import hashlib
import random

import pytest

from plenario.llm import manifest

SCHEMA = "doc_id long, lang string, text string, leaf int, digest string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root and each node's siblings, level by level."""
    place, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            run = nodes[at - at % 8 : at - at % 8 + 8]
            siblings[leaf].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
            place[leaf] = at // 8
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def expected(rows):
    """(key, group, leaf, witness, subroot, root) of each row."""
    groups = {}
    for key, lang, text in rows:
        leaf = digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (key, lang, text)))
        groups.setdefault(lang, []).append((key is not None, key or 0, leaf))
    ordered = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = {lang: tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in ordered}
    root, above = tree([below[lang][0] for lang in ordered])
    return [
        (key if known else None, lang, leaf, path + above[at], below[lang][0], root)
        for at, lang in enumerate(ordered) for (known, key, leaf), path in zip(sorted(groups[lang]), below[lang][1])
    ]


def check(spark, rows):
    docs = spark.createDataFrame([(*row, 1, "x", "y") for row in rows], SCHEMA)
    built = manifest.build_manifest(docs, ["doc_id", "lang", "text"]).withColumn("folded", manifest.folded("leaf")).collect()
    found = [(r.doc_id, r.lang, r.leaf, [tuple(step) for step in r.witness], r.subroot, r.root) for r in built]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)
    assert all(row.folded == row.root for row in built)


@pytest.mark.parametrize("size", [1, 2, 8, 9, 64, 65, 521])
def test_equals_a_tree_in_memory(spark, size):
    pick = random.Random(size)
    check(spark, [(i * 7, pick.choice(["en", "en", "én", "zz", None, ""]), f"té {i}") for i in range(size)])


def test_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", manifest.WIDTH)
    check(spark, [(i, "en" if i % 50 else "de", "x") for i in range(700)])


def test_full_blocks(spark):
    check(spark, [(i, "en", None) for i in range(manifest.BLOCK + 1)] + [(i, "de", "x") for i in range(manifest.BLOCK)])


def test_repeated_rows_null_keys_and_no_rows(spark):
    check(spark, [(None, None, None), (None, None, None), (3, None, "b"), (3, None, "a"), (3, None, "a"), (3, "en", "long " * 100_000)])
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.build_manifest(docs, ["doc_id", "text"]).collect() == []
