"""Proofs of rows against a tree built in one piece.  All rows are made up for the tests."""

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from orderscope.llm import manifest
from orderscope.llm.manifest import climb, proof_hash, prove_rows

SCHEMA = "doc_id long, text string, lang string, n_chars long, at string, tree string, now long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def fold(nodes, at):
    """Top of a tree and the neighbours of one leaf."""
    beside = []
    while len(nodes) > 1:
        pair = nodes[at & ~1 : (at & ~1) + 2]
        beside += [n for i, n in enumerate(pair) if i != at & 1]
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        at >>= 1
    return nodes[0], beside


@pytest.fixture(params=[2, 12])
def block_levels(request, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", request.param)


def test_proofs_equal_a_tree_in_one_piece(spark, block_levels):
    langs = ["en"] * 70 + ["fr"] * 33 + [None] * 5 + ["é", "zz", ""]
    texts = [None, "", "é" * 9000, "same", "same"]
    rows = [(i * 7 % 111, texts[i % 5], lang, None if i % 11 == 3 else i, "x", "y", None) for i, lang in enumerate(langs)]
    rows = [(*r[:6], None if r[3] is None else r[3] + (r[0] % 3 == 0)) for r in rows]
    rows += [rows[4], rows[4], (None, "no id", "en", 1, "x", "y", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = prove_rows(docs, ["doc_id", "lang", "n_chars", "text"], now={"n_chars": "now"})
    got = got.withColumn("neighbours", proof_hash(F.col("proof"))).collect()

    trees = collections.defaultdict(list)
    for doc_id, text, lang, n, _, _, now in rows:
        trees[lang].append((doc_id is not None, doc_id or 0, leaf((doc_id, lang, n, text)), leaf((doc_id, lang, now, text))))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = [fold([r[2] for r in sorted(trees[lang])], 0)[0] for lang in order]
    want = []
    for k, lang in enumerate(order):
        leaves = sorted(trees[lang])
        root, upper = fold(tops, k)
        for i, (has_id, doc_id, old, new) in enumerate(leaves):
            want.append((doc_id if has_id else None, old, tops[k], root, sha("".join(fold([r[2] for r in leaves], i)[1] + upper)), old == new))
    key = str
    assert sorted(((r.doc_id, r.leaf, r.group_hash, r.root, r.neighbours, r.root_now == r.root) for r in got), key=key) == sorted(want, key=key)
    assert all(climb(r.leaf, r.proof) == r.root for r in got)
    assert {r.root_now == r.root for r in got} == {True, False}


def test_no_rows_and_one_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prove_rows(empty, ["text"]).count() == 0
    one = prove_rows(spark.createDataFrame([(1, "a", None, 1, "", "", 1)], SCHEMA), ["text"]).first()
    assert one.leaf == one.group_hash == one.root == one.root_now == sha("1:a") and one.proof == []
