"""Removal of repeated passages against brute force.  All texts are made up for the tests."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from orderscope.llm import repeated_spans
from orderscope.llm.repeated_spans import remove_repeated_spans, sentence_starts
from orderscope.llm.words import split_words

# Columns of these names must not get in the way of the operator's own.
SCHEMA = "doc_id {} , text string, rank string, late long, number long, others string, n_removed string"


def sentences_of(text):
    words = split_words(pa.array([text.encode()]))
    starts = sentence_starts(words, words.hashes(lower=True)).tolist()
    found = [text.encode()[a:b].decode().lower() for a, b in zip(words.starts, words.ends, strict=True)]
    return [tuple(found[a:b]) for a, b in itertools.pairwise([*starts, len(found)])]


def runs_of(parts, least_sentences=3, least_words=25):
    def enough(a, b):
        return b - a >= least_sentences and sum(map(len, parts[a:b])) >= least_words

    n = len(parts)
    ahead = {(a, next((b for b in range(a, n + 1) if enough(a, b)), None)) for a in range(n)}
    back = {(next((a for a in range(b, -1, -1) if enough(a, b)), None), b) for b in range(n + 1)}
    return sorted((a, b) for a, b in ahead | back if a is not None and b is not None)


def texts(rng):
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) + rng.choice(["", "", "", "", ".", ",", "!\n"]) for _ in range(n))

    shared = [prose(n) for n in (24, 30, 45, 80, 200)]
    found = [" ".join(rng.sample([prose(rng.randint(0, 40)), rng.choice(shared), prose(9), rng.choice(shared)], 4)) for _ in range(60)]
    return found + shared + [None, "", " \n ", "É one", prose(9000), found[3] + found[3], found[3].upper()]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_equal_to_brute_force(spark, monkeypatch, kind):
    # Small enough for several buckets and shares.
    monkeypatch.setattr(repeated_spans, "_SHARE_BYTES", 9000)
    monkeypatch.setattr(repeated_spans, "_BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeated_spans, "_BATCH_RUNS", 500)
    rng = random.Random(11)
    given = [(i - 20, text) for i, text in enumerate(texts(rng))]
    rng.shuffle(given)
    given += [given[7], given[7], (None, given[3][1]), (None, "no id " + given[5][1])]
    rows = [(str(i) if kind == "string" and i is not None else i, text, "x", 1, 2, "y", "z") for i, text in given]
    got = remove_repeated_spans(spark.createDataFrame(rows, SCHEMA.format(kind)).repartition(5)).collect()
    assert len(got) == len(rows)
    left = {(r.doc_id, r.n_sentences, r.n_removed, tuple((r.text or "").lower().split())) for r in got}
    if kind == "string":  # their order is that of a hash, so only what stays of it all is known
        assert {w for r in rows for w in (r[1] or "").lower().split()} == {w for r in left for w in r[3]}
        return
    seen, want = {}, set()
    for place, (doc_id, text) in enumerate(sorted(set(given), key=lambda r: (r[0] is None, r[0] or 0, 0))):
        parts = sentences_of(text or "")
        gone = np.zeros(len(parts), bool)
        for a, b in runs_of(parts):
            if seen.setdefault(tuple(parts[a:b]), (place, a)) != (place, a):
                gone[a:b] = True
        if doc_id is not None:
            want.add((doc_id, len(parts), int(gone.sum()), tuple(w for part, cut in zip(parts, gone, strict=True) if not cut for w in part)))
    assert {r for r in left if r[0] is not None} == want
    # Without an id, a text comes after all others: here nothing new is left of either.
    assert all(r[2] >= r[1] - 2 for r in left if r[0] is None and r[1] > 10)


def test_an_exact_copy_is_emptied(spark, tables_dir_01):
    docs = spark.read.parquet(f"{tables_dir_01}/documents.parquet").select("doc_id", "text")
    copies = docs.selectExpr("doc_id + 1000000 as doc_id", "text")
    for r in remove_repeated_spans(docs.union(copies)).where("doc_id >= 1000000").collect():
        assert r.n_removed == r.n_sentences or r.n_removed == 0 and len(r.text.split()) < 40
