"""Secrets in texts.  All keys, passwords and texts here are made up for the tests."""

import collections
import hashlib
import random
import re
import string

import pytest

from orderscope.llm.queries import secrets
from orderscope.llm.secret_scan import find_secrets, sample_strings, secret_spans, train_randomness

HEX = "0123456789abcdef"


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness(sample_strings(spark))


def test_known_forms(model):
    def found(text):
        return [(kind, text[a:b]) for kind, a, b in secret_spans(text, model)]

    assert found("é my PassWord: 'hunter22' ok") == [("assign", "PassWord: 'hunter22")]
    assert found('"api_key" = "abcde" token:abc.def') == [("assign", "token:abc.def")]
    # A match with too short a value is passed over as a whole, with the keyword inside it.
    assert found("token=token:abcdefg") == []
    # Only the letters A-Z have two cases here: the Kelvin sign is not a k.
    assert found("toKen = abcdefgh") == []
    assert found("AKIA" + "A" * 15 + " AKIA" + "B" * 16) == [("access", "AKIA" + "B" * 16)]
    text = "token = " + HEX * 2 + " " + HEX[:12] * 2
    assert found(text) == [("assign", "token = " + HEX * 2), ("hex", HEX * 2), ("hex", HEX[:12] * 2)]


def test_held_out_strings(spark, model):
    rng = random.Random(3)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))) for _ in range(500)]
    plain = re.findall(r"\w{16,}", " ".join(vars(string)) + " ".join(dir(spark) + dir(pytest) + dir(random) + dir(hashlib)))
    plain += ["internationalization", "incomprehensibilities", "Donaudampfschifffahrt", "anticonstitutionnellement", "1234567890123456"]
    caught = sum(bool(secret_spans(f"see {k}.", model)) for k in keys)
    wrong = [p for p in plain if secret_spans(f"see {p}.", model)]
    assert caught >= 0.98 * len(keys) and len(wrong) <= 0.02 * len(plain), (caught, wrong)


def test_odd_rows(spark, model):
    long = "word " * 50_000 + "password=abcdefgh" + " 7" * 50_000 + "x" * 100_000
    rows = [(1, None), (2, ""), (3, long), (None, "secret=12345678"), (None, "secret=12345678")]
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], "doc_id long, text string, secrets string, kind string")
    got = sorted(((r.doc_id or 9, [tuple(s) for s in r.secrets]) for r in find_secrets(docs, model).collect()))
    assert got == [(1, []), (2, []), (3, [("assign", 250_000, 250_017)]), (9, [("assign", 0, 15)]), (9, [("assign", 0, 15)])]
    assert find_secrets(docs.limit(0), model).count() == 0
    assert train_randomness(docs.limit(0), "text", "doc_id").score("abc") == 0


def test_digest_columns(spark, tables_dir_01):
    kinds = collections.Counter()
    for r in secrets(spark, tables_dir_01).collect():
        spans = [s.split(":") for s in r.spans.split(",") if s]
        known = [s for s in spans if s[0] != "random"]
        assert hashlib.sha256(",".join(map(":".join, known)).encode()).hexdigest() == r.base_sha256
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in known) for kind in ("assign", "access", "hex")]
        kinds.update(s[0] for s in known)
    assert kinds["assign"] and kinds["hex"]
