"""Finding secrets in texts: passwords and keys by their form, other ones by how random they look.

Three patterns find assigned passwords, access key ids and long hexadecimal strings.
Any other long string of key characters is judged by two Markov models of characters,
one of random strings and one of ordinary identifiers: it is a secret if the first
explains its characters much better than the second.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.words import in_pieces

# Kind, pattern, the group whose length counts and its least length.  Only ASCII letters match in either case.
PATTERNS = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
RANDOM = "random"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
LEAST_LENGTH = 16
# Mean log-likelihood ratio for each character from which a string is a secret.
THRESHOLD = 1.0
SAMPLES = 20_000
SPANS = "array<struct<kind:string,start:long,end:long>>"

# Words that programs are full of; ordinary identifiers are made of them.
IDENTIFIER_WORDS = """
account action address amount array async before block buffer button cache change channel child client close code
column command common config connection content control count create current data date default delete description
directory document domain element enable entry environment error event example export failed feature field file filter
first format function global group handler header height history image import index info input instance item job
language last layout length library limit link list local manager master member memory message method model module
month name network next node number object offset option order output owner package page parameter parent path person
phone position previous process product profile project property query queue range record region remote request reset
response result return role row schedule schema screen search section select sequence server service session shared
size source start state string style summary system table target task template test text thread time title total type
update upload user value version video view visible warning week width window world write year
""".split()


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of each character after each other one (the last row: at the start)."""

    ratio: np.ndarray

    def score(self, text: str) -> float:
        """Mean log-likelihood ratio of the characters, random against ordinary."""
        codes = _CODES[np.frombuffer(text.encode("ascii"), np.uint8)]
        return float((self.ratio[-1, codes[0]] + self.ratio[codes[:-1], codes[1:]].sum()) / len(codes))


_CODES = np.zeros(128, np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))


def sample_strings(spark: SparkSession, samples: int = SAMPLES) -> DataFrame:
    """Labelled strings (text, is_random): keys in base 64, its variant for URLs, base 32 and
    hexadecimal; and identifiers, paths, file names, numbers, dates and lines of one character."""
    rows = spark.range(samples)
    noise = F.unhex(F.sha2(F.concat(F.lit("key"), F.col("id").cast("string")), 256))
    key = F.substring(F.base64(noise), 1, 42)
    keys = F.array(key, F.translate(key, "+/", "-_"), F.translate(F.upper(key), "+/018", "AZQRX"), F.lower(F.hex(noise)))
    words = F.array(*map(F.lit, IDENTIFIER_WORDS))

    def word(k: int) -> Column:
        return F.get(words, F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(IDENTIFIER_WORDS))).cast("int"))

    parts = [word(k) for k in range(4)]
    number = F.abs(F.xxhash64("id", F.lit("number"))).cast("string")
    names = F.array(
        F.concat_ws("_", *parts),
        F.concat_ws("-", *parts),
        F.concat_ws("/", *parts),
        F.concat(parts[0], *(F.initcap(p) for p in parts[1:])),
        F.upper(F.concat_ws("_", *parts)),
        F.concat(*parts),
        F.concat_ws("-", parts[0], parts[1], F.substring(number, 1, 4)),
        F.concat_ws("-", F.substring(number, 1, 4), F.substring(number, 5, 2), F.substring(number, 7, 2), parts[0]),
        F.substring(number, 1, 16),
        F.repeat(F.substring(F.lit(_ALPHABET), F.pmod(F.xxhash64("id"), F.lit(len(_ALPHABET))).cast("int") + 1, F.lit(1)), F.lit(20)),
    )
    either = F.array(
        F.struct(F.get(keys, (F.col("id") % 4).cast("int")).alias("text"), F.lit(True).alias("is_random")),
        F.struct(F.get(names, (F.col("id") % 10).cast("int")).alias("text"), F.lit(False).alias("is_random")),
    )
    return rows.select(F.inline(either))


def train_randomness(labelled: DataFrame, text: str = "text", is_random: str = "is_random") -> RandomnessModel:
    """Counts which character follows which in the labelled strings of both kinds.

    Spark adds up the pairs; only their totals, two square tables of the alphabet, come back.
    Other characters, and rows without a text or label, are skipped."""
    n = len(_ALPHABET)
    given = labelled.select(labelled[text].alias("text"), labelled[is_random].cast("int").alias("label")).dropna()
    code = F.transform(F.split(F.regexp_replace("text", f"[^{re.escape(_ALPHABET)}]", ""), ""), lambda c: F.instr(F.lit(_ALPHABET), c) - 1)
    codes = given.select("label", F.concat(F.array(F.lit(n)), F.filter(code, lambda c: c >= 0)).alias("codes"))
    pairs = F.explode(F.arrays_zip(F.expr("slice(codes, 1, size(codes) - 1)").alias("a"), F.expr("slice(codes, 2, size(codes) - 1)").alias("b")))
    counts = np.ones((2, n + 1, n))
    for r in codes.select("label", pairs.alias("p")).groupBy("label", "p").count().collect():
        counts[r["label"], r["p"]["a"], r["p"]["b"]] += r["count"]
    chances = np.log(counts / counts.sum(axis=2, keepdims=True))
    return RandomnessModel(chances[1] - chances[0])


_COMPILED = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in PATTERNS]


def secret_spans(text: str, model: RandomnessModel, least_length: int = LEAST_LENGTH, threshold: float = THRESHOLD) -> list[tuple]:
    """Kind, start and end of each secret in a text, by start and then by kind."""
    found = []
    for rank, (_, pattern, group, least) in enumerate(_COMPILED):
        found += [(*m.span(), rank) for m in pattern.finditer(text) if len(m[group]) >= least]
    found.sort(key=lambda span: (span[0], span[2]))
    random, covered, k = [], 0, 0
    for m in re.finditer(f"[{re.escape(_ALPHABET)}]{{{least_length},}}", text):
        while k < len(found) and found[k][0] < m.end():
            covered = max(covered, found[k][1])
            k += 1
        if covered <= m.start() and model.score(m[0]) >= threshold:
            random.append((*m.span(), len(_COMPILED)))
    kinds = [*(kind for kind, *_ in PATTERNS), RANDOM]
    return [(kinds[rank], a, b) for a, b, rank in sorted(found + random, key=lambda span: (span[0], span[2]))]


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    least_length: int = LEAST_LENGTH,
    threshold: float = THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per document: doc_id and secrets, the kind, start and end (in characters) of each.

    Kinds are those of ``PATTERNS``, whose matches may overlap between kinds, and ``random``
    for strings of at least ``least_length`` key characters that overlap none of them and
    score at least ``threshold``.  Every input row gives one row; null and empty texts have
    no secrets.  Whole texts are read, however long; each pattern takes time in proportion.
    """
    given = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in in_pieces(batches):
            spans = [secret_spans(t.as_py() or "", model, least_length, threshold) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "secrets"])

    return given.mapInArrow(scanned, T.StructType([given.schema["doc_id"], T.StructField("secrets", T.DataType.fromDDL(SPANS))]))
