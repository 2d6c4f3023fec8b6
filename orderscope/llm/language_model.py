"""Scoring documents by the masked pseudo-likelihood of a small language model.

The model predicts every token from the two tokens on either side of it.  Embeddings
of the neighbours, each turned by a matrix of its position, are added up and give a
hidden layer.  From it a softmax chooses one of the frequent tokens or a group of rarer
ones, and a second softmax the token within its group, so each token of the vocabulary
has a probability of its own in every context.  The sum of a document's log-probabilities
is its score.

Token counts and weights come from all documents.  Each task trains on its own documents
from common weights, which are averaged after every round.  The number of weights follows
from the tokenizer's vocabulary, not from the corpus, so they fit the driver and every task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.documents import stored, text_bytes
from orderscope.llm.tokens import WordEncoder, check_splits_words, load_tokenizer
from orderscope.llm.words import in_pieces

HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
REACH = 2
FREQUENT, GROUPS = 128, 96
ROUNDS = 2
BATCH = 8192


@dataclass
class Vocabulary:
    """``rank`` of each token by its count; group ``g`` has the ranks from ``starts[g]``
    to ``starts[g + 1]``, and the first groups have one token each."""

    counts: np.ndarray

    def __post_init__(self):
        size = len(self.counts)
        order = np.argsort(-self.counts, kind="stable")
        self.rank = np.empty(size, np.int64)
        self.rank[order] = np.arange(size)
        alone = min(FREQUENT, size)
        # Groups of equal sums of roots keep the expected work per token low.
        roots = np.cumsum(np.sqrt(self.counts[order[alone:]] + 1.0))
        cuts = alone + np.searchsorted(roots, np.arange(1, GROUPS) * (roots[-1] / GROUPS)) if len(roots) else []
        self.starts = np.unique(np.concatenate([np.arange(alone + 1), cuts, [size]]).astype(np.int64))
        self.group = np.searchsorted(self.starts, self.rank, "right").astype(np.int16) - 1
        self.by_rank = self.counts[order] + 1.0

    @property
    def edge(self) -> int:
        """Stands for the places beyond the ends of a text."""
        return len(self.counts)


@dataclass
class LanguageModel:
    tokenizer_json: str
    vocabulary: Vocabulary
    rows: np.ndarray


class WindowNetwork:
    """Weights, one row for each embedding, token by rank, group, and input of a
    position's matrix, and their use on stretches of tokens.

    After ``HIDDEN`` weights a row has a bias, which only tokens and groups use, and the
    sum of its squared slopes so far."""

    def __init__(self, vocabulary: Vocabulary, rows: np.ndarray | None = None):
        self.vocabulary = vocabulary
        self.tokens = vocabulary.edge + 1
        self.groups = self.tokens + vocabulary.edge
        self.turns = self.groups + len(vocabulary.starts) - 1
        if rows is None:
            rows = np.random.default_rng(5).normal(0, 0.25, (self.turns + len(OFFSETS) * HIDDEN, HIDDEN + 2))
            rows[self.tokens : self.turns] = 0
            rows[self.tokens : self.groups, HIDDEN] = np.log(vocabulary.by_rank)
            rows[self.groups : self.turns, HIDDEN] = np.log(np.add.reduceat(vocabulary.by_rank, vocabulary.starts[:-1]))
            rows[:, -1] = 1e-2
        self.rows = np.array(rows, np.float32)
        self.seen = np.zeros(len(rows))

    def _hidden(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours' embeddings and the hidden layer of all but the outer tokens."""
        near, n = self.rows.take(ids, axis=0)[:, :HIDDEN], len(ids) - 2 * REACH
        window = np.concatenate([near[REACH + o : REACH + o + n] for o in OFFSETS], axis=1)
        hidden = np.ones((n, HIDDEN + 1), np.float32)
        hidden[:, :HIDDEN] = np.tanh(window @ self.rows[self.turns :, :HIDDEN])
        return window, hidden

    def _choices(self, targets: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """The softmaxes that lead to some tokens: their rows, which tokens, and the row chosen for each."""
        starts, group = self.vocabulary.starts, self.vocabulary.group[targets]
        yield slice(self.groups, self.turns), np.arange(len(targets)), group
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(len(starts)))
        for g in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(starts) > 1)).tolist():
            some = order[bounds[g] : bounds[g + 1]]
            yield slice(self.tokens + starts[g], self.tokens + starts[g + 1]), some, self.vocabulary.rank[targets[some]] - starts[g]

    def log_probability(self, ids: np.ndarray) -> np.ndarray:
        """Of each token but the outer ones; 0 for edges."""
        inner = ids[REACH:-REACH]
        at = np.flatnonzero(inner != self.vocabulary.edge)
        hidden, found = self._hidden(ids)[1][at], np.zeros(len(at))
        for place, some, chosen in self._choices(inner[at]):
            scores = hidden[some] @ self.rows[place, : HIDDEN + 1].T
            scores -= scores.max(axis=1, keepdims=True)
            found[some] += scores[np.arange(len(some)), chosen] - np.log(np.exp(scores).sum(axis=1))
        out = np.zeros(len(inner))
        out[at] = found
        return out

    def learn(self, ids: np.ndarray) -> None:
        """One step of gradient ascent with a rate of its own for every row."""
        inner = ids[REACH:-REACH]
        at = np.flatnonzero(inner != self.vocabulary.edge)
        window, layer = self._hidden(ids)
        hidden, back = layer[at], np.zeros((len(at), HIDDEN), np.float32)
        for place, some, chosen in self._choices(inner[at]):
            given, lead = hidden[some], self.rows[place, : HIDDEN + 1]
            scores = given @ lead.T
            scores -= scores.max(axis=1, keepdims=True)
            np.exp(scores, out=scores)
            scores /= -scores.sum(axis=1, keepdims=True)
            scores[np.arange(len(some)), chosen] += 1
            back[some] += scores @ lead[:, :HIDDEN]
            self._step(place, scores.T @ given, len(some))
        slopes = np.zeros((len(inner), HIDDEN), np.float32)
        slopes[at] = back * (1 - hidden[:, :HIDDEN] ** 2)
        spread = slopes @ self.rows[self.turns :, :HIDDEN].T
        near = np.zeros((len(ids), HIDDEN), np.float32)
        for k, o in enumerate(OFFSETS):
            near[REACH + o : REACH + o + len(inner)] += spread[:, k * HIDDEN : (k + 1) * HIDDEN]
        self._step(slice(self.turns, len(self.rows)), window.T @ slopes, len(at))
        order = np.argsort(ids, kind="stable")
        ranked = ids[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        self._step(ranked[first], np.add.reduceat(near[order], first), np.diff(np.append(first, len(ids))))

    def _step(self, place: slice | np.ndarray, slopes: np.ndarray, times: int | np.ndarray, rate: float = 0.1) -> None:
        self.seen[place] += times
        now = self.rows[place]
        now[:, -1] += np.einsum("ij,ij->i", slopes, slopes) / HIDDEN
        now[:, : slopes.shape[1]] += slopes * (rate / np.sqrt(now[:, -1:]))
        self.rows[place] = now


def use_one_thread() -> None:
    """Keeps numpy's matrix products on the task's own core, where numpy brings its own OpenBLAS.

    Otherwise the tasks of a machine each start a thread per core and mostly wait for each other."""
    for path in (Path(np.__file__).parent.parent / "numpy.libs").glob("*openblas*"):
        library = ctypes.CDLL(str(path))
        for name in ("scipy_openblas_set_num_threads64_", "scipy_openblas_set_num_threads", "openblas_set_num_threads64_", "openblas_set_num_threads"):
            if hasattr(library, name):
                getattr(library, name)(1)
                break


def encode_documents(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ids, the tokens of each document as little-endian 32-bit numbers; written once."""
    check_splits_words(tokenizer_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of_worker(tokenizer_json)
        for batch in in_pieces(batches, rows=200):
            ids = [i.astype("<u4").tobytes() for i in encoder.encode_all(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    given = docs.select(docs[doc_id].alias("doc_id"), text_bytes(docs, text).alias("text"))
    return stored(given.mapInArrow(encoded, T.StructType([given.schema["doc_id"], T.StructField("ids", T.BinaryType())])), "token_ids")


def _stretch(column: pa.Array, edge: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of some documents end to end with edges around each, where each begins, and their sizes."""
    texts = [np.frombuffer(ids, "<u4") for ids in column.to_pylist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    gap = np.full(REACH, edge, np.uint32)
    flat = np.concatenate([gap, *(part for ids in texts for part in (ids, gap))])
    return flat.astype(np.uint16 if edge < 1 << 16 else np.uint32), np.cumsum(sizes + REACH) - sizes, sizes


def learn_vocabulary(encoded: DataFrame, size: int) -> Vocabulary:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in in_pieces(batches):
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            total += np.bincount(ids, minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    found = encoded.select("ids").mapInArrow(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["token"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return Vocabulary(counts)


def train_network(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS, passes: int = 1, batch_tokens: int = BATCH) -> np.ndarray:
    """The network's rows after ``passes`` over all documents.

    In each pass every token teaches once, in one of ``rounds`` rounds."""
    rows = WindowNetwork(vocabulary).rows
    columns = [f"c{i}" for i in range(rows.shape[1])]

    for number in range(rounds * passes):

        def trained(batches: Iterator[pa.RecordBatch], start: np.ndarray = rows, turn: int = number % rounds) -> Iterator[pa.RecordBatch]:
            use_one_thread()
            network, step = WindowNetwork(vocabulary, start), 0
            for batch in in_pieces(batches):
                flat = _stretch(batch.column(0), vocabulary.edge)[0]
                for a in range(0, len(flat) - 2 * REACH, batch_tokens):
                    if step % rounds == turn:
                        network.learn(flat[a : a + batch_tokens + 2 * REACH])
                    step += 1
            met = np.flatnonzero(network.seen)
            values = [met, network.seen[met], *network.rows[met].T]
            yield from pa.Table.from_arrays(list(map(pa.array, values)), ["place", "seen", *columns]).to_batches(10_000)

        schema = "place long, seen double, " + ", ".join(f"{c} float" for c in columns)
        # A row's mean is over the tasks that met it, by how often they did.
        means = [(F.sum(F.col(c) * F.col("seen")) / F.sum("seen")).cast("float").alias(c) for c in columns]
        mean = encoded.select("ids").mapInArrow(trained, schema).groupBy("place").agg(*means).toPandas()
        rows = rows.copy()
        rows[mean["place"].to_numpy(np.int64)] = mean[columns].to_numpy(np.float32)
    return rows


def train_language_model(encoded: DataFrame, tokenizer_json: str, **training: int) -> LanguageModel:
    """A model of the documents that ``encode_documents`` wrote; ``training`` goes to ``train_network``."""
    vocabulary = learn_vocabulary(encoded, max(load_tokenizer(tokenizer_json).get_vocab().values()) + 1)
    return LanguageModel(tokenizer_json, vocabulary, train_network(encoded, vocabulary, **training))


def score_documents(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, n_tokens, log_likelihood and mean_log_likelihood.

    One row for every row of ``encode_documents``, null and repeated ids included, however
    long the text.  A null or blank text has no tokens, a likelihood of zero and a null mean."""
    vocabulary, rows = model.vocabulary, model.rows

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_one_thread()
        network = WindowNetwork(vocabulary, rows)
        for batch in in_pieces(batches):
            flat, begins, sizes = _stretch(batch.column(1), vocabulary.edge)
            each = [network.log_probability(flat[a : a + BATCH + 2 * REACH]) for a in range(0, len(flat) - 2 * REACH, BATCH)]
            # ``sums[i]`` is over all tokens before place i; the first text begins at REACH.
            sums = np.concatenate([np.zeros(REACH + 1), np.cumsum(np.concatenate([np.zeros(0), *each]))])
            total = sums[begins + sizes] - sums[begins]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(total)], ["doc_id", "n_tokens", "log_likelihood"])

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("log_likelihood", T.DoubleType())]
    found = encoded.select("doc_id", "ids").mapInArrow(scored, T.StructType([encoded.schema["doc_id"], *fields]))
    return found.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
