"""Exact top-k search by BM25 with block-max pruning.

The words of all documents are counted once, into an inverted index that is written in
pieces.  Documents are searched in shards made of such pieces.  Weights follow from counts
over the whole corpus, so the best of all shards together are the best of the corpus.

Rare terms are scored from their lists.  What the frequent terms can add to a block of 64
documents is bounded by their largest weights there, and only queries whose bound reaches
their k-th best score so far are scored in it.  Documents with the same leading term are
neighbours, which keeps the bounds of other topics and languages low.  Scores are first
computed in single precision, and in double precision for those that may be among the best.

Queries come in blocks of bounded size; each block goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.documents import parts_for, stored, text_bytes
from orderscope.llm.language_model import use_one_thread
from orderscope.llm.words import in_pieces, split_words

K1, B = 1.2, 0.75
BLOCK_DOCUMENTS = 64
QUERY_BLOCK_WORDS = 2_000_000
SHARD_DOCUMENTS = 16_384
PIECE_POSTINGS = 2_000_000
_TOGETHER = 128
_PANEL = 16  # blocks
_DECIMALS = 6
# A piece of the index is a row of packed numbers.  The last two, one for each posting, are as narrow as the piece allows.
_KINDS = {"ids": "<i8", "words": "<i8", "terms": "<u8", "sizes": "<u4", "documents": "<u", "counts": "<u"}
_INDEX = ", ".join(f"{name} binary" for name in _KINDS)
_HITS = "query_id long, hits array<struct<loss:double,doc_id:long>>"


@dataclass
class Queries:
    """A block of queries: ``terms`` sorted, and each query's terms by their number with their counts."""

    ids: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of the distinct terms of each text, and the words of each text."""
    words = split_words(texts)
    hashes, sizes = words.hashes(lower=True), np.diff(words.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))) if len(text) else np.zeros(0, np.int64)
    return text[first], hashes[first], np.diff(np.append(first, len(text))), sizes


class ShardIndex:
    """Inverted index of a shard, for the terms of a block of queries.

    Documents are renumbered; ``order`` has their numbers outside, -1 for padding."""

    def __init__(self, postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]], documents: int, terms: int):
        """``postings`` are (document, term, weight), each by ascending term; they are taken off the list."""
        self.documents = -(-documents // BLOCK_DOCUMENTS) * BLOCK_DOCUMENTS
        sizes = sum(np.bincount(term, minlength=terms) for _, term, _ in postings)
        self.begins = np.append(0, np.cumsum(sizes))
        document, self.weight, free = np.empty(self.begins[-1], np.int32), np.empty(self.begins[-1]), self.begins[:-1].copy()
        while postings:
            some, term, weight = postings.pop()
            sizes = np.bincount(term, minlength=terms)
            at = np.repeat(free - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(term))
            document[at], self.weight[at] = some, weight
            free += sizes
        some = term = weight = at = None
        frequent = np.flatnonzero(np.diff(self.begins) * 16 > documents)
        self.row = np.full(terms, -1)
        self.row[frequent] = np.arange(len(frequent))
        lists = [slice(*self.begins[t : t + 2]) for t in frequent.tolist()]

        most, leading = np.zeros(documents), np.full(documents, -1)
        for row, some in enumerate(lists):
            more = self.weight[some] > most[document[some]]
            most[document[some][more]], leading[document[some][more]] = self.weight[some][more], row
        self.order = np.append(np.argsort(leading, kind="stable"), np.full(self.documents - documents, -1))
        place = np.empty(documents, np.int32)
        place[self.order[:documents]] = np.arange(documents)
        self.document = place[document]

        self.full = np.zeros((len(frequent), self.documents))
        for row, some in enumerate(lists):
            self.full[row, self.document[some]] = self.weight[some]
        self.near = self.full.astype(np.float32)
        self.most = self.near.reshape(len(frequent), self.documents // BLOCK_DOCUMENTS, BLOCK_DOCUMENTS).max(axis=2, initial=0)
        # How far a sum in single precision can be off, as a share of it.
        self.slack = (len(frequent) + 8) * 2.0**-22

    def rare_scores(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        first, size = self.begins[terms], self.begins[terms + 1] - self.begins[terms]
        at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return np.bincount(self.document[at], self.weight[at] * np.repeat(counts, size), self.documents)

    def search(self, queries: Queries, some: range, k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of some queries, documents and scores that hold its k best here, ties included.
        Documents that score less than ``least`` may be missing."""
        rare, wanted = np.zeros((len(some), self.documents)), np.zeros((len(some), len(self.full)), np.float32)
        for i, q in enumerate(some):
            a, b = queries.bounds[q : q + 2]
            terms, counts = queries.numbers[a:b], queries.counts[a:b]
            row = self.row[terms]
            rare[i] = self.rare_scores(terms[row < 0], counts[row < 0])
            wanted[i, row[row >= 0]] = counts[row >= 0]
        scores = rare.astype(np.float32)
        bound = scores.reshape(len(some), -1, BLOCK_DOCUMENTS).max(axis=2) + wanted @ self.most
        reached = np.maximum(least, self._kth(scores, k))
        # The most promising panels come first: they raise what the others have to reach.
        panels = [slice(a, a + _PANEL) for a in range(0, bound.shape[1], _PANEL)]
        for panel in sorted(panels, key=lambda p: -bound[:, p].max(axis=1).sum()):
            alive = np.flatnonzero(bound[:, panel].max(axis=1) >= self._passing(reached))
            part = slice(panel.start * BLOCK_DOCUMENTS, panel.stop * BLOCK_DOCUMENTS)
            if len(alive):
                scores[alive, part] += wanted[alive] @ self.near[:, part]
                reached[alive] = np.maximum(reached[alive], self._kth(scores[alive, part], k))
        reached = np.maximum(reached, self._kth(scores, k))
        query, document = np.nonzero(scores >= self._passing(reached)[:, None])
        cuts = np.searchsorted(query, np.arange(len(some) + 1))
        for i in range(len(some)):
            best, row = document[cuts[i] : cuts[i + 1]], np.flatnonzero(wanted[i])
            exact = np.round(rare[i, best] + wanted[i, row].astype(float) @ self.full[row[:, None], best], _DECIMALS)
            yield self.order[best[exact > 0]], exact[exact > 0]

    def _passing(self, reached: np.ndarray) -> np.ndarray:
        """What a score in single precision must be, if the exact one may reach so much."""
        return (reached * (1 - self.slack) - 2 * 10.0**-_DECIMALS).astype(np.float32)

    @staticmethod
    def _kth(scores: np.ndarray, k: int) -> np.ndarray:
        """At most the k-th best of each row: that of the best of groups of 16, where there are enough."""
        if scores.shape[1] >= 16 * k:
            scores = scores.reshape(len(scores), 16, -1).max(axis=1)
        return np.partition(scores, -k, axis=1)[:, -k].astype(float) if scores.shape[1] >= k else np.zeros(len(scores))


def _query_block(block: pd.DataFrame) -> Queries:
    text, term, count, _ = term_counts(pa.array(block["text"], pa.binary()))
    terms, numbers = np.unique(term, return_inverse=True)
    bounds = np.searchsorted(text, np.arange(len(block) + 1))
    return Queries(block["query_id"].to_numpy(np.int64), terms, bounds, numbers.astype(np.int32), count.astype(np.int32))


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "query_id",
    query_text: str = "text",
    query_words: int = QUERY_BLOCK_WORDS,
) -> DataFrame:
    """The ``k`` best documents for each query: query_id, rank, doc_id, score.

    Words are compared without the case of A-Z; a query's repeated words count as
    often.  Scores are rounded to six decimals and ties go to the smaller id.
    Documents that share no word with a query are no hits, so a null or blank query
    has none.  Rows with a null id are not searched; repeated rows are hits of their own.
    """
    spark = docs.sparkSession
    given = docs.where(docs[doc_id].isNotNull()).select(docs[doc_id].cast("long").alias("doc_id"), text_bytes(docs, text).alias("text"))
    asked = queries.where(queries[query_id].isNotNull()).select(
        queries[query_id].cast("long").alias("query_id"), text_bytes(queries, query_text).alias("text")
    )
    length = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    n, words = given.agg(F.count("*"), F.coalesce(F.sum(length), F.lit(0))).first()
    # Without documents there is nothing to look for.
    blocks = n and parts_for(asked.agg(F.sum(length)).first()[0] or 0, query_words)
    found = spark.createDataFrame([], _HITS)
    if blocks:
        index = stored(given.mapInArrow(_index_pieces, _INDEX), "search_index")
        # A term that is not listed is in one document at most.
        having = index.select("terms", "sizes").mapInArrow(_piece_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        having = stored(having.where("n > 1"), "term_documents")
        index = index.coalesce(max(spark.sparkContext.defaultParallelism, parts_for(n, SHARD_DOCUMENTS)))
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == number).toPandas()
        some = _query_block(block)
        if len(some.terms):
            found = found.union(_search_block(index, having, some, n, words / max(n, 1), k))
    merged = found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits"))
    hits = merged.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return hits.select("query_id", (F.col("place") + 1).alias("rank"), "hit.doc_id", (-F.col("hit.loss")).alias("score"))


def _index_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inverted lists of some documents at a time: ``terms`` in order, the ``sizes`` of their
    lists, and in these the ``documents`` by their place in ``ids`` and their ``counts``."""
    held, size, rows = [], 0, 0

    def piece() -> pa.RecordBatch:
        ids, words, document, term, count = map(np.concatenate, zip(*held, strict=True))
        order = np.argsort(term, kind="stable")
        term = term[order]
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
        terms, sizes = term[first], np.diff(np.append(first, len(term)))
        values = (ids, words, terms, sizes, document[order], count[order])
        columns = [pa.array([_packed(v, kind)], pa.binary()) for v, kind in zip(values, _KINDS.values(), strict=True)]
        return pa.RecordBatch.from_arrays(columns, list(_KINDS))

    for batch in in_pieces(batches):
        text, term, count, words = term_counts(batch.column(1))
        held.append((batch.column(0).to_numpy(), words, (text + rows).astype(np.uint32), term, count.astype(np.uint32)))
        size, rows = size + len(term), rows + len(words)
        if size >= PIECE_POSTINGS or rows >= SHARD_DOCUMENTS:
            yield piece()
            held, size, rows = [], 0, 0
    if rows:
        yield piece()


def _packed(values: np.ndarray, kind: str) -> bytes:
    if kind == "<u":
        kind += str(np.min_scalar_type(values.max(initial=0)).itemsize)
    return values.astype(kind).tobytes()


def _unpacked(data: pa.Buffer, kind: str, postings: int) -> np.ndarray:
    return np.frombuffer(data, kind + str(data.size // max(postings, 1) or 1) if kind == "<u" else kind)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            piece = {name: batch.column(name)[i].as_buffer() for name in batch.schema.names}
            postings = int(np.frombuffer(piece["sizes"], _KINDS["sizes"]).sum())
            yield [_unpacked(data, _KINDS[name], postings) for name, data in piece.items()]


def _piece_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for terms, sizes in _pieces(batches):
        yield from pa.table({"term": terms.view(np.int64), "n": sizes.astype(np.int64)}).to_batches(100_000)


def _places(terms: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are among the sorted ``terms``, and where there."""
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    known = np.flatnonzero(terms[at] == found)
    return known, at[known]


def _search_block(index: DataFrame, having: DataFrame, queries: Queries, n: int, mean_words: float, k: int) -> DataFrame:
    context = index.sparkSession.sparkContext
    sent = context.broadcast(astuple(queries))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Queries(*sent.value).terms
        for batch in batches:
            known, at = _places(terms, batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1).take(pa.array(known))], ["term", "n"])

    counted = having.mapInArrow(wanted, "term long, n long").toPandas()
    documents = np.ones(len(queries.terms))
    documents[counted["term"].to_numpy(np.int64)] = counted["n"]
    rarity = context.broadcast(np.log(1 + (n - documents + 0.5) / (documents + 0.5)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_one_thread()
        yield from _best_hits(_pieces(batches), Queries(*sent.value), rarity.value, mean_words, k).to_batches(10_000)

    return index.mapInArrow(searched, _HITS)


def _postings(piece: list[np.ndarray], terms: np.ndarray, rarity: np.ndarray, mean_words: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, weight) of a piece's lists for some terms, these by their number."""
    _, words, listed, sizes, documents, counts = piece
    known, at = _places(terms, listed)
    of_list = np.full(len(listed), -1, np.int32)
    of_list[known] = at
    term = np.repeat(of_list, sizes)
    used = term >= 0
    term, document, count = term[used], documents[used].astype(np.int32), counts[used].astype(float)
    return document, term, rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * words[document] / mean_words))


def _best_hits(pieces: Iterator[list[np.ndarray]], asked: Queries, rarity: np.ndarray, mean_words: float, k: int) -> pa.Table:
    """The k best documents of some pieces for each query, held in memory a shard at a time."""
    ids, held, rows = [], [], 0
    # The best so far of each query; a free place has an infinite loss.
    losses, best = np.full((len(asked.ids), k), np.inf), np.zeros((len(asked.ids), k), np.int64)

    def search() -> None:
        names, shard = np.concatenate(ids), ShardIndex(held, rows, len(asked.terms))
        for a in range(0, len(asked.ids), _TOGETHER):
            some = range(a, min(a + _TOGETHER, len(asked.ids)))
            least = np.maximum(-losses[a : some.stop, -1], 0)
            for q, (documents, scores) in zip(some, shard.search(asked, some, k, least), strict=True):
                loss, hit = np.append(losses[q], -scores), np.append(best[q], names[documents])
                order = np.lexsort((hit, loss))[:k]
                losses[q], best[q] = loss[order], hit[order]

    for piece in pieces:
        if rows and rows + len(piece[0]) > SHARD_DOCUMENTS:
            search()
            ids, rows = [], 0
        document, *others = _postings(piece, asked.terms, rarity, mean_words)
        held.append((document + np.int32(rows), *others))
        ids.append(piece[0].copy())
        rows += len(piece[0])
        del piece, document, others
    if rows:
        search()
    found = np.isfinite(losses)
    bounds = pa.array(np.append(0, np.cumsum(found.sum(axis=1))), pa.int32())
    hits = pa.StructArray.from_arrays([pa.array(losses[found]), pa.array(best[found])], ["loss", "doc_id"])
    return pa.table({"query_id": asked.ids, "hits": pa.ListArray.from_arrays(bounds, hits)})
