"""Removing passages that documents repeat, by runs of consecutive sentences.

Every run of consecutive sentences, three or as many more as it takes to reach 25
words, is hashed and looked up among the runs of all documents.  The first
document that has a run, by id, keeps it; elsewhere the sentences that it covers
are cut out.  Runs are taken both from every sentence on and up to every sentence, so a
longer passage goes as a whole, to its last sentence, while stock phrases and short
lines stay.

Sentences are divided into parts of a few words by a rule that looks only at the words
close by.  So every repeated passage of 50 words or more holds a whole run, wherever it
stands and however it is punctuated; a few words at its ends may stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.documents import parts_for, text_bytes
from orderscope.llm.words import Words, in_pieces, mix64, pack_planes, powers, split_words, unpack_planes

RUN_SENTENCES = 3
RUN_WORDS = 25
# Within a sentence, one of so many words in a row ends a part.  With w for that number, a
# passage has at most 2w - 1 words before the first part that is alike in all its copies
# and w - 1 after the last, and a run takes at most RUN_WORDS + w - 1: together 50.
PART_WORDS = 7
_BATCH_RUNS = 1_000_000
_BUCKET_BYTES = 32 << 20  # of text whose runs are compared in one task
_SHARE_BYTES = 8 << 20  # of text that is cut in one piece
_XORSHIFT = (13, -7, 17)
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def sentence_starts(words: Words, hashes: np.ndarray, part_words: int = PART_WORDS) -> np.ndarray:
    """Numbers of the words that begin a sentence.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, at a line feed and
    with the text.  It is divided after each word that has the smallest hash of some
    ``part_words`` words in a row within the sentence: the same words are divided alike
    wherever they stand, but for a few at the ends of a passage that begins or ends in
    the middle of a sentence, and no part is longer than ``part_words``.
    """
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64)
    feeds = np.append(0, np.cumsum(words.data == ord("\n")))
    ended = _ENDS[words.data[words.ends[:-1] - 1]] | (feeds[words.starts[1:]] > feeds[words.ends[:-1]])
    begins = np.append(True, ended)
    begins[words.bounds[:-1][words.bounds[:-1] < n]] = True
    if n >= part_words:
        sentence = np.cumsum(begins)
        rows = n - part_words + 1
        whole = sentence[:rows] == sentence[part_words - 1 :]
        least = hashes[:rows].copy()
        for k in range(1, part_words):
            np.minimum(least, hashes[k : k + rows], out=least)
        divides = np.zeros(n, bool)
        for k in range(part_words):
            divides[k : k + rows] |= whole & (hashes[k : k + rows] == least)
        begins[1:] |= divides[:-1]
    return np.flatnonzero(begins)


@dataclass
class Runs:
    """All runs of a batch: hash, number of the text, and the sentences from ``first`` up to ``last``."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray


def sentence_runs(words: Words, hashes: np.ndarray, starts: np.ndarray, sentences: int, least_words: int) -> Runs:
    """The shortest run of at least ``sentences`` sentences and ``least_words`` words from
    every sentence on, and the shortest one up to every sentence, where the text has one."""
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Runs(none.astype(np.uint64), none, none, none)
    ends = np.append(starts[1:], len(hashes))
    place = np.arange(len(hashes)) - np.repeat(starts, ends - starts)
    sums = np.add.reduceat(mix64(hashes + place.astype(np.uint64)), starts)
    n = np.arange(len(starts))
    cuts = np.searchsorted(starts, words.bounds)
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    ahead = np.maximum(n + sentences, np.searchsorted(ends, starts + least_words) + 1)
    back = np.minimum(n + 1 - sentences, np.searchsorted(starts, ends - least_words, "right") - 1)
    from_here = np.flatnonzero(ahead <= cuts[text + 1])
    up_to_here = np.flatnonzero(back >= cuts[text])
    up_to_here = up_to_here[ahead[back[up_to_here]] != up_to_here + 1]
    first = np.concatenate([from_here, back[up_to_here]])
    last = np.concatenate([ahead[from_here], up_to_here + 1])
    # A run's hash is the difference of two running sums of sentence hashes weighted by
    # powers of an odd number, moved back to the run's start.
    power, inverse = powers(len(sums))
    total = np.append(np.uint64(0), np.cumsum(mix64(sums) * power[: len(sums)]))
    run = mix64((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64))
    return Runs(run, text[first], first, last)


@dataclass
class Places:
    """Runs and the documents they are in, by rank: ``late`` ones come after all others."""

    runs: np.ndarray
    late: np.ndarray
    ranks: np.ndarray

    def __getitem__(self, at: np.ndarray) -> Places:
        return Places(self.runs[at], self.late[at], self.ranks[at])

    def keys(self) -> np.ndarray:
        """One number for each run in its document."""
        return mix64(self.runs ^ mix64(self.ranks ^ self.late))

    def in_order(self) -> tuple[Places, np.ndarray]:
        """Distinct places by run and rank, and which of them are the first of their run."""
        found = self[np.lexsort((self.ranks, self.late, self.runs))]
        other = found.runs[1:] != found.runs[:-1]
        found = found[np.append(True, other | (found.ranks[1:] != found.ranks[:-1]) | (found.late[1:] != found.late[:-1]))[: len(found.runs)]]
        return found, np.append(True, found.runs[1:] != found.runs[:-1])[: len(found.runs)]

    def packed(self, number: np.ndarray, known: bool) -> Iterator[dict]:
        """A row for each number, with its places."""
        order = np.argsort(number, kind="stable")
        cuts = np.append(np.flatnonzero(np.diff(number[order], prepend=-1)), len(order))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = self[order[a:b]]
            yield {
                "number": int(number[order[a]]),
                "known": known,
                "runs": pack_planes(part.runs),
                "late": part.late.astype(np.uint8).tobytes(),
                "ranks": pack_planes(part.ranks),
            }

    @classmethod
    def unpacked(cls, rows: pa.Table) -> Places:
        runs, late, ranks = ([v.as_py() for v in rows[c]] for c in ("runs", "late", "ranks"))
        return cls(
            np.concatenate([np.zeros(0, np.uint64), *map(unpack_planes, runs)]),
            np.frombuffer(b"".join(late), np.uint8).astype(np.uint64),
            np.concatenate([np.zeros(0, np.uint64), *map(unpack_planes, ranks)]),
        )


_PLACES = pa.schema([("number", pa.int64()), ("known", pa.bool_()), ("runs", pa.binary()), ("late", pa.binary()), ("ranks", pa.binary())])
_PLACES_DDL = "number long, known boolean, runs binary, late binary, ranks binary"


def _dealt(values: np.ndarray, shares: int) -> np.ndarray:
    """Deals numbers evenly over so many shares."""
    for shift in _XORSHIFT:
        values = values ^ (values << np.uint64(shift) if shift > 0 else values >> np.uint64(-shift))
    return ((values >> np.uint64(1)) % np.uint64(shares)).astype(np.int64)


def _dealt_column(value: Column, shares: int) -> Column:
    """The same for a column of signed numbers that ``_numbers`` makes unsigned."""
    value = value.bitwiseXOR(F.lit(-(1 << 63)))
    for shift in _XORSHIFT:
        value = value.bitwiseXOR(F.shiftleft(value, shift) if shift > 0 else F.shiftrightunsigned(value, -shift))
    return F.shiftrightunsigned(value, 1) % shares


def _later_places(given: DataFrame, runs_of, buckets: int, shares: int) -> DataFrame:
    """Every place of a run but the first, packed by the share of its document.

    Of a run that several documents of a batch have, only the first goes on to be compared
    with those of other batches; the others are known to be later.  So a run that very many
    documents have costs no task more than one place for each batch."""

    def sent(places: Places) -> pa.Table:
        found, first = places.in_order()
        rows = [*found[first].packed(_dealt(found.runs[first], buckets), False)]
        rows += found[~first].packed(_dealt(found.ranks[~first], buckets), True)
        return pa.Table.from_pylist(rows, _PLACES)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in in_pieces(batches):
            _, _, runs = runs_of(batch.column(2))
            late, ranks = np.array(batch.column(0), np.uint64), _numbers(batch.column(1))
            held.append(Places(runs.hashes, late[runs.text], ranks[runs.text]))
            size += len(runs.hashes)
            if size >= _BATCH_RUNS:
                yield from sent(_joined(held)).to_batches()
                held, size = [], 0
        if size:
            yield from sent(_joined(held)).to_batches()

    def compared(rows: pa.Table) -> pa.Table:
        known = rows.filter(rows["known"])
        places, first = Places.unpacked(rows.filter(pc.invert(rows["known"]))).in_order()
        later = _joined([places[~first], Places.unpacked(known)])
        return pa.Table.from_pylist(list(later.packed(_dealt(later.ranks, shares), True)), _PLACES)

    places = given.select("late", "rank", "text").mapInArrow(found, _PLACES_DDL)
    return places.groupBy("number").applyInArrow(compared, _PLACES_DDL)


def _joined(places: list[Places]) -> Places:
    return Places(*(np.concatenate([getattr(p, name) for p in places]) for name in ("runs", "late", "ranks")))


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Whole numbers as unsigned ones in the same order."""
    return np.array(column, np.int64).view(np.uint64) ^ np.uint64(1 << 63)


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _gone(runs: Runs, places: Places, later: Places, text_hashes: np.ndarray, offsets: np.ndarray, sentences: int) -> np.ndarray:
    """Which sentences of a share of documents are in a run that is not the first of its kind."""
    keys = places.keys()
    cut = np.isin(keys, later.keys())
    # A run may come twice in one document, or in several with one id: the first one stays,
    # and so does the same one of an equal text.
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = order[(np.append(same, False) | np.append(False, same))[: len(order)]]
    again = again[np.lexsort((offsets[again], text_hashes[again], keys[again]))]
    if len(again):
        begins = np.append(True, keys[again][1:] != keys[again][:-1])
        head = again[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
        cut[again] |= (offsets[again] != offsets[head]) | (text_hashes[again] != text_hashes[head])
    covers = np.zeros(sentences + 1, np.int64)
    np.add.at(covers, runs.first[cut], 1)
    np.add.at(covers, runs.last[cut], -1)
    return np.cumsum(covers)[:-1] > 0


def remove_repeated_spans(
    docs: DataFrame,
    sentences: int = RUN_SENTENCES,
    least_words: int = RUN_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents with repeated passages cut out of their text.

    All columns stay; n_sentences and n_removed, the sentences before and those
    cut, are added (replacing columns called so).  What is left of a text keeps its
    white space.  A document of which nothing is left has an empty text; null texts
    and texts too short for a run stay as they are.  Documents rank by id, null last, then
    by a hash of their text (ids that are not whole numbers by their hash); rows that agree
    in both are one document to this operator and come out alike.  A text of any length is
    worked on as a whole, by one task.
    """
    others = [c for c in docs.columns if c not in (text, "n_sentences", "n_removed")]
    text_hash = F.xxhash64(docs[text].cast("string"))
    whole = isinstance(docs.schema[doc_id].dataType, T.IntegralType)
    given = docs.select(
        docs[doc_id].isNull().cast("long").alias("late"),
        F.coalesce(docs[doc_id].cast("long") if whole else F.xxhash64(docs[doc_id]), text_hash).alias("rank"),
        text_hash.alias("text_hash"),
        text_bytes(docs, text).alias("text"),
        F.struct(*(docs[c] for c in others)).alias("others"),
    )
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, shares = parts_for(size, _BUCKET_BYTES), parts_for(size, _SHARE_BYTES)

    def runs_of(texts: pa.Array) -> tuple[Words, np.ndarray, Runs]:
        words = split_words(texts)
        hashes = words.hashes(lower=True)
        starts = sentence_starts(words, hashes)
        return words, starts, sentence_runs(words, hashes, starts, sentences, least_words)

    def cut(docs: pa.Table, later: pa.Table) -> pa.Table:
        late, ranks, text_hashes = np.array(docs["late"], np.uint64), _numbers(docs["rank"]), np.array(docs["text_hash"])
        words, starts, runs = runs_of(_one_array(docs["text"]))
        bounds = np.searchsorted(starts, words.bounds)
        places = Places(runs.hashes, late[runs.text], ranks[runs.text])
        gone = _gone(runs, places, Places.unpacked(later), text_hashes[runs.text], runs.first - bounds[runs.text], len(starts))
        removed = np.diff(np.append(0, np.cumsum(gone))[bounds])
        kept = []
        for i, value in enumerate(docs["text"].to_pylist()):
            if removed[i]:
                a, b = bounds[i], bounds[i + 1]
                edges = np.append(words.starts[starts[a:b]] - words.text_bounds[i], len(value))
                head = b"" if removed[i] == b - a else value[: edges[0]]
                value = head + b"".join(value[edges[k] : edges[k + 1]] for k in np.flatnonzero(~gone[a:b]))
            kept.append(None if value is None else value.decode("utf-8", "replace"))
        return pa.table({"text": pa.array(kept, pa.string()), "n_sentences": np.diff(bounds), "n_removed": removed, "others": docs["others"]})

    later = _later_places(given, runs_of, buckets, shares)
    dealt = given.withColumn("number", _dealt_column(F.col("rank"), shares))
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_sentences", T.LongType()), T.StructField("n_removed", T.LongType()), given.schema["others"]])
    clean = dealt.groupBy("number").cogroup(later.groupBy("number")).applyInArrow(cut, schema)
    columns = [F.col("text").alias(text) if c == text else F.col("others")[c].alias(c) for c in docs.columns if c not in ("n_sentences", "n_removed")]
    return clean.select(*columns, "n_sentences", "n_removed")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out, and without those of which nothing
    is left.  A column ``n_chars`` is brought up to date."""
    clean = remove_repeated_spans(docs, doc_id=doc_id, text=text).where("n_removed = 0 or n_removed < n_sentences")
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length(text).cast(docs.schema["n_chars"].dataType), F.col("n_chars")))
    return clean.select(*docs.columns)
