"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

All links are found, without comparing all pairs:

1. A shingle that only one distinct text has cannot be shared, so a text with too
   few shared shingles has no link.  One shuffle of packed shingle hashes finds
   the shared ones; texts of which enough is shared go on, with those shingles.
2. Similar texts are put into groups: texts that share a token are compared with a
   few of them, and verified links are merged.
3. A matrix of tokens and groups holds the union of each group's tokens, with the
   most that a member can share from that token on and the bits that its members' tokens
   fall on.  It bounds the overlap of a text with a group; only groups whose bound
   suffices are opened, and the same bits rule out most members before texts are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.components import connected_components
from orderscope.llm.documents import parts_for, stored, text_bytes
from orderscope.llm.words import Words, in_pieces, mix64, pack_planes, split_words, unpack_planes

SHINGLE_WORDS = 5
PERCENT = 75
HEADS = 4
_BATCH_TOKENS = 1_000_000
_MARKS = 8  # longs
_CELLS = 1 << 20  # in which tokens are counted
_SLICE = 1 << 10
# A text's name: 12 bytes of a digest, then the number of its shingles.
_SET = np.dtype([("head", "<u8"), ("tail", "<u4"), ("n", "<u4")])
_MANY = np.zeros(1, _SET)  # stands for "more than one text"


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``width`` words, sorted; a
    shorter text is one run."""
    hashes = words.hashes(lower=True)
    n = max(0, len(hashes) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs = mix64(runs + hashes[k : k + n])
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mix64(whole + h)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _set_id(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens, digest_size=12).digest() + len(tokens).to_bytes(4, "little")


_PACKED = "bucket long, known boolean, tokens binary, owners binary, sets binary"


def _packed(bucket: np.ndarray, known: bool, tokens: np.ndarray, owners: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
    """One row for each bucket: its tokens and which of the texts ``ids`` each is in."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(bucket[order]) > 0)), len(order)) if len(order) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        at = order[a:b]
        used, local = np.unique(owners[at], return_inverse=True)
        local = local.astype("<u2" if len(used) < 1 << 16 else "<u4")
        yield int(bucket[at[0]]), known, pack_planes(tokens[at]), local.tobytes(), ids[used].tobytes()


def _bucket_of_set(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (ids["head"] % np.uint64(buckets)).astype(np.int64)


def _packed_sets(sets: dict[bytes, np.ndarray], buckets: int) -> Iterator[tuple]:
    """Tokens with the texts they are in, packed by bucket.

    Tokens of one text go to a bucket by token.  For tokens that several of these
    texts have, the bucket only learns that, however many texts there are; they go to
    their texts' own buckets as known to be shared.
    """
    ids = np.append(np.frombuffer(b"".join(sets), _SET), _MANY)
    tokens = np.concatenate(list(sets.values()))
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(t) for t in sets.values()])
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    same = tokens[1:] == tokens[:-1]
    shared = np.append(same, False) | np.append(False, same)
    first = shared & np.append(True, ~same)
    sent = ~shared | first
    by_token = ((tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    yield from _packed(by_token[sent], False, tokens[sent], np.where(first, len(sets), owners)[sent], ids)
    yield from _packed(_bucket_of_set(ids, buckets)[owners[shared]], True, tokens[shared], owners[shared], ids)


def _unpacked(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (token, text) of a bucket in ascending order, whether each is known to
    be shared, and the texts' ids."""
    sizes = [len(v) // 8 for v in bucket["tokens"].to_numpy()]
    cuts = np.cumsum([0, *sizes])
    tokens, owners = np.empty(cuts[-1], np.uint64), np.empty(cuts[-1], np.uint32)
    sets = np.frombuffer(b"".join(bucket["sets"].to_numpy()), _SET)
    names, number = np.unique(sets, return_inverse=True)
    n = 0
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        tokens[a:b] = unpack_planes(bucket["tokens"][k].as_py())
        local = bucket["owners"][k].as_py()
        owners[a:b] = number[n + np.frombuffer(local, "<u2" if len(local) == 2 * (b - a) else "<u4").astype(np.int64)]
        n += len(bucket["sets"][k].as_py()) // _SET.itemsize
    known = np.repeat(bucket["known"].to_numpy(), sizes)
    order = np.lexsort((owners, tokens))
    tokens, owners, known = tokens[order], owners[order], known[order]
    new = np.append(True, (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1]))
    return tokens[new], owners[new], known[new], names


def _table(rows: Iterator[tuple]) -> pa.Table:
    kinds = [("bucket", pa.int64()), ("known", pa.bool_()), ("tokens", pa.binary()), ("owners", pa.binary()), ("sets", pa.binary())]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds, strict=True)], [name for name, _ in kinds])


def _shared_tokens(bucket: pa.Table, buckets: int) -> pa.Table:
    """Of the tokens of a bucket, those in more than one text, packed for their texts' buckets."""
    t, o, known, ids = _unpacked(bucket)
    same = t[1:] == t[:-1]
    many = ids == _MANY
    found = (known | np.append(same, False) | np.append(False, same)) & ~many[o]
    return _table(_packed(_bucket_of_set(ids, buckets)[o[found]], True, t[found], o[found], ids))


def _texts_sharing(bucket: pa.Table, percent: int) -> pa.Table:
    """The texts of a bucket of which at least ``percent`` percent of the tokens are shared."""
    t, o, _, ids = _unpacked(bucket)
    order = np.argsort(o, kind="stable")
    cuts = np.searchsorted(o[order], np.arange(len(ids) + 1))
    n = ids["n"].astype(np.int64)
    enough = np.flatnonzero(np.diff(cuts) * 100 >= n * percent)
    tokens = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(t[order].view(np.int64))).take(pa.array(enough))
    return pa.table({"set_id": pa.array([i.tobytes() for i in ids[enough]], pa.binary()), "n": pa.array(n[enough], pa.int64()), "tokens": tokens})


def _similar(a: str, b: str, percent: int) -> Column:
    """Whether rows with the structs ``a`` and ``b`` (n, tokens) are similar enough."""
    common = F.size(F.array_intersect(f"{a}.tokens", f"{b}.tokens"))
    return common * 100 >= (F.col(f"{a}.n") + F.col(f"{b}.n") - common) * percent


def _token_counts(texts: DataFrame) -> np.ndarray:
    """How often tokens occur, as a power of two, for each of a fixed number of cells that they fall on."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy() & (_CELLS - 1), minlength=_CELLS)
        slices = [part.astype("<u4").tobytes() for part in counts.reshape(-1, _SLICE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array(slices)], ["slice", "counts"])

    def added(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), "<u4").astype(np.int64) for v in rows["counts"])
        return pa.table({"slice": rows["slice"][:1], "counts": [np.log2(total + 1).astype(np.uint8).tobytes()]})

    slices = texts.select("tokens").mapInArrow(counted, "slice int, counts binary").groupBy("slice").applyInArrow(added, "slice int, counts binary")
    return np.frombuffer(b"".join(r["counts"] for r in slices.orderBy("slice").collect()), np.uint8)


def _first_tokens(texts: DataFrame, percent: int) -> DataFrame:
    """The tokens of each text by which all similar texts can be found.

    In an order of tokens that all texts share, two similar texts have a token in
    common among the first ones of both, as many as can be missing and one more.
    Tokens of one text alone come first in that order, then the shared ones, rare ones
    before those that very many texts have, such as a template's.
    ``left`` is the number of tokens from this one on.
    """
    counts = _token_counts(texts)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, n, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                found = tokens.values.to_numpy()
                spare = len(found) - -(-n * percent // 100) + 1
                order = np.lexsort((found, counts[found & (_CELLS - 1)]))[:spare]
                rows.append((np.full(spare, node), np.full(spare, n), found[order], len(found) - np.arange(spare)))
            columns = [pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(columns, ["node", "n", "token", "left"])

    return texts.select("node", "n", "tokens").mapInArrow(chosen, "node long, n long, token long, left long")


def _can_be_similar(percent: int) -> str:
    """If the first common token of two texts (n, left) and (m, rest) is this one, they
    have at most the fewer of the tokens left in common."""
    return f"least(left, rest) * {100 + percent} >= (n + m) * {percent}"


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of pairs (node, mate), the links."""
    full = texts.select("node", F.struct("n", "tokens").alias("x"))
    both = pairs.join(full, "node").join(full.select(F.col("node").alias("mate"), F.col("x").alias("y")), "mate")
    return both.where(_similar("x", "y", percent)).select(F.col("node").alias("a"), F.col("mate").alias("b"))


def _links_to_heads(firsts: DataFrame, texts: DataFrame, percent: int, heads: int) -> DataFrame:
    """Links of texts to those that rank first among the texts with one of their tokens,
    in each of a few pseudorandom rankings."""
    row = F.struct(F.col("node").alias("mate"), F.col("n").alias("m"), F.col("left").alias("rest"))
    chosen = [F.min_by(row, F.xxhash64("node", F.lit(seed))) for seed in range(heads)]
    best = firsts.groupBy("token").agg(F.array_distinct(F.array(*chosen)).alias("heads"), F.count("*").alias("size"))
    best = best.where("size > 1").select("token", F.inline("heads"))
    near = firsts.join(best, "token").where("node <> mate").where(_can_be_similar(percent))
    return _verified(near.select("node", "mate").distinct(), texts, percent)


def _marks(texts: DataFrame) -> DataFrame:
    """512 bits of each text: whether an odd number of its tokens falls on the bit.

    Two texts differ in at least as many tokens as bits."""
    token = "if((token & 7) = {0}, shiftleft(1L, int(shiftright(token, 3) & 63)), 0L)"
    bits = [F.expr(f"bit_xor({token.format(i)})").alias(f"m{i}") for i in range(_MARKS)]
    return texts.select("node", F.explode("tokens").alias("token")).groupBy("node").agg(F.struct(*bits).alias("marks"))


def _marks_allow(percent: int) -> str:
    """Whether a text (n, alone, marks) can be similar to one of some texts: ``longest`` is
    their largest n, ``apart`` their fewest tokens of one text alone, ``every`` and ``some``
    the bits that all of them and any of them have."""
    bits = " + ".join(f"bit_count((marks.m{i} & ~some.m{i}) | (~marks.m{i} & every.m{i}))" for i in range(_MARKS))
    return f"(alone + apart + {bits}) * {100 + percent} <= (n + longest) * {100 - percent}"


def _links_between_groups(firsts: DataFrame, texts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All links between texts of different groups."""
    grouped = firsts.join(groups.select("node", F.col("root").alias("g")), "node", "left").withColumn("g", F.coalesce("g", "node"))
    across = grouped.groupBy("token").agg(F.min("g").alias("lo"), F.max("g").alias("hi")).where("lo <> hi").select("token")
    alone = texts.select("node", (F.col("n") - F.size("tokens")).alias("alone"))
    met = stored(grouped.join(across, "token").join(alone.join(_marks(texts), "node"), "node"), "tokens_between_groups")
    every = F.struct(*(F.bit_and(f"marks.m{i}").alias(f"m{i}") for i in range(_MARKS)))
    some = F.struct(*(F.bit_or(f"marks.m{i}").alias(f"m{i}") for i in range(_MARKS)))
    matrix = met.groupBy("token", F.col("g").alias("other")).agg(
        F.max("left").alias("rest"), F.min("n").alias("m"), F.max("n").alias("longest"),
        F.min("alone").alias("apart"), every.alias("every"), some.alias("some"),
    )
    can_be_similar = f"{_can_be_similar(percent)} and {_marks_allow(percent)}"
    qualified = met.join(matrix, "token").where("g < other").where(can_be_similar)
    opened = qualified.select("token", "node", "n", "left", "alone", "marks", "other")
    members = met.select(
        "token", F.col("g").alias("other"), F.col("node").alias("mate"), F.col("n").alias("m"), F.col("n").alias("longest"),
        F.col("left").alias("rest"), F.col("alone").alias("apart"), F.col("marks").alias("every"), F.col("marks").alias("some"),
    )
    near = opened.join(members, ["token", "other"]).where(can_be_similar)
    return _verified(near.select("node", "mate").distinct(), texts, percent)


def near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    heads: int = HEADS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id that
    links lead to.

    Two documents link if their sets of ``width``-word shingles (A-Z in lower case)
    have a Jaccard similarity of at least ``percent`` percent.  Every input row gives
    one row.  A text with fewer words is one shingle; a null or blank text has none
    and links with nothing.  Rows with equal texts always link; a null id counts as
    larger than all others.
    """
    given = docs.select(docs[doc_id].alias("doc_id"), text_bytes(docs, text).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            sets = shingle_sets(split_words(batch.column(1)), width)
            ids = pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, ids], ["doc_id", "n_shingles", "set_id"])

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType())]
    described_docs = stored(given.mapInArrow(described, T.StructType([given.schema["doc_id"], *fields])), "shingle_sets")
    buckets = parts_for(described_docs.agg(F.sum("n_shingles")).first()[0] or 0, _BATCH_TOKENS)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[bytes, np.ndarray] = {}
        size = 0

        for batch in in_pieces(batches):
            for found in shingle_sets(split_words(batch.column(0)), width):
                if len(found) and (name := _set_id(found)) not in sets:
                    sets[name] = found
                    size += len(found)
                if size >= _BATCH_TOKENS:
                    yield from _table(_packed_sets(sets, buckets)).to_batches()
                    sets, size = {}, 0
        if sets:
            yield from _table(_packed_sets(sets, buckets)).to_batches()

    tokens = given.select("text").mapInArrow(packed, _PACKED)
    shared = tokens.groupBy("bucket").applyInArrow(lambda bucket: _shared_tokens(bucket, buckets), _PACKED)
    texts = shared.groupBy("bucket").applyInArrow(lambda b: _texts_sharing(b, percent), "set_id binary, n long, tokens array<long>")
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "similar_texts")

    firsts = stored(_first_tokens(texts, percent), "first_tokens")
    groups = connected_components(_links_to_heads(firsts, texts, percent, heads))
    between = _links_between_groups(firsts, texts, groups, percent)
    roots = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(between))

    grouped = texts.select("set_id", "node").join(roots, "node", "left").select("set_id", F.coalesce("root", "node").alias("root"))
    copies = described_docs.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
    placed = copies.join(grouped, "set_id", "left")
    least = stored(placed.where("root is not null").groupBy("root").agg(F.min("first").alias("least")), "least_ids")
    # Only texts with company; stored, so that the join can split a text of very many copies.
    company = placed.join(least, "root", "left").where("size > 1 or root is not null")
    company = stored(company.select("set_id", F.coalesce("least", "first").alias("least")), "grouped_texts")
    named = described_docs.join(company, "set_id", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id.

    Of rows with the same id one stays.  Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicates(docs, doc_id=doc_id, text=text)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(kept, doc_id, "left_semi").dropDuplicates([doc_id]).union(docs.where(docs[doc_id].isNull()))
