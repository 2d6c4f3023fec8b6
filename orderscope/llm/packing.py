"""Packing documents into training sequences of bounded length.

Documents longer than a sequence are cut into full sequences and a rest.  Rests
and shorter documents are packed by best-fit decreasing: from the longest to the
shortest, each goes into the open sequence with the least room that still holds
it.  Only ids, lengths and checksums are shuffled, never the tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.documents import parts_for, stored, text_bytes
from orderscope.llm.tokens import WordEncoder, check_splits_words
from orderscope.llm.words import in_pieces

# Pieces packed together by one task.  A group wastes at most about one sequence.
GROUP_PIECES = 100_000


class OpenSequences:
    """Open sequences by their remaining room, in a segment tree over the room.

    A node tells whether any open sequence has a room in its range, so the
    tightest fit is found in as many steps as the tree is deep.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node:
            self.open[node] += 1
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (sequence, room) with the least room >= size."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: go up until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.open[node] -= 1
            node >>= 1
        return self.by_room[room].pop(), room


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece (numbered from 0) and its offset there."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree, opened = OpenSequences(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        found = tree.take_tightest(size)
        if found is None:
            found = opened, capacity
            opened += 1
        sequence[i], room = found
        offset[i] = capacity - room
        if room > size:
            tree.add(found[0], room - size)
    return sequence, offset


def token_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's tokens with the end id, cut into pieces of ``capacity``:
    doc_id, piece, start, length, ids_crc32."""
    check_splits_words(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of_worker(tokenizer_json)
        for batch in in_pieces(batches, rows=200):
            rows, starts, lengths, sums = [], [], [], []
            for row, ids in enumerate(encoder.encode_all(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece))
            at = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array((at // capacity).astype(np.int32)),
                    pa.array(at),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    given = docs.select(docs[doc_id].alias("doc_id"), text_bytes(docs, text).alias("text"))
    fields = [T.StructField("piece", T.IntegerType())]
    fields += [T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32")]
    return given.mapInArrow(cut, T.StructType([given.schema["doc_id"], *fields]))


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 4096,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    The pieces of a sequence lie next to each other from offset 0 on.  Groups of
    about ``group_pieces`` pieces, dealt at random, are packed independently, so
    work and memory per task stay bounded.  A null or empty text is the end id
    alone.  Repeated rows and null ids are packed like any other.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, capacity, end_id, doc_id, text), "pieces")
    groups = parts_for(pieces.count(), group_pieces)

    def packed(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), capacity)
        number = group["pack_group"].to_numpy() + sequence * groups
        group = group.drop_columns("pack_group").append_column("sequence_id", pa.array(number))
        return group.append_column("offset", pa.array(offset))

    spread = F.xxhash64(F.monotonically_increasing_id())
    dealt = pieces.withColumn("pack_group", F.pmod(spread, F.lit(groups)))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.groupBy("pack_group").applyInArrow(packed, schema)
