"""Token ids as binary shard files with constant-time access by document key.

A shard file holds, one after the other:

* the ids of its documents, little-endian, 2 bytes each if the vocabulary
  allows it, else 4;
* ``bounds``: where each document's ids begin, and the end of the last;
* ``keys`` and ``has_key``: the documents' ids in ascending order, nulls first;
* an index of the distinct keys: a minimal perfect hash (``shifts``) that maps
  each to a slot of its own, and per slot a ``prints`` fingerprint of its key
  and the number of its first document (``firsts``);
* a JSON footer with the place and type of each of these, its length in 8 bytes
  and the magic text.

To look a key up, a reader hashes it, reads one shift, one fingerprint and one
document number, and then that document's ids; no list of keys is searched.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.documents import text_bytes
from orderscope.llm.tokens import WordEncoder, check_splits_words, load_tokenizer
from orderscope.llm.words import in_pieces, mix64

MAGIC = b"TOKSHARD"
SHARD_IDS = 1 << 24
_BUCKET_KEYS = 4


def _hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each key: for the bucket and fingerprint, and for the slot."""
    first = mix64(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return first, mix64(first ^ np.uint64(0xD6E8FEB86659FD93))


def _slots(slot_hashes: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    """The slots of keys under their buckets' shifts; a negative shift names the slot itself."""
    # All bits have to change with the shift, or some buckets would never fit a small shard.
    mixed = mix64(slot_hashes + shifts.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.where(shifts < 0, -shifts - 1, (mixed % np.uint64(n)).astype(np.int64))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shifts per bucket and the slot of each of the distinct ``keys``.

    Hash and displace: buckets of about four keys, largest first, try shifts
    until all their keys fall on free slots; buckets of one key take what is left.
    All buckets of one size try at once, and of two that want the same slot one waits.
    """
    n = len(keys)
    buckets = n // _BUCKET_KEYS + 1
    first, second = _hashes(keys)
    bucket = (first % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    begins = np.cumsum(sizes) - sizes
    shifts, slots, taken = np.zeros(buckets, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
    for size in range(int(sizes.max(initial=0)), 1, -1):
        waiting = np.flatnonzero(sizes == size)
        members = order[begins[waiting][:, None] + np.arange(size)]
        while len(waiting):
            # The fewer buckets are left, the more shifts each of them tries in one go.
            tries = max(1, 8192 // members.size)
            tried = shifts[waiting][:, None, None] + np.arange(tries)[:, None]
            wanted = _slots(second[members][:, None], tried, n)
            ordered = np.sort(wanted, axis=2)
            free = ~taken[wanted].any(axis=2) & (ordered[..., 1:] != ordered[..., :-1]).all(axis=2)
            pick = np.where(free.any(axis=1), free.argmax(axis=1), tries)
            shifts[waiting] += pick
            able = np.flatnonzero(pick < tries)
            wanted = wanted[able, pick[able]]
            _, at = np.unique(wanted, return_index=True)
            alone = np.zeros(wanted.size, bool)
            alone[at] = True
            fits = alone.reshape(wanted.shape).all(axis=1)
            taken[wanted[fits]] = True
            slots[members[able[fits]]] = wanted[fits]
            left = np.ones(len(waiting), bool)
            left[able[fits]] = False
            waiting, members = waiting[left], members[left]
    single = np.flatnonzero(sizes == 1)
    free = np.flatnonzero(~taken)[: len(single)]
    shifts[single], slots[order[begins[single]]] = -free - 1, free
    return shifts, slots


def shard_bytes(keys: list[int | None], documents: list[np.ndarray], width: int) -> list[bytes]:
    """A shard file's parts for documents in ascending order of their keys."""
    has_key = np.array([k is not None for k in keys], np.uint8)
    values = np.array([k or 0 for k in keys], np.int64)
    known = np.flatnonzero(has_key)
    distinct, at = np.unique(values[known], return_index=True)
    shifts, slots = perfect_hash(distinct)
    prints, firsts = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
    prints[slots] = (_hashes(distinct)[0] >> np.uint64(32)).astype(np.uint32)
    firsts[slots] = known[at]
    ids = np.concatenate([*documents, np.zeros(0, np.uint32)]).astype(f"<u{width}")
    bounds = np.concatenate([[0], np.cumsum([len(d) for d in documents], dtype=np.int64)])
    arrays = {"ids": ids, "bounds": bounds, "keys": values, "has_key": has_key, "shifts": shifts, "prints": prints, "firsts": firsts}
    footer, parts, place = {}, [], 0
    for name, array in arrays.items():
        array = array.astype(array.dtype.newbyteorder("<"))
        footer[name] = [place, len(array), array.dtype.str]
        parts.append(array.tobytes())
        place += array.nbytes
    text = json.dumps(footer).encode()
    return [*parts, text, len(text).to_bytes(8, "little"), MAGIC]


class TokenShard:
    """Reads one shard file, of any file system that pyarrow knows."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        length = int.from_bytes(tail[:8], "little")
        self.parts = json.loads(self.file.read_at(length, size - 16 - length))

    def read(self, name: str, first: int = 0, last: int | None = None) -> np.ndarray:
        place, n, kind = self.parts[name]
        last = n if last is None else last
        width = np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at((last - first) * width, place + first * width), kind)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the (first) document with each key, or -1: by slot and fingerprint."""
        if "index" not in self.__dict__:
            self.index = [self.read(name) for name in ("shifts", "prints", "firsts", "keys")]
        shifts, prints, firsts, stored = self.index
        if not len(firsts):
            return np.full(len(keys), -1)
        first, second = _hashes(keys)
        slots = _slots(second, shifts[(first % np.uint64(len(shifts))).astype(np.int64)], len(firsts))
        found = firsts[slots]
        return np.where((prints[slots] == first >> np.uint64(32)) & (stored[found] == keys), found, -1)

    def lookup(self, key: int) -> np.ndarray | None:
        """The ids of the (first) document with this key, or None.

        Reads one entry of each table, not the tables."""
        n = self.parts["firsts"][1]
        if not n:
            return None
        first, second = _hashes(np.array([key], np.int64))
        bucket = int(first[0] % np.uint64(self.parts["shifts"][1]))
        slot = int(_slots(second, self.read("shifts", bucket, bucket + 1), n)[0])
        if self.read("prints", slot, slot + 1)[0] != first[0] >> np.uint64(32):
            return None
        document = int(self.read("firsts", slot, slot + 1)[0])
        if int(self.read("keys", document, document + 1)[0]) != key:
            return None
        a, b = self.read("bounds", document, document + 2).tolist()
        return self.read("ids", a, b)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_ids: int = SHARD_IDS,
) -> DataFrame:
    """Encodes every document, appends ``end_id`` and writes shards to ``folder``.

    Documents are ranged over the tasks by id, so shards follow one another in
    ascending order; a task starts another shard after ``shard_ids`` ids.  Null
    ids come first; rows with equal ids lie side by side, and a lookup finds the
    first.  A null text is the end id alone.  Returns the list of shards, also
    kept in ``folder``/shards: part, number, path, documents, tokens.

    Each attempt of a task writes files under names of its own and only those of
    the attempts that ended well are listed, so lost executors do no harm.
    """
    check_splits_words(tokenizer_json)
    width = 2 if load_tokenizer(tokenizer_json).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.of_worker(tokenizer_json), TaskContext.get().partitionId()
        keys, documents, size, written = [], [], 0, 0

        def flushed() -> pa.RecordBatch:
            path = f"{folder}/{part:07d}-{written:05d}-{uuid.uuid4().hex}.tokens"
            system, place = fs.FileSystem.from_uri(path)
            with system.open_output_stream(place) as out:
                for piece in shard_bytes(keys, documents, width):
                    out.write(piece)
            values = [part, written, path, len(keys), size]
            return pa.RecordBatch.from_pylist([dict(zip(SHARDS.names, values, strict=True))], pa.schema(
                [("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]
            ))

        for batch in in_pieces(batches, rows=200):
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                keys.append(key)
                documents.append(ids.astype(f"<u{width}"))
                size += len(ids)
                if size >= shard_ids:
                    yield flushed()
                    keys, documents, size, written = [], [], 0, written + 1
        if keys:
            yield flushed()

    spark = docs.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop)
    given = docs.select(docs[doc_id].cast("long").alias("doc_id"), text_bytes(docs, text).alias("text"))
    ranged = given.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ranged.mapInArrow(write, SHARDS).write.parquet(f"{folder}/shards")
    return spark.read.schema(SHARDS).parquet(f"{folder}/shards")


SHARDS = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("documents", T.LongType()),
        T.StructField("tokens", T.LongType()),
    ]
)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the shards back: per document doc_id, start (the ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit).

    Every key is looked up in its shard's index.  Documents without a key, and all but the
    first with the same one, are read from where they stand."""
    shards = spark.read.schema(SHARDS).parquet(f"{folder}/shards")
    # One small row for each shard of millions of ids, so one task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(row["path"])
                bounds, has_key, keys = shard.read("bounds"), shard.read("has_key") == 1, shard.read("keys")
                again = np.append(False, keys[1:] == keys[:-1]) & np.append(False, has_key[:-1])
                places = np.where(has_key & ~again[: len(keys)], shard.find(keys), np.arange(len(keys)))
                if (places < 0).any():
                    raise ValueError(f"{row['path']} does not find a key of its own")
                first, last = bounds[places], bounds[places + 1]
                step = 1000
                for a in range(0, len(keys), step):
                    begins, ends = first[a : a + step], last[a : a + step]
                    origin = int(begins.min())
                    ids = shard.read("ids", origin, int(ends.max())).astype("<u4")
                    pieces = [ids[i:j].tobytes() for i, j in zip(begins - origin, ends - origin, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[a : a + step], mask=~has_key[a : a + step]), pa.array(row["start"] + begins), pa.array(ends - begins), pa.array(pieces, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    spread = placed.repartition(spark.sparkContext.defaultParallelism * 2, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
