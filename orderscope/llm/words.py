"""Words of Arrow text columns as arrays, without a Python object per word.

A word is a longest run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return), which for UTF-8 text is the
same as a match of ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEGMENT_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``, the texts laid end to end.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, lower: bool) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` ignores the case of A-Z.

        Works on about a megabyte at a time: a word's hash is its share of a
        running polynomial sum, moved back to position zero.
        """
        value = _BYTE_VALUE_LOWER if lower else _BYTE_VALUE
        out = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(out):
            origin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, origin + _SEGMENT_BYTES, "right")))
            size = int(self.ends[last - 1] - origin)
            power, inverse = powers(size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(value[self.data[origin : origin + size]] * power[:size], out=sums[1:])
            a, b = self.starts[first:last] - origin, self.ends[first:last] - origin
            out[first:last] = (sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)
            first = last
        return mix64(out)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of a fixed odd number, and of its inverse modulo 2**64."""
    cache = worker_cache()
    if len(cache.get("powers", ((), ()))[0]) < size:
        n = max(size, _SEGMENT_BYTES)
        steps = np.full((2, n), [[_BASE], [_BASE_INVERSE]], np.uint64)
        steps[:, 0] = 1
        cache["powers"] = tuple(np.multiply.accumulate(steps, axis=1))
    return cache["powers"]


def split_words(texts: pa.Array) -> Words:
    """Finds the words of a string or binary array; a null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) and texts.buffers()[2] is not None:
        data = np.frombuffer(texts.buffers()[2], np.uint8)[cuts[0] : cuts[-1]]
    else:
        data = np.zeros(0, np.uint8)
    cuts = cuts - cuts[0] if len(cuts) else np.zeros(1, np.int64)
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=solid[1:-1])
    seam = np.zeros(len(data) + 1, bool)
    seam[cuts] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | seam[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | seam[1:])) + 1
    return Words(data, cuts, np.searchsorted(starts, cuts), starts, ends)


def pack_planes(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers byte plane by byte plane: planes of alike bytes compress to almost nothing."""
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to bound the memory of array work on texts."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def worker_cache() -> dict:
    """A dict that lives as long as the Python worker, across its tasks."""
    name = "_orderscope_worker_cache"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__
