"""Exact token counts of documents of any length.

A tokenizer needs memory for every token of the text it is given, so a huge
document is encoded in overlapping chunks.  Neighbouring chunks are joined at a
place in their overlap where both encodings start a token right after white
space.  The pre-tokenizer never joins characters across white space, so what
lies before such a place encodes alike whatever follows, and what lies after it
whatever precedes: the counts on both sides add up to the count of the whole.
If an overlap holds no such place (one endless word), it is widened until it
does or reaches the end of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.documents import text_bytes
from orderscope.llm.tokens import WordEncoder, check_splits_words, load_tokenizer

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256


def _word_starts(text: str, origin: int, encoding) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the document where a token starts right after white space,
    and the number of tokens of this encoding before each."""
    offsets = encoding.offsets
    found = [
        (origin + a, i)
        for i, (a, b) in enumerate(offsets)
        if 0 < a < b and text[a - 1] in "\t\n\x0b\f\r " and (i == 0 or offsets[i - 1][1] <= a)
    ]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def count_in_chunks(text: str, tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, encoding at most about ``chunk``
    characters at once unless a word is longer than that."""

    def encoded(a: int, b: int):
        piece = text[a:b]
        encoding = tokenizer.encode(piece, add_special_tokens=False)
        return encoding, *_word_starts(piece, a, encoding)

    if not 0 < overlap < chunk:
        raise ValueError("the overlap must be shorter than a chunk")
    total, end = 0, min(chunk, len(text))
    here, places, before = encoded(0, end)
    skipped = 0  # tokens of this chunk that the one before has counted
    begin = 0
    while end < len(text):
        width = overlap
        while True:
            start = max(begin, end - width)
            next_end = min(len(text), start + max(chunk, 2 * width))
            following, next_places, next_before = encoded(start, next_end)
            common, i, j = np.intersect1d(places, next_places, assume_unique=True, return_indices=True)
            usable = np.flatnonzero((common < end) & (before[i] >= skipped))
            if len(usable) or start == begin:
                break
            width *= 4
        if len(usable):
            at = usable[len(usable) // 2]
            total += int(before[i[at]]) - skipped
            skipped = int(next_before[j[at]])
        # Without a common place the new chunk begins where this one did and takes its part over.
        here, places, before, begin, end = following, next_places, next_before, start, next_end
    return total + len(here.ids) - skipped


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    limit: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Per document: its id, n_bytes (UTF-8), n_tokens and over_limit.

    One row for every input row, repeated rows and null ids included.  A null
    text counts as empty.  Special tokens written out in a text count as the
    library's default has it, as one token.  Other columns are ignored.
    """
    check_splits_words(tokenizer_json)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, encoder = load_tokenizer(tokenizer_json), WordEncoder.of_worker(tokenizer_json)
        for batch in batches:
            counts = []
            for value in batch.column(1):
                body = value.as_py() or b""
                if len(body) > chunk_chars:
                    counts.append(count_in_chunks(body.decode("utf-8", "replace"), tokenizer, chunk_chars, overlap_chars))
                else:
                    counts.append(encoder.count(body))
            n = pa.array(counts, pa.int64())
            sizes = compute.fill_null(compute.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, n], ["doc_id", "n_bytes", "n_tokens"])

    given = docs.select(docs[doc_id].alias("doc_id"), text_bytes(docs, text).alias("text"))
    schema = T.StructType([given.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return given.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)
