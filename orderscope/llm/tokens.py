"""Token ids of texts through the ``tokenizers`` library.

The vocabularies handled here split a text at white space before anything else,
so the ids of a text are the ids of its white-space separated words in order.
``WordEncoder`` therefore sends each distinct word to the library once and
reuses its ids.  ``check_splits_words`` refuses other tokenizers.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Collection, Iterable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderscope.llm.words import worker_cache

_MOST_WORDS = 1 << 20

# A pattern of vocabularies that keeps letters, digits and other characters apart.
_KEEPS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_END_MARKS = b".,;:!?"
# U+00C0 to U+00FF without the signs for times and division.
_LATIN_END = re.compile(rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]\Z")
# Words of a-z and U+00DF to U+00FF without the sign for division.
_SMALL_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, to send along with a job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def check_splits_words(tokenizer_json: str) -> None:
    """Raises ValueError unless the tokenizer drops white space and no rule of
    it looks across white space."""
    spec = json.loads(tokenizer_json)
    pre = spec.get("pre_tokenizer") or {}
    first = (pre.get("pretokenizers") or [pre])[0]
    drops = first.get("type") in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer") or (
        first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    )
    strips = any(t.get("lstrip") or t.get("rstrip") or " " in t["content"] for t in spec.get("added_tokens") or [])
    if not drops or strips or spec.get("truncation") or spec.get("padding"):
        raise ValueError("this tokenizer does not encode white-space separated words one by one")


def folds_words(tokenizer_json: str) -> bool:
    """Whether the vocabulary ignores case and keeps words and the marks after them apart."""
    spec = json.loads(tokenizer_json)
    normalizer, pre = spec.get("normalizer") or {}, spec.get("pre_tokenizer") or {}
    lowers = any(n.get("type") == "Lowercase" for n in normalizer.get("normalizers") or [normalizer])
    first = (pre.get("pretokenizers") or [pre])[0]
    # Other special tokens than <...> might hold letters in upper case.
    special = all(t["content"].startswith("<") for t in spec.get("added_tokens") or [])
    return lowers and special and first.get("type") == "Split" and first["pattern"].get("Regex") == _KEEPS_APART


def keeps_small_letters(tokenizer_json: str) -> bool:
    """Whether a word of small letters reaches the vocabulary whole and unchanged, but for how its bytes are written."""
    spec = json.loads(tokenizer_json)
    normalizer, steps = spec.get("normalizer") or {}, (spec.get("pre_tokenizer") or {}).get("pretokenizers") or []
    changes = [n for n in normalizer.get("normalizers") or [normalizer] if n.get("type") not in ("NFC", "Lowercase")]
    spaces = all(n.get("type") == "Replace" and n["pattern"].get("Regex") == r"\s+" for n in changes)
    spells = [(s.get("type"), s.get("add_prefix_space"), s.get("use_regex")) for s in steps[1:]] == [("ByteLevel", False, False)]
    return folds_words(tokenizer_json) and spaces and spells and not spec.get("post_processor") and not spec["model"].get("dropout")


def load_tokenizer(tokenizer_json: str):
    """The tokenizer, built once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    key = "tokenizer " + hashlib.md5(tokenizer_json.encode()).hexdigest()
    cache = worker_cache()
    if key not in cache:
        cache[key] = Tokenizer.from_str(tokenizer_json)
    return cache[key]


class WordEncoder:
    """Encodes texts, keeping the ids of words seen before.

    When the store holds about a million words, those not met again since the last
    time are forgotten, so its memory is bounded; that costs time only.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.folds = folds_words(tokenizer_json)
        self.spelling: dict[int, str] | None = None
        if keeps_small_letters(tokenizer_json):
            spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.spelling = {c: spell(chr(c))[0][0] for c in range(0xDF, 0x100) if c != 0xF7}
        self._clear()

    @classmethod
    def of_worker(cls, tokenizer_json: str) -> WordEncoder:
        key = "encoder " + hashlib.md5(tokenizer_json.encode()).hexdigest()
        cache = worker_cache()
        if key not in cache:
            cache[key] = cls(tokenizer_json)
        return cache[key]

    def _clear(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.bounds = np.zeros(1 << 16, np.int64)
        self.met_again = np.zeros(1 << 16, bool)

    def _forget(self) -> None:
        again = np.flatnonzero(self.met_again[: len(self.numbers)])
        if len(again) > _MOST_WORDS // 2:
            again = again[:0]
        ids, ends = self._ids(again)
        words = list(self.numbers)
        kept = [words[i] for i in again.tolist()]
        self._clear()
        self._add(kept, ids, np.diff(ends, prepend=0))

    def _learn(self, words: Iterable[bytes]) -> None:
        """Gives numbers and ids to words not seen before.

        Words that differ by case or by a mark at their end share the library's work,
        where the vocabulary allows."""
        fresh = list(dict.fromkeys(words))
        parts = [self._parts(w) if self.folds else (w,) for w in fresh]
        plain = dict.fromkeys(p for some in parts for p in some if p not in self.numbers)
        letters = [w for w in plain if _SMALL_LETTERS.fullmatch(w)] if self.spelling else []
        if letters:
            tokens, spelling = self.tokenizer.model.tokenize, self.spelling
            spelt = (w.decode() if w.isascii() else w.decode().translate(spelling) for w in letters)
            self._add_lists(letters, [[t.id for t in tokens(w)] for w in spelt])
            plain = [w for w in plain if w not in self.numbers]
        texts = [w.decode("utf-8", "replace") for w in plain]
        self._add_lists(plain, [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        joined = [(w, some) for w, some in zip(fresh, parts, strict=True) if w not in self.numbers]
        if joined:
            numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(some for _, some in joined)), np.int64)
            ids, ends = self._ids(numbers)
            last = np.cumsum([len(some) for _, some in joined]) - 1
            self._add([w for w, _ in joined], ids, np.diff(ends[last], prepend=0))

    def _add_lists(self, words: Collection[bytes], ids: list[list[int]]) -> None:
        self._add(words, np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)))

    def _add(self, words: Collection[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        n, used = len(self.numbers), int(self.bounds[len(self.numbers)])
        self.bounds = _room(self.bounds, n + len(words) + 1)
        self.met_again = _room(self.met_again, n + len(words) + 1)
        self.ids = _room(self.ids, used + len(ids))
        self.bounds[n + 1 : n + 1 + len(words)] = used + np.cumsum(sizes)
        self.ids[used : used + len(ids)] = ids
        self.numbers.update(zip(words, range(n, n + len(words)), strict=True))

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, ...]:
        """The word in lower case and the marks at its end, if any follow a letter or digit."""
        if b"<" in word:  # may hold a special token, whose case counts
            return (word,)
        if word.isascii():
            # Only here: a letter and a combining mark may be one character in one case alone.
            word = word.lower()
        stem = word.rstrip(_END_MARKS)
        if len(stem) < len(word) and (stem[-1:].isalnum() or _LATIN_END.search(stem)):
            return stem, word[len(stem) :]
        return (word,)

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        if len(self.numbers) > _MOST_WORDS:
            self._forget()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        self.met_again[numbers[numbers >= 0]] = True
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            self._learn(new)
            numbers[missing] = np.fromiter(map(self.numbers.__getitem__, new), np.int64, len(new))
        return numbers

    def encode(self, text: bytes | None) -> np.ndarray:
        """The ids of a UTF-8 text (None: none), as unsigned 32-bit integers."""
        # bytes.split() separates at ASCII white space only.
        return self._ids(self._numbers((text or b"").split()))[0]

    def encode_all(self, texts: pa.Array | list[bytes | None]) -> list[np.ndarray]:
        """The same for many texts, whose new words go to the library together."""
        if not len(texts):
            return []
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_binary())
        # The same words as bytes.split() gives, and empty ones, which have no ids.
        words = pc.ascii_split_whitespace(texts.cast(pa.large_binary()).fill_null(b"").view(pa.large_string()))
        sizes, coded = pc.list_value_length(words).to_numpy(), words.flatten().dictionary_encode()
        numbers = self._numbers(coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist())
        ids, ends = self._ids(numbers[coded.indices.to_numpy()])
        return np.split(ids, np.append(0, ends)[np.cumsum(sizes)[:-1]])

    def _ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and where those of each word end."""
        first, size = self.bounds[numbers], self.bounds[numbers + 1] - self.bounds[numbers]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(first - (ends - size), size) + np.arange(total)], ends

    def count(self, text: bytes | None) -> int:
        numbers = self._numbers((text or b"").split())
        return int((self.bounds[numbers + 1] - self.bounds[numbers]).sum())


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """The array, or a larger copy of it, with at least ``size`` places."""
    if size <= len(array):
        return array
    larger = np.zeros(max(size, 2 * len(array)), array.dtype)
    larger[: len(array)] = array
    return larger
