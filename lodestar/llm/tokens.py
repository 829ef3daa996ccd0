"""Whole-text tokenization inside Spark tasks, with the ids of frequent words remembered.

A tokenizer treats the words of a text independently once the text has been
cut at white space in the right way, so each distinct word needs the library
only once.  Texts with unusual white space are cut at fewer places; the ids
are those of the library for the whole text in every case.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Words that a worker process remembers; they take about 100 MB.
MAX_WORDS = 600_000
# Texts of about this size are looked up together.
BATCH_BYTES = 4_000_000

_UNICODE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
# A space between two other characters starts a new token in byte-level vocabularies.
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
_SPECIAL = b"<|"  # begins the special tokens, whose letter case and punctuation count
# Kinds of bytes.  Where a letter and a mark meet, in either order, a token ends.
_LETTER, _MARK, _SPACE, _LINE_END = 1, 2, 4, 8
_KINDS = np.array([_LETTER if chr(i).isalpha() and i < 128 else _MARK if i in b".,!?;:|%$&*#" else
                   _SPACE if i == 32 else _LINE_END if i == 10 else 0 for i in range(256)], np.uint8)
# White space as spaces, and A-Z in lower case as well.
_SPACED = bytes(32 if 9 <= i <= 13 else i for i in range(256))
_LOWER_SPACED = _SPACED.lower()


class Memory:
    """A bounded dictionary: entries unused since it was last half full are forgotten."""

    def __init__(self, find: Callable[[list[bytes]], list[bytes]]):
        self._find, self._new, self._old = find, {}, {}

    def know(self, wanted: list[bytes]) -> dict[bytes, bytes]:
        """A dictionary with all these keys; unknown ones are found together."""
        missing = set(filterfalse(self._new.__contains__, wanted))
        if len(self._new) + len(missing) > MAX_WORDS // 2:
            self._old, self._new = self._new, {}
            missing = set(wanted)
        if missing:
            old = self._old
            self._new.update((key, old[key]) for key in missing if key in old)
            unknown = [key for key in missing if key not in old]
            self._new.update(zip(unknown, self._find(unknown)))
        return self._new


class TextEncoder:
    """Encodes batches of UTF-8 texts into little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark decides how many cores work
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._drops_space = drops_space(definition)
        self._lowers = '"Lowercase"' in definition
        self._words = Memory(self._encode_words)

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text, four bytes an id."""
        part, size = [], 0
        for text in texts:
            part.append(self._cut(text))
            size += len(text)
            if size > BATCH_BYTES:
                yield from self._join(part)
                part, size = [], 0
        if part:
            yield from self._join(part)

    def _join(self, texts: list[tuple[bytes, np.ndarray]]) -> Iterator[bytes]:
        """The ids of texts that are cut into words; each different word is looked up once."""
        data = b"".join([text for text, _ in texts])
        ends = np.cumsum([len(text) for text, _ in texts])
        places = [starts + (end - len(text)) for (text, starts), end in zip(texts, ends)]
        places = np.concatenate([*places, [len(data)]])
        words = pa.Array.from_buffers(pa.large_binary(), len(places) - 1,
                                      [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
        _, places, found = words.dictionary.buffers()
        stops, found = np.frombuffer(places, np.int64, len(words.dictionary) + 1).tolist(), bytes(found or b"")
        different = [found[start:stop] for start, stop in zip(stops, stops[1:])]
        if self._drops_space:
            different = [word.strip() for word in different]
        ids = self._words.know(different).__getitem__
        joined = pa.array(map(ids, different), pa.large_binary()).take(words.indices)
        _, places, found = joined.buffers()
        counts = np.cumsum([0, *(len(starts) for _, starts in texts)])
        stops, found = np.frombuffer(places, np.int64)[counts].tolist(), memoryview(found or b"")
        return (bytes(found[start:stop]) for start, stop in zip(stops, stops[1:]))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        found = self._library.encode_batch_fast([w.decode("utf-8", "replace") for w in words],
                                                add_special_tokens=False)
        ids = [e.ids for e in found]
        joined, stops = array("I", chain.from_iterable(ids)).tobytes(), [4 * n for n in accumulate(map(len, ids), initial=0)]
        return [joined[start:stop] for start, stop in zip(stops, stops[1:])]

    def _cut(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """A text and the places where its words begin; a space belongs to the word after it."""
        special = _SPECIAL in text
        if self._drops_space:
            text = text.translate(_LOWER_SPACED if self._lowers and not special else _SPACED)
        elif (len(text.translate(None, b"\0\t\v\f\r")) < len(text) or text[:1].isspace() or text[-1:].isspace()
                or any(pair in text for pair in (b"  ", b" \n", b"\n ", b"\n\n"))
                or not text.isascii() and _UNICODE_SPACE.search(text)):
            words = [p.encode() for p in _SAFE_CUT.split(text.decode("utf-8", "replace"))]
            return b"".join(words), np.cumsum([0, *map(len, words[:-1])])
        kinds = _KINDS[np.frombuffer(text, np.uint8)]
        starts = kinds >= _SPACE
        starts[1:] |= kinds[:-1] == _LINE_END
        if not special:
            starts[1:] |= kinds[:-1] + kinds[1:] == _LETTER + _MARK
        return text, np.append(0, np.flatnonzero(starts))


def drops_space(definition: str) -> bool:
    """Whether the tokenizer ignores the amount and kind of white space between words."""
    steps = json.loads(definition)
    normalizers = (steps.get("normalizer") or {}).get("normalizers", [])
    splits = (steps.get("pre_tokenizer") or {}).get("pretokenizers", [])
    one_space = any(n.get("type") == "Replace" and n.get("pattern") == {"Regex": "\\s+"} for n in normalizers)
    removed = any(p.get("type") == "Split" and p.get("behavior") == "Removed" and p.get("invert")
                  and "[^\\s" in p["pattern"].get("Regex", "") for p in splits)
    return one_space and removed


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """A function for Spark tasks that gives the encoder of a tokenizer file.

    The driver reads the file (a few megabytes) and broadcasts it; each
    worker process keeps its encoder for later tasks.
    """
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    return lambda: _encoder(definition.value)


def version_digest(path: str) -> str:
    """Names a tokenizer version: its file's content and the library's release."""
    import tokenizers

    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + tokenizers.__version__.encode()).hexdigest()
