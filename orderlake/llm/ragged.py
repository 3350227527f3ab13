"""Flat numpy arrays that hold many short rows, and a per-worker table of words.

A list of variable-length rows is kept as one flat array plus the length of
each row, so that whole Arrow batches are handled by a few array operations.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Characters of text that one array pass handles; bounds the memory of a task, not the text.
CHUNK_CHARS = 1_500_000
#: Bytes of an Arrow batch between Spark and Python.
BATCH_BYTES = 8 << 20
_SPACE_AFTER_SPACE = re.compile(r" (?<=\s )")
_WORD_SPACE = re.compile(r" (?<!\s )")


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offset of each row in the flat array."""
    starts = np.zeros(len(lengths), np.int64)
    np.cumsum(lengths[:-1], out=starts[1:])
    return starts


def take_rows(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The rows at ``starts``, of ``lengths``, one after another in a new flat array."""
    index = np.repeat(starts - starts_of(lengths), lengths)
    index += np.arange(len(index))
    return flat[index]


def split_words(text: str) -> list[str]:
    """The text cut at single spaces; a space that follows white space stays inside its word.

    The words joined by one space give the text again.  No tokenizer used here
    lets a token reach over such a cut, so words can be encoded on their own.
    """
    if _SPACE_AFTER_SPACE.search(text):
        return _WORD_SPACE.split(text)
    return text.split(" ")


def text_chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts (null: empty) in lists of about CHUNK_CHARS characters."""
    chunk, size = [], 0
    for text in texts:
        text = text or ""
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def as_list_array(flat: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column over a flat array."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, kind))


class WordTable(dict):
    """Remembers the encoded form of words, so that each is encoded once per Python worker.

    ``encode`` gets a list of new words and returns their rows as (flat array,
    lengths).  When ``limit`` words are held, those seen first are kept, since
    frequent words are met early; the others are encoded again when needed.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 700_000, keep: int = 450_000):
        super().__init__()
        self.encode, self.limit, self.keep = encode, limit, keep
        self.new: list[str] = []
        self.flat, self.starts, self.lengths = None, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.new.append(word)
        return row

    def rows(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def _learn(self) -> None:
        if not self.new:
            return
        flat, lengths = self.encode(self.new)
        held = 0 if self.flat is None else len(self.flat)
        self.flat = flat if self.flat is None else np.concatenate([self.flat, flat])
        self.starts = np.concatenate([self.starts, starts_of(lengths) + held])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.new = []

    def _shrink(self) -> None:
        if len(self) <= self.limit:
            return
        kept = list(self)[: self.keep]
        self.clear()
        self.update(zip(kept, range(len(kept))))
        end = self.starts[self.keep]
        self.flat, self.starts, self.lengths = self.flat[:end].copy(), self.starts[: self.keep].copy(), self.lengths[: self.keep].copy()

    def lookup(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words of all texts, and the number of words of each text."""
        self._shrink()
        parts = [self.rows(words) for words in texts]
        self._learn()
        return (np.concatenate(parts) if parts else np.zeros(0, np.int64)), np.array([len(p) for p in parts], np.int64)

    def encode_texts(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The encoded words of all texts in one flat array, and its length for each text."""
        rows, words = self.lookup(texts)
        if not len(rows):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        lengths = self.lengths[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        last = np.cumsum(words)
        return take_rows(self.flat, self.starts[rows], lengths), ends[last] - ends[last - words]


_HELD: dict = {}


def held(key, build: Callable):
    """What ``build`` makes, kept for the next call with the same key in this Python worker.

    Only one thing is kept at a time: a worker serves many stages, and their word
    tables together would outgrow its memory.
    """
    if key not in _HELD:
        if _HELD:
            _HELD.clear()
            give_back_memory()
        _HELD[key] = build()
    return _HELD[key]


def limit_batches(spark: SparkSession) -> None:
    """Let Spark hand texts and ids to Python in batches of BATCH_BYTES, however long the documents are.

    Both sides hold a batch several times over.  The setting stays with the session, since plans run later.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def give_back_memory() -> None:
    """Return freed memory to the system, which the C library would else keep for this worker (where it can)."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
