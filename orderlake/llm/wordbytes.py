"""Words of whole Arrow batches as array operations over their UTF-8 bytes, and a hashed filter of bounded size.

A table of 256 entries says for every byte whether it belongs to a word, parts two
words, or parts two pieces of text.  A batch is cut into words without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP, WORD, BORDER = 0, 1, 2
#: Bytes of text that one array pass handles; bounds the memory of a task, not the text.
CHUNK_BYTES = 4 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of consecutive texts: row of the text, number of the unbroken piece, and the word as a code."""

    row: np.ndarray
    piece: np.ndarray
    code: np.ndarray
    names: pa.BinaryArray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text (no nulls) starts in their joined UTF-8 bytes, with the end of the last, and these bytes."""
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return starts - starts[0], data


def text_slices(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive texts (null: empty) of about ``most`` bytes, with the row that each slice begins at."""
    texts = texts.fill_null("")
    ends, at = text_bytes(texts)[0], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def cut_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """The words of ``texts`` (no nulls), with A-Z in lower case; ``kinds`` gives GAP, WORD or BORDER per byte."""
    starts, data = text_bytes(texts)
    starts = starts[:-1]
    kind = kinds[data]
    inside = kind == WORD
    heads = np.zeros(len(data) + 1, bool)
    heads[starts] = True
    first = inside & heads[:-1]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & heads[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    last[-1:] |= inside[-1:]
    begin = np.flatnonzero(first)
    ends = np.zeros(len(begin) + 1, np.int32)
    np.cumsum(np.flatnonzero(last) - begin + 1, out=ends[1:])
    del heads, first, last
    flat = _LOWER[data[inside]]
    words = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
    coded = words.dictionary_encode()
    row = np.repeat(np.arange(len(starts)), np.diff(np.searchsorted(begin, starts), append=len(begin)))
    piece = row + np.cumsum(kind == BORDER)[begin] if BORDER in kinds else row
    return Words(row, piece, coded.indices.to_numpy().astype(np.int64), coded.dictionary)


def hash_names(names: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    return np.fromiter((xxhash.xxh3_64_intdigest(name, seed) for name in names.to_pylist()), np.uint64, len(names))


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit hash of two, in their order."""
    out = left * np.uint64(0x9E3779B97F4A7C15) + right
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


#: A filter has at most this many bits (32 MB), whatever the size of the data.
MOST_FILTER_BITS = 28
_BLOCK_BITS = 15


class HashFilter:
    """Tells which hashes may belong to a set: never misses one, and lets a few others through.

    Callers count exactly what passes, so a full filter costs work but changes no result.
    """

    def __init__(self, blocks: list, bits: int):
        self.bits = bits
        self.packed = np.zeros(1 << (bits - 3), np.uint8)
        for number, block in blocks:
            self.packed[(number - 1) << (_BLOCK_BITS - 3):number << (_BLOCK_BITS - 3)] = np.frombuffer(block, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - self.bits)
        return (self.packed[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def slots_of(hashes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit hash in a filter of full size."""
    return (hashes >> np.uint64(64 - MOST_FILTER_BITS)).astype(np.int64)


def build_filter(slots: DataFrame, bits: int | None = None) -> HashFilter:
    """The filter that holds all values of the column ``slot``; the driver gets its bits, never a row per value.

    Without ``bits`` there are 16 or more per value, up to MOST_FILTER_BITS in all.
    """
    if bits is None:
        bits = min(MOST_FILTER_BITS, max(_BLOCK_BITS, (16 * slots.count()).bit_length()))
    place = F.shiftright("slot", MOST_FILTER_BITS - bits) + 1
    blocks = slots.groupBy(F.bitmap_bucket_number(place).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("block"))
    return HashFilter([(r["number"], r["block"]) for r in blocks.collect()], bits)


def count_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order of appearance, and how often each occurs."""
    codes, distinct = pd.factorize(keys)
    return distinct, np.bincount(codes, minlength=len(distinct))
