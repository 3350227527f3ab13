"""Token ids of documents as Parquet list columns that can be read selectively.

``encode_documents`` turns texts into ids and ``write_token_files`` stores them
in ascending id order.  One row per document holds:

- the document id;
- ``part`` and ``start_in_part``: the file part, and the ids before this document in it;
- ``n_tokens`` and ``tokens``, the ids with the end id.

Ids are 32-bit integers below the vocabulary size, so Parquet stores them as a
dictionary page plus bit-packed indexes; offsets are delta-encoded (format
version 2).  Row groups and pages are small, and page indexes are written, so a
reader that asks for a few documents, or for lengths only, skips the rest.

Defined results: a null text counts as empty and gets only the end id; repeated
rows are written as often as they occur; null document ids come first; an empty
table gives an empty, readable file set.  Other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.ragged import as_list_array, held, limit_batches, starts_of, take_rows
from orderlake.llm.wordbytes import text_bytes, text_slices

END_ID = 1
#: Bytes of a row group, rows of a page: a reader of one document decodes about one page.
ROW_GROUP_BYTES = 16 << 20
PAGE_ROWS = 500
#: Bytes of text that are encoded at once; bounds the memory of a task, not the text.
CHUNK_BYTES = 1 << 20
#: Parts segments in one text for the library; plain segments hold neither it nor white space.
MARK = " |"
PLAIN = re.compile(rb" [!-;=-{}~\x80-\xff]+")
#: What a byte can be: a space or line end, white space, a letter, or a mark that is in no special string or contraction.
BREAK, WHITE, LETTER, MARKS = 1, 2, 4, 8
KIND = np.zeros(256, np.uint8)
KIND[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = WHITE
KIND[[0x20, 0x0A]] |= BREAK
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KIND[[*b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = MARKS
#: Second-last bytes of white space outside ASCII.
MAYBE_WHITE = np.zeros(256, bool)
MAYBE_WHITE[[0xC2, 0x9A, 0x80, 0x81]] = True
TOKEN_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"
PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()),
                          ("n_tokens", pa.int64()), ("tokens", pa.list_(pa.int32()))])


class SegmentTable:
    """Remembers the ids of text segments, so that each is encoded once per Python worker.

    New segments go to the tokenizers library in one text, parted by a mark whose single id tells them apart again.
    Where the tokenizer folds case and white space, segments that differ only in these share their ids.  Once
    ``most`` segments are held, only the first half is kept, since frequent ones are met early.
    """

    def __init__(self, tokenizer_file: str, most: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most
        self.mark = self.library_ids(MARK)
        self.folds = self.library_ids("A") == self.library_ids("\n a ")
        self.rows: dict[bytes, int] = {}
        self.flat, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def by_mark(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain segments: (flat array, lengths)."""
        if len(self.mark) == 1:
            ids = np.array(self.library_ids("".join([s + MARK for s in segments])), np.int32)
            ends = np.flatnonzero(ids == self.mark[0])
            if len(ends) == len(segments):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self.by_segment(segments)

    def by_segment(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any segments: (flat array, lengths)."""
        coded = self.tokenizer.encode(segments, is_pretokenized=True, add_special_tokens=False)
        return np.array(coded.ids, np.int32), np.bincount(np.array(coded.word_ids, np.int64), minlength=len(segments))

    def folded(self, segment: bytes) -> bytes:
        """The segment that stands for all with the same ids."""
        return b" " + segment.strip().lower() if self.folds and segment.isascii() and b"<" not in segment else segment

    def learn(self, segments: list[bytes]) -> None:
        folded = [self.folded(segment) for segment in segments]
        new = [segment for segment in dict.fromkeys(folded) if segment not in self.rows]
        plain = [PLAIN.fullmatch(segment) is not None for segment in new]
        for encode, group in ((self.by_mark, list(compress(new, plain))), (self.by_segment, [s for s, p in zip(new, plain) if not p])):
            if group:
                flat, lengths = encode([segment.decode() for segment in group])
                self.rows.update(zip(group, range(len(self.starts), len(self.starts) + len(group))))
                self.starts = np.concatenate([self.starts, starts_of(lengths) + len(self.flat)])
                self.lengths = np.concatenate([self.lengths, lengths])
                self.flat = np.concatenate([self.flat, flat])
        if self.folds:
            self.rows.update(zip(segments, map(self.rows.__getitem__, folded)))

    def forget(self) -> None:
        """Keep the first half of the segments and their ids."""
        self.rows = dict(islice(self.rows.items(), self.most // 2))
        rows = max(self.rows.values()) + 1
        self.starts, self.lengths = self.starts[:rows].copy(), self.lengths[:rows].copy()
        self.flat = self.flat[:int((self.starts + self.lengths).max())].copy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (no nulls) in one flat array, and their number per text."""
        segments, per_text = cut_segments(texts)
        coded = segments.dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.rows) > self.most:
            self.forget()
        new = [name for name in names if name not in self.rows]
        if new:
            self.learn(new)
        rows = np.fromiter(map(self.rows.__getitem__, names), np.int64, len(names))[coded.indices.to_numpy()]
        lengths = self.lengths[rows]
        before, last = np.concatenate([[0], np.cumsum(lengths)]), np.cumsum(per_text)
        return take_rows(self.flat, self.starts[rows], lengths), before[last] - before[last - per_text]


def cut_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut into segments, and the number of segments per text.

    Cuts go before a space or line end that follows no white space, and between an ASCII letter and a punctuation
    mark.  The segments joined give the texts again.  No tokenizer used here lets a token reach over such a cut.
    """
    starts, data = text_bytes(texts)
    kind = KIND[data]
    begins = kind & BREAK > 0
    if len(data):
        # A character of several bytes that might be white space keeps the space after it, which is always safe.
        white = (kind[:-1] & WHITE > 0) | ((data[:-1] >= 0x80) & MAYBE_WHITE[np.concatenate([[0], data[:-2]])[:len(data) - 1]])
        begins[1:] &= ~white
        begins[1:] |= (kind[1:] & MARKS > 0) & (kind[:-1] & LETTER > 0)
        begins[starts[:-1][starts[1:] > starts[:-1]]] = True
    at = np.flatnonzero(begins)
    offsets = np.append(at, len(data)).astype(np.int32)
    segments = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return segments, np.diff(np.searchsorted(at, starts))


def encode_texts(texts: pa.Array | list[str], tokenizer_file: str, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts (no nulls), each followed by the end id, in one flat array, and their number per text."""
    table = held(("ids", tokenizer_file), lambda: SegmentTable(tokenizer_file))
    flat, lengths = table.encode(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
    return np.insert(flat, np.cumsum(lengths), end_id), lengths + 1


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """One row of ids per document, numbered within its partition in the order of the rows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for done, chunk in text_slices(batch.column(1), CHUNK_BYTES):
                flat, lengths = encode_texts(chunk, tokenizer_file, end_id)
                before = start + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(chunk)), pa.array(np.full(len(chunk), part, np.int32)),
                     pa.array(before), pa.array(lengths), as_list_array(flat, lengths, pa.int32())],
                    schema=PIECE_SCHEMA)
                start += int(lengths.sum())

    limit_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, TOKEN_SCHEMA)


def save_token_rows(rows: DataFrame, folder: str) -> None:
    """Write token rows with small row groups, page indexes, dictionary ids and delta-encoded offsets."""
    (rows.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS).option("parquet.writer.version", "PARQUET_2_0")
     .parquet(folder))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every document and write the ids in ascending document order under ``folder``.

    Texts are dealt to ranges of document ids before they are encoded, so each is
    encoded once; a hash of the text splits the range of an id that repeats often.
    """
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    dealt = chosen.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    save_token_rows(encode_documents(dealt, tokenizer_file, end_id=end_id), folder)


def part_offsets(tokens: DataFrame) -> dict[int, int]:
    """The ids before each file part: a prefix sum over one total per part.

    Reads only two small columns; the driver holds one number per input
    partition, never one per document.
    """
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    offsets, before = {}, 0
    for row in totals:
        offsets[row["part"]] = before
        before += row["n"]
    return offsets


def read_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids and their number of ids, without reading any ids."""
    return spark.read.parquet(folder).select("doc_id", "n_tokens")


def read_tokens(spark: SparkSession, folder: str, condition: Column | None = None) -> DataFrame:
    """The token rows that meet a condition on ``doc_id``; other row groups and pages are skipped."""
    rows = spark.read.parquet(folder)
    return rows if condition is None else rows.where(condition)


def flat_tokens(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a list column in one flat array, and the offset of each row in it."""
    offsets = column.offsets.to_numpy()
    return np.asarray(column.values, "<i4").view("<u4"), offsets


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read from its files: the ids before it, its number of ids and their CRC-32."""
    tokens = read_tokens(spark, folder)
    offsets = part_offsets(tokens)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, ends = flat_tokens(batch.column("tokens"))
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            before = np.array([offsets[p] for p in batch.column("part").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(before + batch.column("start_in_part").to_numpy()),
                 batch.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
