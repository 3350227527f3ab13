"""Pack documents into training sequences of one length: concatenate and cut.

All documents form one long stream of ids.  A first pass encodes them, writes
the ids and totals them per partition; prefix sums over these totals give every
document its place in the stream.  A second pass cuts the stream into fixed
windows without moving any row: a document that crosses a window border gives
one piece per window.  Only the last sequence of all needs padding.

Defined results: a null text counts as empty and gives a piece that holds the
end id alone; repeated rows are packed as often as they occur; an empty table
gives no pieces.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.ragged import held, starts_of
from orderlake.llm.token_files import END_ID, encode_documents, flat_tokens, part_offsets, save_token_rows

SEQUENCE_TOKENS = 2048
PIECE_COLUMNS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long")


def cut_pieces(begins: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut spans of the stream at multiples of ``size``.

    Returns, per piece: the row of its span, its start inside the span, its
    length, its sequence and its offset there.
    """
    first, last = begins // size, (begins + lengths - 1) // size
    count = last - first + 1
    row = np.repeat(np.arange(len(begins)), count)
    sequence = np.repeat(first - starts_of(count), count) + np.arange(len(row))
    begin = np.maximum(begins[row], sequence * size)
    end = np.minimum((begins + lengths)[row], (sequence + 1) * size)
    return row, begin - begins[row], end - begin, sequence, begin - sequence * size


def pack_documents(docs: DataFrame, tokenizer_file: str, folder: str, size: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
                   with_tokens: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence; ``folder`` (new, shared) keeps the ids.

    ``with_tokens`` adds the ids of each piece as a list column, for writing the
    sequences themselves.
    """
    spark: SparkSession = docs.sparkSession
    save_token_rows(encode_documents(docs, tokenizer_file, id_col, text_col, end_id), folder)
    tokens = spark.read.parquet(folder)
    offsets = part_offsets(tokens)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("pieces", lambda: None)  # lets go of the segments that the first pass left in this worker
        for batch in batches:
            flat, ends = flat_tokens(batch.column("tokens"))
            before = np.array([offsets[p] for p in batch.column("part").to_pylist()], np.int64)
            lengths = batch.column("n_tokens").to_numpy()
            row, start, length, sequence, offset = cut_pieces(
                before + batch.column("start_in_part").to_numpy(), lengths, size)
            at = ends[row] + start
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at, at + length)]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                       pa.array(sums, pa.int64()), pa.array(lengths[row]), pa.array(sequence), pa.array(offset)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_tokens:
                # Pieces of a document follow one another, so the flat ids are already in their order.
                borders = np.concatenate([at, ends[-1:]]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(borders), pa.array(flat.view(np.int32))))
                names.append("tokens")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return tokens.mapInArrow(cut, PIECE_COLUMNS + (", tokens array<int>" if with_tokens else ""))
