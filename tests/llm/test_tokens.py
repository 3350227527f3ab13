"""Token files, packing and the piece codec against the tokenizer libraries, over small made-up texts."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.llm import packing, token_files
from orderlake.llm.piece_codec import PieceCodec, round_trip_digests

PARTS = ["a", "b", " ", "  ", "\n", "\t", "▁", "é", "é", "日本", "😀", "　", "\x85", "<|endoftext|>", "<|ENDOFTEXT|>", "1",
         "23", "'s", "!!", "The", "the", "the,", "The.", "ABC", "\x00", "İ", "ß", "aaaaaaa", "\r\n", "it's,"]


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def odd_texts(count: int = 400) -> list[str]:
    """Made-up texts that mix white space, scripts, special strings and long runs."""
    draw = random.Random(4)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 30))) for _ in range(count)] + [
        "", " ", "x" * 9000, "ab" * 5000, " " * 3000, "the the, The the. the"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())] + [(1000, None, "x"), (3, "again", "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_file(f"{folder()}/{name}"), odd_texts()
    for _ in range(2):  # the second time all words are known
        flat, lengths = token_files.encode_texts(texts, f"{folder()}/{name}")
        ends = np.cumsum(lengths)
        for text, a, b in zip(texts, ends - lengths, ends):
            assert flat[a:b].tolist() == library.encode(text, add_special_tokens=False).ids + [1], repr(text)


def test_forgotten_segments_are_encoded_again():
    path, texts = f"{folder()}/byte_bpe_50k.json", odd_texts()
    small, whole = token_files.SegmentTable(path, most=40), token_files.SegmentTable(path)
    for k in range(0, 2 * len(texts), 50):
        part = pa.array((texts + texts)[k:k + 50], pa.string())
        (ids, count), (want, lengths) = small.encode(part), whole.encode(part)
        assert ids.tolist() == want.tolist() and count.tolist() == lengths.tolist()


def test_token_files_hold_dictionaries_and_page_indexes(spark, docs, scratch_dir):
    path = f"{scratch_dir}/layout"
    token_files.write_token_files(docs, f"{folder()}/word_bpe_49k.json", path)
    for file in glob.glob(f"{path}/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert group.total_byte_size <= token_files.ROW_GROUP_BYTES
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())
        assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings


def test_token_files_are_ordered_and_selective(spark, docs, scratch_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{folder()}/word_bpe_49k.json")
    path = f"{scratch_dir}/ids"
    token_files.write_token_files(docs, f"{folder()}/word_bpe_49k.json", path)
    rows = token_files.token_digests(spark, path).collect()
    assert len(rows) == docs.count()
    before = 0
    for row in sorted(rows, key=lambda r: r["start"]):
        assert row["start"] == before
        before += row["n_tokens"]
    ids = [r["doc_id"] for r in sorted(rows, key=lambda r: r["start"])]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t, _ in docs.collect() if i not in (None, 3)}
    for row in rows:
        if row["doc_id"] in want:
            assert row["ids_crc32"] == zlib.crc32(np.array(want[row["doc_id"]], "<u4").tobytes())
    one = token_files.read_tokens(spark, path, F.col("doc_id") == 5)
    assert [r["tokens"] for r in one.collect()] == [want[5]]
    assert token_files.read_lengths(spark, path).columns == ["doc_id", "n_tokens"]


def test_pieces_join_to_the_documents(spark, docs, scratch_dir):
    path = f"{folder()}/byte_bpe_50k.json"
    rows = packing.pack_documents(docs, path, f"{scratch_dir}/packed", size=64, with_tokens=True).collect()
    by_sequence: dict[int, list] = {}
    for row in rows:
        assert len(row["tokens"]) == row["length"] and zlib.crc32(np.array(row["tokens"], "<u4").tobytes()) == row["ids_crc32"]
        by_sequence.setdefault(row["sequence_id"], []).append(row)
    for number, own in by_sequence.items():
        at = 0
        for row in sorted(own, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at == 64 or number == max(by_sequence)
    texts = {i: t for i, t, _ in docs.collect() if i not in (None, 3)}
    flat, lengths = token_files.encode_texts([t or "" for t in texts.values()], path)
    ends = np.cumsum(lengths)
    for doc_id, a, b in zip(texts, ends - lengths, ends):
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert [x for r in own for x in r["tokens"]] == flat[a:b].tolist()


def test_piece_codec_equals_the_library():
    from sentencepiece import SentencePieceProcessor

    library, texts = SentencePieceProcessor(model_file=f"{folder()}/piece_bpe_32k.model"), odd_texts()
    own = PieceCodec(f"{folder()}/piece_bpe_32k.model")
    flat, lengths = own.encode(texts)
    ends, decoded = np.cumsum(lengths), own.decode(flat, lengths)
    for text, back, a, b in zip(texts, decoded, ends - lengths, ends):
        want = library.encode(text, add_bos=True, add_eos=True)
        assert flat[a:b].tolist() == want, repr(text)
        assert back == library.decode(want)


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    token_files.write_token_files(none, f"{folder()}/word_bpe_49k.json", f"{scratch_dir}/none")
    assert token_files.token_digests(spark, f"{scratch_dir}/none").count() == 0
    assert packing.pack_documents(none, f"{folder()}/byte_bpe_50k.json", f"{scratch_dir}/none2").count() == 0
    assert round_trip_digests(none, f"{folder()}/piece_bpe_32k.model").count() == 0
    assert round_trip_digests(docs, f"{folder()}/piece_bpe_32k.model").count() == docs.count()
