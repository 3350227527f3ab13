"""Encode texts with a SentencePiece BPE model, and decode them, by whole arrays.

The words of a batch are held as one flat array of symbols.  In each round every
word finds its best pair (the lowest rank, then the leftmost) and all words
merge at once; words without a pair left are taken out, and the rest is
compacted, until none remains.  The results equal the library's.

Supported are BPE models with the identity normalizer, a space put before the
text, no other change of white space, and byte fallback.  Defined results: a
null text counts as empty; the empty text has only the begin and end ids and
decodes to an empty text.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.ragged import WordTable, held, split_words, starts_of, take_rows, text_chunks

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
#: Symbols of characters outside the vocabulary: this plus the code point.
OTHER = 1 << 22
DIGEST_COLUMNS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """The vocabulary of a model as lookup arrays, with encoding and decoding."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_id = np.zeros(256, np.int32)
        content, normal = [], {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                content.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i):
                content.append(b"")
            elif model.is_unknown(i):
                content.append(" ⁇ ".encode())
            else:
                normal[piece] = i
                content.append(piece.replace(SPACE, " ").encode())
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.content_length = np.array([len(c) for c in content], np.int64)
        self.content_start = starts_of(self.content_length)

        self.symbol = np.arange(0x110000, dtype=np.int32) + OTHER
        for piece, i in normal.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        rank = np.full(size, NO_PAIR, np.int32)
        ids = np.array(list(normal.values()))
        scores = np.array([-model.get_score(int(i)) for i in ids])
        rank[ids] = np.unique(scores, return_inverse=True)[1]
        self.rank = rank
        # Every way to build a piece from two pieces: the key of the pair, and the piece it gives.
        pairs = {(normal[p[:k]] << 32) | normal[p[k:]]: i for p, i in normal.items()
                 for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal}
        self.pair = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pair.tolist()], np.int32)
        # A piece that a better-ranked piece contains at one end: of such pairs only the leftmost is merged
        # in a round, since its merge may open a better pair before the next one's turn.
        self.once = np.zeros(size, bool)
        for key, whole in zip(self.pair.tolist(), self.merged.tolist()):
            for part in (key >> 32, key & 0xFFFFFFFF):
                if len(pieces[part]) > 1 and rank[part] >= rank[whole]:
                    self.once[part] = True
        self.table = WordTable(self.encode_words)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair gives, or -1."""
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.merged[at], np.int32(-1))

    def _fit(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The piece of each symbol and its successor in the same word, or -1."""
        fit = np.full(len(symbols), -1, np.int32)
        near = np.flatnonzero(word[:-1] == word[1:])
        fit[near] = self._pairs(symbols[near], symbols[near + 1])
        return fit

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word with a space before it: (flat array, lengths)."""
        text = "".join([SPACE + w.replace(" ", SPACE) for w in words])
        symbols = self.symbol[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.array([len(w) + 1 for w in words], np.int64))
        fit = self._fit(symbols, word)
        done_symbols, done_words = [], []
        while len(symbols):
            rank = np.where(fit >= 0, self.rank[fit], NO_PAIR)
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            count = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), count)
            left = best == NO_PAIR
            if left.any():
                done_symbols.append(symbols[left])
                done_words.append(word[left])
                keep = ~left
                symbols, word, fit, rank, best = symbols[keep], word[keep], fit[keep], rank[keep], best[keep]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == best)
            # Of hits side by side (as in "aaaa") every second is merged, from the left.
            apart = np.concatenate([[True], (np.diff(hit) > 1) | (word[hit[1:]] != word[hit[:-1]])])
            run = np.maximum.accumulate(np.where(apart, np.arange(len(hit)), 0))
            leading = np.concatenate([[True], word[hit[1:]] != word[hit[:-1]]])
            hit = hit[((np.arange(len(hit)) - run) % 2 == 0) & (leading | ~self.once[fit[hit]])]
            symbols[hit] = fit[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, fit = symbols[keep], word[keep], fit[keep]
            touched = np.zeros(len(symbols), bool)
            touched[place[hit]] = True
            touched[np.maximum(place[hit] - 1, 0)] = True
            changed = np.flatnonzero(touched)
            after = np.minimum(changed + 1, len(symbols) - 1)
            same = (word[changed] == word[after]) & (after > changed)
            fit[changed] = -1
            fit[changed[same]] = self._pairs(symbols[changed[same]], symbols[after[same]])
        if not done_words:
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return self._fall_back(symbols[order], word[order], len(words))

    def _fall_back(self, symbols: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as the ids of their UTF-8 bytes."""
        other = np.flatnonzero(symbols >= OTHER)
        if len(other):
            coded = [chr(c).encode() for c in (symbols[other] - OTHER).tolist()]
            count = np.ones(len(symbols), np.int64)
            count[other] = [len(c) for c in coded]
            fill = np.repeat(symbols >= OTHER, count)
            symbols, word = np.repeat(symbols, count), np.repeat(word, count)
            symbols[fill] = self.byte_id[np.frombuffer(b"".join(coded), np.uint8)]
        return symbols.astype(np.uint32), np.bincount(word, minlength=words)

    @staticmethod
    def _words(text: str) -> list[str]:
        """The words of a text; a space at its begin stays with the first one, after the space put before it."""
        if not text:
            return []
        words = split_words(text.replace(SPACE, " "))
        return [" " + words[1], *words[2:]] if len(words) > 1 and not words[0] else words

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts with begin and end ids in one flat array, and their number per text."""
        words = [self._words(t) for t in texts]
        flat, lengths = self.table.encode_texts(words)
        ends = np.cumsum(lengths)
        places = np.stack([ends - lengths, ends], 1).ravel()
        return np.insert(flat.astype(np.uint32), places, np.tile([self.begin, self.end], len(texts))), lengths + 2

    def decode(self, flat: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts of rows of ids: contents joined, without the space put before the text."""
        size = self.content_length[flat]
        data = take_rows(self.content, self.content_start[flat], size).tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])
        last = np.cumsum(lengths)
        texts = []
        for a, b in zip(ends[last - lengths].tolist(), ends[last].tolist()):
            texts.append(data[a + (data[a:a + 1] == b" " and b > a):b].decode("utf-8", "each_byte"))
        return texts


def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once per Python worker."""
    return held(("pieces", model_file), lambda: PieceCodec(model_file))


def round_trip_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode its ids, and return the number of ids and both SHA-256 digests."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            done = 0
            for chunk in text_chunks(batch.column(1).to_pylist()):
                flat, lengths = pieces.encode(chunk)
                last = np.cumsum(lengths)
                ids = [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(last - lengths, last)]
                texts = [hashlib.sha256(t.encode()).hexdigest() for t in pieces.decode(flat, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(chunk)), pa.array(lengths), pa.array(ids), pa.array(texts)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                done += len(chunk)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        digest, DIGEST_COLUMNS)
