"""Phrases that occur far more often than their words would meet by chance, per language.

A phrase is a run of words within a piece of text that no punctuation or line end
breaks.  Two passes over the texts find those that occur often enough:

1. Every task sums up the hashed phrases of its texts in Misra-Gries summaries, one per
   range of hashes.  The summaries of a range are merged with more counters than its
   occurrences divided by the least count, so no frequent phrase can drop out.
2. Phrases that may have survived are counted exactly, by their text.

A phrase is scored by its count squared over the product of the counts of its two parts,
at the cut where this is lowest.  Phrases that mostly occur inside a longer one are left out.

Defined results: null texts are empty and null languages count as ``und``; repeated rows count
as often as they occur; texts of any length are read whole; an empty table gives no phrases; other
columns are ignored.  Ties are broken by count, then by the bytes of the phrase.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.links import stored
from orderlake.llm.wordbytes import (BORDER, GAP, MOST_FILTER_BITS, WORD, HashFilter, Words, build_filter, cut_words,
                                     hash_names, mix, text_slices)

LONGEST = 3
LEAST_COUNT = 10
#: A phrase goes if a longer one holds this share of its occurrences, in percent.
INSIDE_PERCENT = 50
TOP = 2000
SCALE = 1_000_000
#: Expected occurrences per range of hashes, and hashes that a task holds before it sums them up.
RANGE_MASS = 1 << 21
HELD_HASHES = 3 << 20

KINDS = np.full(256, WORD, np.uint8)
KINDS[[0x20, 0x09]] = GAP
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BORDER

SUMMARY = "part int, body boolean, mass long, keys binary, counts binary"


class MisraGries:
    """Counters of the heaviest keys.  ``error`` is the most by which a key's count is too low.

    With more counters than mass / least count, the error stays below that count.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Add what waits; where too many keys are left, lower all counts alike until the lightest are gone."""
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        self.keys, self.counts = sum_up(keys, counts)
        if len(self.keys) > self.capacity:
            cut = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            held = self.counts > cut
            self.keys, self.counts = self.keys[held], self.counts[held] - cut
            self.error += int(cut)


def sum_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def phrase_hashes(words: Words, names: np.ndarray, langs: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the first word and the hash of every phrase; ``langs`` holds a hash per text."""
    own = names[words.code]
    hashes, at = mix(langs[words.row], own), np.arange(len(own))
    for length in range(1, longest + 1):
        if length > 1:
            fits = words.piece[at] == words.piece[np.minimum(at + length - 1, len(own) - 1)]
            fits &= at + length <= len(own)
            at = at[fits]
            hashes = mix(hashes[fits], own[at + length - 1])
        yield at, hashes


def coded_langs(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def frequent_filter(docs: DataFrame, octets: int, least: int, longest: int) -> HashFilter:
    """First pass: a filter that lets every phrase through that occurs ``least`` times or more in a language."""
    shift = max(0, math.ceil(math.log2(max(1, octets / 6 * longest / RANGE_MASS))))
    parts = 1 << shift
    key_shift, part_shift = np.uint64(32 - shift), np.uint64(64 - shift)

    def sums(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        counts = np.diff(np.append(first, len(hashes)))
        hashes = hashes[first]
        part = (hashes >> part_shift).astype(np.int64) if shift else np.zeros(len(hashes), np.int64)
        keys, ends = (hashes >> key_shift).astype(np.uint32), np.searchsorted(part, np.arange(parts + 1))
        for number in np.flatnonzero(np.diff(ends)).tolist():
            a, b = ends[number], ends[number + 1]
            # The head of a summary comes first in the merge, which then knows the mass of the whole range.
            yield pa.RecordBatch.from_arrays(
                [pa.array([number, number], pa.int32()), pa.array([False, True]), pa.array([int(counts[a:b].sum()), 0]),
                 pa.array([b"", keys[a:b].tobytes()]), pa.array([b"", counts[a:b].astype(np.int64).tobytes()])],
                names=["part", "body", "mass", "keys", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            lang, langs = coded_langs(batch.column(0))
            lang = hash_names(langs)[lang] if len(langs) else np.zeros(0, np.uint64)
            for row, texts in text_slices(batch.column(1)):
                words = cut_words(texts, KINDS)
                if not len(words.code):
                    continue
                for _, hashes in phrase_hashes(words, hash_names(words.names), lang[row:], longest):
                    held.append(hashes)
                    size += len(hashes)
                if size >= HELD_HASHES:
                    yield from sums(held)
                    held, size = [], 0
        if size:
            yield from sums(held)

    def survivors(part: int, summary: MisraGries) -> pa.RecordBatch:
        summary.settle()
        keys = summary.keys[summary.counts + summary.error >= least].astype(np.uint64)
        slots = ((np.uint64(part) << np.uint64(32)) + keys) >> np.uint64(shift + 32 - MOST_FILTER_BITS)
        return pa.RecordBatch.from_arrays([pa.array(np.unique(slots).astype(np.int64))], names=["slot"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = -1, 0, None
        for batch in batches:
            for number, body, own, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if number != part:
                    if summary:
                        yield survivors(part, summary)
                    part, mass, summary = number, 0, None
                if not body:
                    mass += own
                    continue
                summary = summary or MisraGries(mass // least + 1)
                summary.merge(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.int64))
        if summary:
            yield survivors(part, summary)

    summaries = docs.mapInArrow(summarise, SUMMARY).repartition(parts, "part").sortWithinPartitions("part", "body")
    return build_filter(summaries.mapInArrow(merge, "slot long"), MOST_FILTER_BITS)


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST,
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts of all words and phrases that occur ``least`` times or more in a language.

    Columns: lang, size (words in the phrase), phrase, n.  The row of size 0 counts all word occurrences.
    """
    chosen = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    octets = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = docs.sparkSession.sparkContext.broadcast(frequent_filter(chosen, octets, least, longest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, langs = coded_langs(batch.column(0))
            hashes = hash_names(langs)
            for row, texts in text_slices(batch.column(1)):
                words = cut_words(texts, KINDS)
                if len(words.code):
                    yield from chunk_counts(words, lang[row:], langs, hashes)

    def chunk_counts(words: Words, lang: np.ndarray, langs: pa.Array, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        of_word = lang[words.row]
        total = np.bincount(of_word, minlength=len(langs))
        some = np.flatnonzero(total)
        yield rows(langs.take(pa.array(some)), 0, pa.array([""] * len(some)), total[some])
        own, group = len(words.names), of_word
        for length, (at, found) in enumerate(phrase_hashes(words, hash_names(words.names), hashes[lang], longest), 1):
            # Numbers stand for (language, words so far); equal numbers mean equal phrases.
            group = group[at] if length == 1 else renumbered[np.searchsorted(before, at)]
            _, first, renumbered, n = np.unique(group * own + words.code[at + length - 1], return_index=True,
                                                return_inverse=True, return_counts=True)
            before = at
            kept = known.value.has(found[first])
            begin = at[first[kept]]
            parts = [words.names.take(pa.array(words.code[begin + k])) for k in range(length)]
            phrase = pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0]
            yield rows(langs.take(pa.array(of_word[begin])), length, phrase.cast(pa.string()), n[kept])

    def rows(lang: pa.Array, size: int, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([lang, pa.array(np.full(len(n), size, np.int32)), phrase, pa.array(n.astype(np.int64))],
                                          names=["lang", "size", "phrase", "n"])

    counted = chosen.mapInArrow(count, "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def exact_score(a: str, left: str, right: str) -> F.Column:
    """floor(SCALE * a * a / (left * right)) without rounding; products may pass 64 bits."""
    return F.expr(f"cast({SCALE}L * cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)) "
                  f"div (cast({left} as decimal(19,0)) * cast({right} as decimal(19,0))) as long)")


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by score.

    Columns: lang, rank, phrase, a (its count), l and r (counts of its parts), n (words of the language), score.
    """
    counts = stored(count_phrases(docs, least, longest, text_col, lang_col), "phrase-counts")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    of = lambda name, n: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).withColumn(
        "score", exact_score("a", "l", "r"))
    lowest = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = (phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    apart = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("a")))

    # The best of each share of a language first, so that no task ranks all phrases of a large one.
    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = apart.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
