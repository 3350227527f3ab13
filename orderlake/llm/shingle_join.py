"""Join texts whose sets of word n-grams have a Jaccard similarity of at least a threshold.

1. Equal texts are folded into one class, so that any number of copies costs one row.
2. Each class gets HASHES MinHash values.  Classes that share a band of ROWS values
   are candidates, and those connected by shared bands form a family.  Two texts at the
   threshold share no band with a probability of about 1e-5, closer ones less.
3. Within a family MinHash values are compared a few at a time.  With a uniform
   prior, the similarity of a pair with m of n values equal follows a Beta
   distribution; the pair is dropped once the probability that it reaches the threshold
   is below TOLERANCE.  The n-gram sets of the pairs that are left are compared exactly.

Large families are compared block by block, and return link counts and stars
instead of pairs.

Words are what white space separates; a text of fewer words than an n-gram counts
as one n-gram.  Defined results: null and wordless texts and null ids link with
nothing; rows that repeat an id return once per row; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.links import (LINK_COLUMNS, collect_links, components, deal_blocks, group_pairs, group_starts,
                                 link_rows, pieces, stars, stored)
from orderlake.llm.ragged import WordTable, held, limit_batches, starts_of, take_rows, text_chunks
from orderlake.operators.joins import broadcast_if_small

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 28, 5
HASHES = BANDS * ROWS
STEP, TOLERANCE = 10, 1e-6
#: Members of a block of a large family, whose texts a task holds at once.
BLOCK = 512
#: Most members of families that are sent to every task instead of shuffling all texts.
MOST_SENT = 1_000_000

_draw = np.random.default_rng(5)
FACTORS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
SHIFTS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
PLACES = _draw.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word."""
    hashes = [xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words]
    return np.array(hashes, np.uint64), np.ones(len(words), np.int64)


def shingles(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the n-grams of all texts in one flat array, and their number per text."""
    table = held("word hashes", lambda: WordTable(word_hashes, limit=300_000, keep=200_000))
    rows, count = table.lookup([t.split() for t in texts])
    if not len(rows):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    hashes = table.flat[rows]
    left = np.repeat(np.cumsum(count), count) - np.arange(len(hashes))
    value = np.zeros(len(hashes), np.uint64)
    for n in range(min(words, len(hashes))):
        value[: len(hashes) - n] += np.where(left[: len(hashes) - n] > n, hashes[n:] * PLACES[n], np.uint64(0))
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(29)
    first = np.arange(len(hashes)) == np.repeat(starts_of(count), count)
    return value[(left >= words) | first], np.where(count > 0, np.maximum(count - words + 1, 1), 0)


def min_hashes(flat: np.ndarray, count: np.ndarray) -> np.ndarray:
    """MinHash values [text, HASHES]; every text must have an n-gram."""
    short, starts = (flat >> np.uint64(32)).astype(np.uint32), starts_of(count)
    values = np.empty((HASHES, len(count)), np.uint32)
    for k in range(HASHES):
        values[k] = np.minimum.reduceat(short * FACTORS[k] + SHIFTS[k], starts)
    return values.T.copy()


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per text and band."""
    bands = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
    key = (bands * PLACES[:ROWS]).sum(2, dtype=np.uint64) + PLACES[8: 8 + BANDS]
    return ((key ^ (key >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After n compared values: the fewest equal ones with which a pair may still reach the similarity.

    With a uniform prior, P(similarity reached | m of n equal) is the probability
    of at most m successes in n + 1 trials of that similarity.
    """
    least = {}
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least[n] = m
    return least


def prune(values: np.ndarray, a: np.ndarray, b: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs as soon as their compared values make the similarity too unlikely."""
    equal = np.zeros(len(a), np.int64)
    for n, fewest in least.items():
        if not len(a):
            break
        equal += (values[a, n - STEP: n] == values[b, n - STEP: n]).sum(1)
        keep = equal >= fewest
        a, b, equal = a[keep], b[keep], equal[keep]
    return a, b


def verify(codes: np.ndarray, count: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """True for pairs whose sets (rows of ``codes``) have at least this Jaccard similarity."""
    result, starts = np.zeros(len(a), bool), starts_of(count)
    if not len(a):
        return result
    order = np.argsort(a, kind="stable")
    held = np.zeros(int(codes.max()) + 1, bool)
    begins = np.flatnonzero(np.diff(a[order], prepend=-1))
    for begin, end in zip(begins, np.append(begins[1:], len(a))):
        at, own = order[begin:end], a[order[begin]]
        mine, others = codes[starts[own]: starts[own] + count[own]], b[at]
        held[mine] = True
        shared = np.add.reduceat(held[take_rows(codes, starts[others], count[others])].astype(np.int64), starts_of(count[others]))
        held[mine] = False
        result[at] = shared >= similarity * (count[own] + count[others] - shared) - 1e-9
    return result


def distinct_codes(flat: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, numbered from 0: (flat array, number per text)."""
    codes = np.unique(flat, return_inverse=True)[1].astype(np.int64)
    size = int(codes.max()) + 1
    both = np.unique(np.repeat(np.arange(len(count)), count) * size + codes)
    return both % size, np.bincount(both // size, minlength=len(count))


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, class_id (the least id it is connected to by links) and n_links (other documents linked to it)."""
    limit_batches(docs.sparkSession)
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in text_chunks(batch.column(1).to_pylist()):
                flat, count = shingles(chunk)
                some = np.flatnonzero(count)
                keys = band_keys(min_hashes(flat, count[some])) if len(some) else np.zeros((0, BANDS), np.int64)
                offsets = np.concatenate([[0], np.cumsum(np.where(count > 0, BANDS, 0))]).astype(np.int32)
                content = [xxhash.xxh128_digest(t.encode("utf-8", "surrogatepass")) if n else None for t, n in zip(chunk, count)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(chunk)), pa.array(content, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))], names=["doc_id", "content", "bands"])
                done += len(chunk)

    described = stored(chosen.mapInArrow(describe, "doc_id long, content binary, bands array<long>"), "shingles")
    able = described.where("content is not null and doc_id is not null")
    folded = stored(able.groupBy("content").agg(F.min("doc_id").alias("id"), F.countDistinct("doc_id").alias("copies")), "texts")
    first = able.join(folded, (able["doc_id"] == folded["id"]) & (able["content"] == folded["content"])).select("id", "bands")
    buckets = first.select("id", F.posexplode("bands").alias("band", "key")).select("id", F.xxhash64("band", "key").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("top")).where("hub < top")
    near = buckets.join(shared, "bucket").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    families = components(near).join(folded, "id").select("id", "copies", "component", "content")
    members = broadcast_if_small(stored(families, "families"), MOST_SENT)
    # An id may repeat with another text, so the text must be the one that was folded.
    texts = chosen.join(members, chosen["doc_id"] == members["id"]).select("id", "copies", "component", "content", "text")
    keys = ["component", "first", "second"]
    work = deal_blocks(stored(texts.dropDuplicates(["id", "content", "text"]), "members"), "component", "id", BLOCK)
    work = work.repartition(*keys).sortWithinPartitions(*keys)
    least = least_matches(similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, keys):
            texts = [t if xxhash.xxh128_digest(t.encode("utf-8", "surrogatepass")) == c else ""
                     for t, c in zip(piece["text"].to_pylist(), piece["content"].to_pylist())]
            flat, count = shingles(texts)
            some = count > 0
            ids, copies = piece["id"].to_numpy(), piece["copies"].to_numpy()
            values = np.zeros((len(ids), HASHES), np.uint32)
            values[some] = min_hashes(flat, count[some])
            codes, sizes = distinct_codes(flat, count)
            starts, links = group_starts(piece, keys), np.zeros(len(ids), np.int64)
            alone = (piece["first"].to_numpy() == piece["second"].to_numpy())[starts]
            found_a, found_b = [], []
            for a, b in group_pairs(starts, len(ids), piece["side"].to_numpy(), alone):
                a, b = prune(values, *(x[some[a] & some[b]] for x in (a, b)), least)
                good = verify(codes, sizes, a, b, similarity)
                found_a.append(a[good])
                found_b.append(b[good])
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found_a, found_b))
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            yield link_rows(ids, links, stars(a, b, ids))

    counts, joined = collect_links(work.mapInArrow(compare, LINK_COLUMNS))
    classes = (folded.join(counts, "id", "left").join(joined, "id", "left")
               .select("content", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("class_id")))
    return described.join(classes, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that a kept one resembles: of each class the document of the least id stays.

    Rows without an id or without words stay; of rows that repeat a kept id with words, one stays.
    """
    classes = join_similar(docs, similarity)
    dropped = classes.where("doc_id != class_id").select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("_n")).where("_n > 1").select("doc_id")
    kept = docs.join(broadcast_if_small(dropped, MOST_SENT), "doc_id", "left_anti")
    once = broadcast_if_small(repeated, MOST_SENT)
    return kept.join(once, "doc_id", "left_anti").unionByName(kept.join(once, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
