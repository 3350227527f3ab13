"""Nearest neighbours of a set of query vectors by forests of hash prefixes.

The vectors are dealt to shards of a bounded size.  Each shard builds a forest:
per tree one long hash string of signs for every vector, in a sorted array.  A
query descends all trees to the entries that share its longest prefix, and then
ascends all of them in step, one bit at a time, until enough candidates share the
prefix, or all do.  The candidates' exact distances give the shard's nearest, and the nearest
of all shards are merged.

Queries and vectors meet shard by shard; queries pass through in batches, so a
task holds one shard and one batch.

Defined results: rows with a null, empty or zero vector or null or non-finite
components take no part, as queries too; vectors of another dimension than the
query's are no candidates; rows that repeat an id and its vector count once; a query
without candidates has no rows; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.vector_dedup import usable

SHARD_ROWS = 20_000
TREES, DEPTH = 24, 24
#: The ascent stops when the trees together share this many times the shard's rows with the query, repeats
#: counted.  Vectors without any clusters need so many for a recall over 0.9; clustered ones need far fewer.
SHARE = 1.5
NEAREST = 10
FOUND_COLUMNS = "query_id long, vec_id long, score double"


class PrefixForest:
    """Sorted hash strings of a shard's vectors, one array per tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 3):
        self.ids, self.vectors, self.depth = ids, vectors, depth
        self.planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((trees, vectors.shape[1], depth))
        self.order, self.sorted = [], []
        for hashes in self.hashes(vectors):
            order = np.argsort(hashes, kind="stable")
            self.order.append(order)
            self.sorted.append(hashes[order])

    def hashes(self, vectors: np.ndarray) -> list[np.ndarray]:
        """One string of signs per tree and vector, as an integer whose first bit is the highest."""
        return [(vectors @ planes > 0) @ (1 << np.arange(self.depth - 1, -1, -1)) for planes in self.planes]

    def candidates(self, ids: np.ndarray, queries: np.ndarray, least: int, count: int) -> Iterator[np.ndarray]:
        """Per query the other rows that share a prefix with it, at the longest length that ``least`` entries of the
        trees and ``count`` different rows share; all other rows where there is no such length."""
        strings = self.hashes(queries)
        begin = np.empty((self.depth + 1, len(strings), len(queries)), np.int64)
        end = np.empty_like(begin)
        for length in range(self.depth + 1):
            rest = self.depth - length
            for t, (own, entries) in enumerate(zip(strings, self.sorted)):
                prefix = own >> rest << rest
                begin[length, t] = np.searchsorted(entries, prefix)
                end[length, t] = np.searchsorted(entries, prefix + (1 << rest))
        # A query meets its own row in every tree.
        enough = (end - begin).sum(1) - len(strings) * np.isin(ids, self.ids) >= least
        # Longer prefixes share fewer entries; length 0 shares all.
        level = np.where(enough.any(0), self.depth - enough[::-1].argmax(0), 0)
        for q, length in enumerate(level):
            for shorter in range(length, -1, -1):
                met = np.zeros(len(self.ids), bool)
                for order, a, b in zip(self.order, begin[shorter, :, q], end[shorter, :, q]):
                    met[order[a:b]] = True
                rows = np.flatnonzero(met)
                rows = rows[self.ids[rows] != ids[q]]
                if len(rows) >= count:
                    break
            yield rows

    def nearest(self, ids: np.ndarray, queries: np.ndarray, count: int, share: float) -> Iterator[tuple]:
        """The nearest candidates of each query as (query id, ids, Euclidean distances), ties to the smaller id."""
        for own, query, rows in zip(ids, queries, self.candidates(ids, queries, int(share * len(self.ids)), count)):
            distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
            best = np.lexsort((self.ids[rows], distance))[:count]
            yield own, self.ids[rows[best]], distance[best]


def search(vectors: DataFrame, is_query: Column, count: int = NEAREST, id_col: str = "vec_id",
           vector_col: str = "embedding", share: float = SHARE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (distance) of the ``count`` nearest found to each query row."""
    sound = (vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
             .dropDuplicates(["vec_id", "vector"]).withColumn("size", F.size("vector")))
    shards = max(1, -(-vectors.count() // shard_rows))
    # Vectors come before the queries of their shard.
    entries = sound.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("kind", F.lit(0))
    asked = sound.where("asks").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("kind", F.lit(1))
    dealt = (entries.unionByName(asked).drop("asks").repartition("size", "shard")
             .sortWithinPartitions("size", "shard", "kind", "vec_id"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, forest, current = [], None, None
        for batch in batches:
            size, shard, kind = (batch.column(c).to_numpy() for c in ("size", "shard", "kind"))
            border = np.flatnonzero((np.diff(size) != 0) | (np.diff(shard) != 0) | (np.diff(kind) != 0)) + 1
            for a, b in zip(np.append(0, border), np.append(border, batch.num_rows)):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                ids, rows = part.column("vec_id").to_numpy(), np.array(part.column("vector").to_pylist(), np.float64)
                key = (size[a], shard[a])
                if key != current:
                    held, forest, current = [], None, key
                if kind[a] == 0:
                    held.append((ids, rows))
                    continue
                if forest is None:
                    if not held:
                        continue
                    forest, held = PrefixForest(*(np.concatenate(x) for x in zip(*held))), []
                found = list(forest.nearest(ids, rows, count, share))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                    names=["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(find, FOUND_COLUMNS).dropDuplicates(["query_id", "vec_id"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
