"""Near-duplicate vectors by random-hyperplane sign hashing, exact cosines and connected components.

Equal vectors are folded into one first, so that a large group of copies costs
one row.  Each vector then gets one hash of BITS signs in each of TABLES tables;
vectors that share a hash and a label are compared by their exact cosine in
double precision.  A pair that meets in several tables is compared in the first
of them only.  Two vectors at the least cosine meet in some table with a
probability above 0.9995, closer ones with more.

Defined results: rows with a null, empty or zero vector, null or non-finite
components, or a null label link with nothing and are kept; rows that repeat an
id return once per row, and count as one vector where their vectors are equal;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.links import (LINK_COLUMNS, collect_links, deal_blocks, group_pairs, group_starts, link_rows,
                                 pieces, stars, stored)

TABLES, BITS, COSINE = 56, 16, 0.93


def usable(vector: Column) -> Column:
    """True for vectors of finite components that aren't all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ListArray | pa.ChunkedArray, kind: type = np.float64) -> list[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a list column as matrices, one per dimension: (rows, matrix)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    return [(rows := np.flatnonzero(sizes == d), flat[offsets[rows][:, None] + np.arange(d)].astype(kind))
            for d in np.unique(sizes)]


def sign_hashes(vectors: np.ndarray, tables: int, bits: int, seed: int = 11) -> np.ndarray:
    """One integer per vector and table, made of the signs against random hyperplanes."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits))


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = COSINE, tables: int = TABLES, bits: int = BITS) -> DataFrame:
    """Per row: its id, the number of other vectors linked to it, the least id it is connected to, and if it is that."""
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                                 F.col(label_col).cast("string").alias("label"))
                  .withColumn("able", usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
                  .withColumn("content", F.when(F.col("able"), F.xxhash64("label", "vector"))), "vectors")
    able = rows.where("able")
    folded = able.groupBy("content").agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies"))

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.zeros((batch.num_rows, tables), np.int64)
            for at, vectors in matrix(batch.column("vector")):
                hashes[at] = sign_hashes(vectors, tables, bits)
            offsets = pa.array(np.arange(batch.num_rows + 1) * tables, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(hashes.ravel().astype(np.int32)))],
                names=[*batch.schema.names, "hashes"])

    unique = able.dropDuplicates(["vec_id", "content"]).join(
        folded, (able["content"] == folded["content"]) & (able["vec_id"] == folded["id"])).select("id", "copies", "label", "vector")
    hashed = stored(unique.mapInArrow(hash_all, "id long, copies long, label string, vector array<float>, hashes array<int>"), "hashes")
    # Buckets travel as ids alone; the vectors join those of their buckets that hold others too.
    buckets = hashed.select("id", "label", F.posexplode("hashes").alias("bucket_table", "hash")).select(
        "id", "bucket_table", F.xxhash64("label", "bucket_table", "hash").alias("bucket"))
    dealt = deal_blocks(buckets, "bucket", "id").join(hashed.drop("label"), "id")
    keys = ["bucket", "first", "second"]
    work = dealt.repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, keys):
            ids, copies = piece["id"].to_numpy(), piece["copies"].to_numpy()
            table, links = piece["bucket_table"].to_numpy(), np.zeros(len(ids), np.int64)
            hashes = matrix(piece["hashes"], np.int32)[0][1]
            alone = piece["first"].to_numpy() == piece["second"].to_numpy()
            starts = group_starts(piece, keys)
            unit, size = {}, np.zeros(len(ids), np.int64)
            place = np.zeros(len(ids), np.int64)
            for at, part in matrix(piece["vector"]):
                unit[part.shape[1]] = part / np.linalg.norm(part, axis=1, keepdims=True)
                size[at], place[at] = part.shape[1], np.arange(len(at))
            found_a, found_b = [], []
            for a, b in group_pairs(starts, len(ids), piece["side"].to_numpy(), alone[starts], 200_000):
                # Met before: the pair is equal in a table with a smaller number.
                new = (hashes[a] == hashes[b]).argmax(1) == table[a]
                a, b = a[new & (size[a] == size[b])], b[new & (size[a] == size[b])]
                for d, vectors in unit.items():
                    own = size[a] == d
                    x, y = a[own], b[own]
                    near = np.einsum("ij,ij->i", vectors[place[x]], vectors[place[y]]) >= cosine
                    found_a.append(x[near])
                    found_b.append(y[near])
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found_a, found_b))
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            yield link_rows(ids, links, stars(a, b, ids))

    counts, joined = collect_links(work.mapInArrow(compare, LINK_COLUMNS))
    classes = (folded.join(counts, "id", "left").join(joined, "id", "left")
               .select("content", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    result = rows.join(classes, "content", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
