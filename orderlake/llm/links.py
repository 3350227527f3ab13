"""Links between similar rows: connected components and work on groups in blocks.

A group of candidates may be large, so its members are dealt to blocks and each
pair of blocks is one piece of work.  A piece returns, per member, the number of
its links, and stars that connect linked members - never one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import fresh_folder

#: Members of a block: the most rows that a piece of work holds is twice this.
BLOCK = 1024


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage and survives lost executors."""
    path = f"{fresh_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that ``edges`` (a, b) names: columns id, component.

    Alternates two star contractions: every id hangs its larger neighbours, then
    its smaller ones, on the smallest id it knows.  Both keep what is connected, and the
    edges end as one star per component.  Rounds grow with the logarithm of the
    longest chain; each is stored, so that no plan grows.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        joined = both.join(least, "a")
        moved = joined.where(F.col("b") > F.col("a")) if larger else joined
        hung = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        return hung if larger else hung.union(least.select("a", F.col("m").alias("b")))

    def tidy(edges: DataFrame) -> DataFrame:
        """Distinct edges from the larger to the smaller id."""
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = stored(tidy(edges), "edges")
    before = mark(edges)
    while True:
        edges = stored(tidy(hang(tidy(hang(edges, True)), False)), "edges")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def deal_blocks(members: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """``members`` once for each piece of work it belongs to, with columns first, second and side.

    A group of up to ``block`` members is one piece.  A larger one is split into
    blocks by a hash of the member, and every two blocks meet in one piece; side
    is 0 in the first block and 1 in the second.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block).cast("int")
    dealt = members.join(sizes, group).withColumn("_blocks", blocks).withColumn(
        "_own", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
    return (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("first", F.least("_own", "_other")).withColumn("second", F.greatest("_own", "_other"))
            .withColumn("side", (F.col("_own") > F.col("_other")).cast("int")).drop("_n", "_blocks", "_own", "_other"))


def pieces(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of whole groups from batches that are sorted by ``keys``; only the last group of a batch waits for the next."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        cut = group_starts(table, keys)[-1]
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held = table.slice(cut)
    if held is not None:
        yield held.combine_chunks()


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """The first row of each group of equal keys."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def group_pairs(starts: np.ndarray, rows: int, side: np.ndarray, alone: np.ndarray,
                most: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows (a < b) of each group, in chunks of about ``most`` pairs.

    Where a group is the meeting of two blocks (not ``alone``), pairs within one side are left out.
    """
    ends = np.append(starts[1:], rows)
    sizes = ends - starts
    last = np.repeat(ends, sizes)
    follow = last - np.arange(rows) - 1
    total, a = np.concatenate([[0], np.cumsum(follow)]), 0
    whole = np.repeat(alone, sizes)
    while a < rows:
        b = max(a + 1, int(np.searchsorted(total, total[a] + most, side="right")) - 1)
        count = follow[a:b]
        left = np.repeat(np.arange(a, b), count)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        fits = whole[left] | (side[left] != side[right])
        yield left[fits], right[fits]
        a = b


def stars(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows as stars: each linked row's id, and the least id that it is connected to here."""
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = ids.copy()
    while True:
        low = np.minimum(least[a], least[b])
        if np.array_equal(low, least[a]) and np.array_equal(low, least[b]):
            break
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
    linked = np.unique(np.concatenate([a, b]))
    linked = linked[least[linked] != ids[linked]]
    return ids[linked], least[linked]


def collect_links(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows (id, links, star) into the number of links per id, and the component of each linked id."""
    found = stored(found, "links")
    counts = found.where("links > 0").groupBy("id").agg(F.sum("links").alias("links"))
    return counts, components(found.where("star is not null").select(F.col("id").alias("a"), F.col("star").alias("b")))


LINK_COLUMNS = "id long, links long, star long"


def link_rows(ids: np.ndarray, links: np.ndarray, star: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """One batch of LINK_COLUMNS: link counts of ids that have any, and stars."""
    some = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids[some], star[0]]), pa.int64()),
         pa.array(np.concatenate([links[some], np.zeros(len(star[0]), np.int64)]).astype(np.int64)),
         pa.array(np.concatenate([np.zeros(len(some), np.int64), star[1]]), pa.int64(),
                  mask=np.arange(len(some) + len(star[0])) < len(some))], names=["id", "links", "star"])
