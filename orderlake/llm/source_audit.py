"""How the word use of each source departs from that of the others in its language.

Terms are runs of letters.  A language keeps the terms that occur in enough of its
documents.  They are found by refining prefixes: all terms are cut to a few bytes, prefixes in too few
documents go with every term that begins with them, and the rest are extended until only
complete terms remain.

Every source of a language, and the language as a whole, then gives each kept term a smoothed
share of its occurrences, in whole parts of SCALE.  ``source_differences`` ranks the other
sources by the summed distance of shares, and the terms that a source uses more than its language does.

Defined results: a null text, language or source counts as empty; repeated rows count as often as
they occur; texts and terms of any length are read whole; a source without terms is compared by its
smoothed shares; an empty table gives no rows; other columns are ignored.  Ties go by the bytes of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.links import stored
from orderlake.llm.ragged import limit_batches
from orderlake.llm.wordbytes import (GAP, WORD, build_filter, count_distinct, cut_words, hash_names, mix, slots_of,
                                     text_slices)

LEAST_DOCS = 30
#: Bytes of the first prefixes; each level doubles them.
FIRST_BYTES = 8
#: Bytes of text that are counted at once.
CHUNK_BYTES = 16 << 20
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Follows a complete term; no term holds it.
END = b"\x00"

KINDS = np.full(256, WORD, np.uint8)
KINDS[0x00:0x41] = KINDS[0x5B:0x61] = KINDS[0x7B:0x80] = GAP

#: Cells of the table of shares that a task compares at once.
BLOCK_CELLS = 2_000_000


def named(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])


def ended(names: pa.Array) -> pa.Array:
    """Each term with its end mark."""
    return pc.binary_join_element_wise(names, pa.scalar(END, pa.binary()), pa.scalar(b"", pa.binary()))


def prefix_documents(docs: DataFrame, length: int, known: Broadcast | None) -> DataFrame:
    """Documents per language and prefix of ``length`` bytes; ``known`` passes what half that length left over."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            lang, langs, seeds = coded.indices.to_numpy().astype(np.int64), coded.dictionary, hash_names(coded.dictionary)
            for start, texts in text_slices(batch.column(1), CHUNK_BYTES):
                words = cut_words(texts, KINDS)
                row, code, names = words.row, words.code, ended(words.names)
                if known:
                    # A term that ended before was settled there; the others go on if their prefix did.
                    longer = np.asarray(pc.binary_length(names)) > length // 2
                    old = hash_names(pc.binary_slice(names, 0, length // 2))
                    kept = longer[code]
                    row, code = row[kept], code[kept]
                    kept = known.value.has(mix(seeds[lang[start + row]], old[code]))
                    row, code = row[kept], code[kept]
                if not len(code):
                    continue
                cut = pc.binary_slice(names, 0, length).dictionary_encode()
                prefixes = cut.dictionary
                once = pd.unique(row * len(prefixes) + cut.indices.to_numpy()[code])
                pairs, docs_of = count_distinct(lang[start + once // len(prefixes)] * len(prefixes) + once % len(prefixes))
                own, prefix = pairs // len(prefixes), pairs % len(prefixes)
                slots = slots_of(mix(seeds[own], hash_names(prefixes)[prefix]))
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(own)), prefixes.take(pa.array(prefix)), pa.array(slots),
                                                  pa.array(docs_of.astype(np.int64))], names=["lang", "prefix", "slot", "docs"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, prefix binary, slot long, docs long")
    return counted.groupBy("lang", "prefix", "slot").agg(F.sum("docs").alias("docs"))


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCS) -> DataFrame:
    """Terms in ``least`` documents or more of a language: lang, term, slot (their place in a filter)."""
    context, length, known, found = docs.sparkSession.sparkContext, FIRST_BYTES, None, None
    complete = F.col("prefix").endswith(F.lit(END))
    while True:
        level = stored(prefix_documents(docs, length, known).where(F.col("docs") >= least), "prefixes")
        terms = level.where(complete).select(
            "lang", F.expr("cast(substring(prefix, 1, octet_length(prefix) - 1) as string)").alias("term"), "slot")
        found = terms if found is None else found.unionByName(terms)
        unfinished = level.where(~complete)
        if unfinished.isEmpty():
            return found
        known = context.broadcast(build_filter(unfinished.select("slot")))
        length *= 2


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Occurrences of the kept ``terms`` per language and source, where there are any."""
    known = docs.sparkSession.sparkContext.broadcast(build_filter(terms.select("slot")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
            seeds, sources = hash_names(lang.dictionary), max(1, len(source.dictionary))
            group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
            for start, texts in text_slices(batch.column(2), CHUNK_BYTES):
                words = cut_words(texts, KINDS)
                names = max(1, len(words.names))
                pairs, n = count_distinct(group[start + words.row] * names + words.code)
                own, name = pairs // names, pairs % names
                kept = known.value.has(mix(seeds[own // sources], hash_names(ended(words.names))[name]))
                own, name = own[kept], name[kept]
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(own // sources)), source.dictionary.take(pa.array(own % sources)),
                     words.names.take(pa.array(name)).cast(pa.string()), pa.array(n[kept].astype(np.int64))],
                    names=["lang", "source", "term", "n"])

    counted = docs.mapInArrow(count, "lang string, source string, term string, n long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(terms.select("lang", "term"), ["lang", "term"])


def share(count: str, total: str, terms: str) -> F.Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    return F.expr(f"1 + cast({SCALE}L * cast({count} + {SMOOTHING} as decimal(20,0)) "
                  f"div cast({total} + {SMOOTHING} * {terms} as decimal(20,0)) as long)")


def pair_distances(shares: DataFrame) -> DataFrame:
    """Summed distances between the sources of a language, by their positions, from one array of shares per term."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            lang = coded.indices.to_numpy()
            for number in range(len(coded.dictionary)):
                own = batch.column(1).take(pa.array(np.flatnonzero(lang == number)))
                table = own.flatten().to_numpy().reshape(len(own), -1)
                sources = table.shape[1]
                for part in np.array_split(table, table.size // BLOCK_CELLS + 1):
                    for i in range(sources):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([coded.dictionary[number].as_py()] * sources), pa.array(np.full(sources, i, np.int32)),
                             pa.array(np.arange(sources, dtype=np.int32)), pa.array(np.abs(part - part[:, i:i + 1]).sum(0))],
                            names=["lang", "i", "j", "value"])

    return shares.mapInArrow(compare, "lang string, i int, j int, value long").groupBy("lang", "i", "j").agg(
        F.sum("value").alias("value"))


def source_differences(docs: DataFrame, least: int = LEAST_DOCS, top: int = TOP_TERMS, text_col: str = "text",
                       lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Ranked differences of every source: lang, source, part, item, value, rank.

    Part ``pair``: every other source of the language.  Part ``term``: up to ``top`` terms that the source
    uses more than its language.
    """
    limit_batches(docs.sparkSession)
    docs = named(docs, text_col, lang_col, source_col)
    terms = stored(frequent_terms(docs, least), "terms")
    counts = stored(term_counts(docs, terms), "term-counts")
    sources = docs.select("lang", "source").distinct()
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(sources.join(kept, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["terms", "total"]), "sources")

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("all"))
    wholes = groups.groupBy("lang").agg(F.sum("total").alias("all_total"), F.max("terms").alias("terms"))
    usual = whole.join(wholes, "lang").select("lang", "term", share("all", "all_total", "terms").alias("usual"))

    every = terms.select("lang", "term").join(groups, "lang").join(counts, ["lang", "source", "term"], "left").na.fill(0, ["n"])
    shared = every.withColumn("share", share("n", "total", "terms"))
    by_term = shared.groupBy("lang", "term").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("source", "share"))), lambda s: s["share"]).alias("shares"))
    order = groups.groupBy("lang").agg(F.array_sort(F.collect_list("source")).alias("sources"))
    pairs = (order.select("lang", "sources", F.posexplode("sources").alias("i", "source"))
             .select("lang", "source", "i", F.posexplode("sources").alias("j", "item")).where("i != j")
             .join(pair_distances(by_term.select("lang", "shares")), ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    used = counts.join(groups, ["lang", "source"]).join(usual, ["lang", "term"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (share("n", "total", "terms") - F.col("usual")).alias("value")).where("value > 0")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", place).unionByName(used.withColumn("rank", place).where(F.col("rank") <= top))
