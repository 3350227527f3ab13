"""The comparison of sources against plain loops, over small made-up texts and a small table."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from orderlake.llm.ragged import BATCH_BYTES
from orderlake.llm.source_audit import source_differences


def by_hand(rows: list[tuple], least: int = 30, top: int = 50) -> set[tuple]:
    used: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[str, Counter] = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        used[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in used}:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {source: counts for (l, source), counts in used.items() if l == lang}
        by_source, usual = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for source, p in by_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in by_source.items() if other != source]
            more = [(usual[t] - p[t], t.encode()) for t in kept if own[source][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def texts() -> list[tuple]:
    """Made-up texts: short and very long terms, scripts, empty ones, and a source without any kept term."""
    draw = random.Random(5)
    terms = ["a", "the", "The", "thereafter", "thereabouts", "é", "École", "日本", "x1y", "under_score", "b" * 40, "b" * 41, "c" * 300, "word", "words"]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s3", None]), " ".join(draw.choices(terms, k=draw.randint(0, 6))))
            for _ in range(500)]
    return rows + [("en", "silent", None), ("en", "digits", "1 2 3"), ("xx", "a", ""), ("xx", "b", "rare"), ("yy", "alone", "rare"), *rows[:40]]


@pytest.mark.parametrize("least", [30, 60])
def test_differences_equal_plain_loops(spark, least):
    docs = spark.createDataFrame([(*row, i, "x") for i, row in enumerate(texts())], "lang string, source string, text string, total long, term string")
    rows = source_differences(docs, least, top=4).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == by_hand(texts(), least, 4)


def test_documents_equal_plain_loops(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = source_differences(docs).collect()
    assert {tuple(r) for r in got} == by_hand([(r["lang"], r["source"], r["text"]) for r in docs.collect()]) and len(got) == len(set(got))


def test_empty_table_has_no_differences(spark):
    assert source_differences(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_texts_reach_the_tasks_in_bounded_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    source_differences(spark.createDataFrame([("en", "a", "word")], "lang string, source string, text string"))
    assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) == BATCH_BYTES
