"""Phrase mining against brute force, over small made-up texts and a small table."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlake.llm import phrases
from orderlake.llm.phrases import MisraGries, mine_phrases


def by_hand(rows: list[tuple], least: int = 10, longest: int = 3, top: int = 2000) -> dict[str, list[tuple]]:
    """Every phrase counted in plain loops: (phrase, a, l, r, n, score) per language, in rank order."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        own = counts[lang if lang is not None else "und"]
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        frequent = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * c >= 50 * own[p[i:j]]}
        kept = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                kept.append((" ".join(p), a, left, right, n, score))
        if kept:
            out[lang] = sorted(kept, key=lambda r: (-r[5], -r[1], r[0].encode()))[:top]
    return out


def found(docs, **options) -> dict[str, list[tuple]]:
    out: dict[str, list[tuple]] = {}
    for row in mine_phrases(docs, **options).orderBy("lang", "rank").collect():
        own = out.setdefault(row["lang"], [])
        own.append(tuple(row)[2:])
        assert row["rank"] == len(own)
    return out


def texts() -> list[tuple]:
    """Made-up texts with punctuation, odd white space, several scripts, repeated rows and very common words."""
    draw = random.Random(3)
    words = ["the", "The", "a", "é", "É", "日本", "x-y", "b c", "new", "york", "city", "''", " "]
    marks = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", "; ", "!"]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 40))))
            for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("xx", "   "), ("en", "new york city " * 3000), ("de", "la la la la " * 40), *rows[:20]]


@pytest.mark.parametrize("range_mass,held", [(1 << 21, 3 << 20), (500, 2000)])
def test_phrases_equal_brute_force(spark, monkeypatch, range_mass, held):
    monkeypatch.setattr(phrases, "RANGE_MASS", range_mass)
    monkeypatch.setattr(phrases, "HELD_HASHES", held)
    docs = spark.createDataFrame([(t, lang, i, "x") for i, (lang, t) in enumerate(texts())], "text string, lang string, n long, phrase string")
    assert found(docs) == by_hand(texts())
    assert found(docs, top=3) == by_hand(texts(), top=3)


def test_documents_equal_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert found(docs) == by_hand([(r["lang"], r["text"]) for r in docs.collect()])


def test_empty_table_has_no_phrases(spark):
    assert found(spark.createDataFrame([], "text string, lang string")) == {}


def test_merged_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(40), 12), draw.integers(1000, 10**6, 30_000), np.full(9_000, 7)]).astype(np.uint32)
    draw.shuffle(keys)
    summary = MisraGries(len(keys) // 10 + 1)
    for share in np.array_split(keys, 25):
        own, counts = np.unique(share, return_counts=True)
        summary.merge(own, counts.astype(np.int64))
    summary.settle()
    assert len(summary.keys) <= summary.capacity and summary.error < 10
    assert set(range(40)) <= set(summary.keys.tolist())
