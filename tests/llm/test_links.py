"""Similar texts, similar vectors, nearest vectors and URL rules against brute force, over small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import links, shingle_join, url_rules, vector_dedup, vector_search


def reach(pairs: dict[int, set[int]]) -> dict[int, int]:
    """The least id reachable from each id."""
    least = {i: i for i in pairs}
    changed = True
    while changed:
        changed = False
        for i, others in pairs.items():
            low = min([least[i], *(least[j] for j in others)])
            for j in (i, *others):
                if least[j] != low:
                    least[j], changed = low, True
    return least


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 50), (50, 3), (50, 50), (60, 140)]
    found = {r["id"]: r["component"] for r in links.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 60 for i in [60, *range(100, 141)]} | {i: 7 for i in range(7, 30)} | {3: 3, 50: 3}


def texts() -> list[tuple]:
    """Made-up documents: a group of edited copies, exact copies, short and empty ones."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("aeioubcdfg") for _ in range(5))
    base = [word() for _ in range(120)]
    rows = []
    for i in range(60):
        own = list(base)
        for _ in range(draw.randint(0, 6)):
            own[draw.randrange(len(own))] = word()
        rows.append((i, " ".join(own), "x"))
    rows += [(100 + i, " ".join(base), "x") for i in range(5)] + [(200 + i, " ".join(word() for _ in range(90)), "x") for i in range(20)]
    return rows + [(300, "one two", None), (301, "one two", "x"), (302, "", "x"), (303, None, "x"), (304, "", "x"), (300, "one two", None),
                   (None, "one two", "x")]


@pytest.mark.parametrize("block", [512, 16])
def test_similar_texts_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rows = texts()
    grams = lambda t: {tuple(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))} if (t or "").split() else set()
    sets = {i: grams(t) for i, t, _ in rows if i is not None}
    near = {i: {j for j, b in sets.items() if j != i and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in sets.items()}
    least = reach(near)
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = shingle_join.join_similar(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] is not None:
            assert (row["class_id"], row["n_links"]) == (least[row["doc_id"]], len(near[row["doc_id"]])), row
    kept = shingle_join.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({least[i] for i in sets})
    assert shingle_join.join_similar(docs.limit(0)).count() == 0


def vectors() -> list[tuple]:
    """Made-up vectors: close groups, copies, and odd ones that take no part."""
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((4, 16))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + draw.standard_normal(16) * 0.25], i % 2) for i in range(120)]
    rows += [(200 + i, rows[5][1], rows[5][2]) for i in range(6)]
    return rows + [(300, None, 1), (301, [], 1), (302, [0.0] * 16, 1), (303, [float("nan")] * 16, 1), (304, [float("inf")] * 16, 1),
                   (305, rows[0][1], None), (306, [1.0, 2.0], 1), (307, [None] + [1.0] * 15, 1), (5, rows[5][1], rows[5][2])]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(vectors(), "vec_id long, embedding array<float>, label int")


def sound(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def test_similar_vectors_equal_brute_force(table):
    rows = {i: (np.array(v), label) for i, v, label in vectors() if sound(v) and label is not None}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    near = {i: {j for j, (b, m) in rows.items() if i != j and label == m and len(a) == len(b) and cosine(a, b) >= 0.93}
            for i, (a, label) in rows.items()}
    least, got = reach(near), vector_dedup.link_vectors(table).collect()
    assert len(got) == len(vectors())
    for row in got:
        i = row["vec_id"]
        assert (row["n_links"], row["component_id"]) == (len(near.get(i, ())), least.get(i, i))
        assert row["kept"] == (row["component_id"] == i)
    assert vector_dedup.link_vectors(table.limit(0)).count() == 0


def test_nearest_vectors_reach_recall(table):
    rows = {i: np.array(v) for i, v, _ in vectors() if sound(v)}
    got: dict[int, list] = {}
    for row in vector_search.search(table, F.col("vec_id") % 10 == 0, count=5, shard_rows=50).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append((row["score"], row["vec_id"]))
    hits = total = 0
    for i in (i for i in rows if i % 10 == 0):
        want = sorted((float(np.sqrt(((rows[i] - b) ** 2).sum())), j) for j, b in rows.items() if j != i and len(b) == len(rows[i]))[:5]
        assert got[i] == sorted(got[i])
        hits += len({j for _, j in want} & {j for _, j in got[i]})
        total += len(want)
    assert hits >= 0.9 * total
    assert vector_search.search(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("rows", [2, 8, 14, 40])
def test_small_tables_give_all_neighbours_they_have(spark, rows):
    draw = np.random.default_rng(rows)
    table = spark.createDataFrame([(i, draw.standard_normal(16).tolist()) for i in range(rows)], "vec_id long, embedding array<double>")
    found = vector_search.search(table, F.lit(True)).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {i: min(rows - 1, vector_search.NEAREST) for i in range(rows)}


def test_url_rules_equal_brute_force(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/fr/", "allow"), ("com", "/fr/xy", "block"), ("a.b.com", "/", "block")]
    hosts = ["org", "example.org", "www.Example.ORG", "notexample.org", "com", "b.com", "a.b.com", "x.a.b.com", "example.com:80", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/es/1?q#f", "/fr/", "/fr/xy", "?a/b", "#x")] * 3 + [None, "", "no scheme", "a://b://c/d"]

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, tail = rest[:end].lower(), rest[end:]
        path = tail[:min([tail.find(c) for c in "?#" if c in tail] or [len(tail)])]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in got} == {i: judge(u) for i, u in enumerate(urls)}
