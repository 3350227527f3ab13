"""Classifiers on held-out documents, and personal data against plain regular expressions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from orderlake.llm import line_quality, personal_data, toxicity
from orderlake.llm.labelled import MOST_SAMPLE_CHARS, judged, training_sample
from tests.conftest import data_root

# Made-up texts with personal data in odd places.
PERSONAL = ["a@b.c_d@e.f.g", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4", "4111 1111 1111 1111, 4111-1111-1111-1111x 4111111111111112",
            "+49 (30) 123-456.78 9 +1 +12345678)", "😀 x@y.zé 4111111111111111", None, "", "9" * 30000, "a" * 30000 + "@", "0.0.0.0",
            "1.2.3.4" * 3, "x@y", "+1 (368) 555-0098 and +1 (368) 555-0098"]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@pytest.fixture(scope="module")
def tables(spark):
    root = f"{data_root()}/sf0.1"
    return spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")


# The table has only about 350 toxic documents to learn from, in four languages.
@pytest.mark.parametrize("judge, target, zeros, ones", [(line_quality.judge_quality, "quality", 0.97, 0.97),
                                                        (toxicity.judge_toxicity, "toxic", 0.95, 0.7)])
def test_held_out_accuracy(tables, judge, target, zeros, ones):
    docs, labels = tables
    scored = judge(docs.join(labels.select("doc_id"), "doc_id", "left_semi"), labels)
    known = scored.where("held_out").join(labels, "doc_id").select("predicted", target).toPandas()
    right = known["predicted"] == known[target]
    assert len(known) > 500
    assert right[known[target] == 0].mean() >= zeros and right[known[target] == 1].mean() >= ones


@pytest.mark.parametrize("module, constant", [(line_quality, 1.0), (toxicity, 0.0)])
def test_without_labels_texts_score_alike(spark, module, constant):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "a\n\nb", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    keep = module.keep_good if module is line_quality else module.drop_toxic
    assert keep(docs, labels).collect() == docs.collect()
    assert set(module.scorer(docs, labels)(["", "x"]).tolist()) == {constant}
    assert keep(docs.limit(0), labels).count() == 0


def test_trained_models_take_odd_texts():
    texts = ["good words stay here\nand more of them follow"] * 20 + ["BAD!! | WORDS!! | scumling"] * 20
    labels = np.repeat([1.0, 0.0], 20)
    odd = ["", "\n\n\n", " ", "�😀", "x " * 40000, "good words stay here"]
    field = line_quality.train_field(texts, labels)
    scores = field.score(odd)
    assert np.isfinite(scores).all() and scores[-1] > field.score(texts[-1:])[0]
    net = toxicity.train_network(texts, 1 - labels)
    scores = toxicity.score_texts(odd + ["scumling!!"], net, toxicity.input_table(net))
    assert np.isfinite(scores).all() and scores[-1] > scores[-2]


def test_gradients_match_differences():
    net, draw = toxicity.GatedNetwork(1), np.random.default_rng(0)
    vectors = draw.standard_normal((9, toxicity.WIDTH)).astype(np.float32)
    places, labels = draw.integers(-1, 9, (5, 6)), np.array([0, 1, 0, 1, 1], np.float32)
    places[:, 0] = 3

    def loss() -> float:
        grown = np.vstack([vectors, np.zeros((1, toxicity.WIDTH), np.float32)])
        at, present = places.T, (places.T >= 0).astype(np.float32)
        states = np.concatenate([net._states([net._gates(grown[x], s) for x in at], list(present), s) for s in "fb"], 1)
        p = toxicity.sigmoid(net.p["out"] @ net._pool(states, present)[1] + net.p["bias"])
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    grad, to_vectors = net.gradients(vectors, places, labels)
    for array, g in [(net.p[k], grad[k]) for k in ("out", "attend", "in_f", "own_b", "gate_f")] + [(vectors, to_vectors)]:
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        held, step = array[at], 1e-2
        array[at] = held + step
        up = loss()
        array[at] = held - step
        down = loss()
        array[at] = held
        assert abs((up - down) / (2 * step) - g[at]) < 0.05 * abs(g[at]) + 1e-4


def passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_equal_plain_matching(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PERSONAL)], "doc_id long, text string, spans string")
    rows = personal_data.span_digests(docs, personal_data.BoostedTrees()).orderBy("doc_id").collect()
    for text, row in zip(PERSONAL, rows):
        text = text or ""
        found = {k: [m for m in re.finditer(p, text) if passes(k, m.group())] if len(text) < 20000 else [] for k, p in PATTERNS.items()}
        spans = ",".join(f"{k}:{m.start()}:{m.end()}" for k, own in found.items() for m in own)
        assert [row[f"n_{k}"] for k in PATTERNS] == [len(own) for own in found.values()]
        assert row["spans"] == spans and row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_redaction_adds_hidden_addresses_and_keeps_columns(spark, tables):
    model = personal_data.train_trees(tables[0])
    docs = spark.createDataFrame([(1, "write to ann.42 at mail8 dot example dot com now", "x"), (2, "a@b.c, call +1 (368) 555-0098.", "x"), (3, None, "x"),
                                  (4, "nothing here", None)], "doc_id long, text string, _n string")
    redacted = personal_data.redact(docs, model)
    assert redacted.columns == docs.columns
    assert [r["text"] for r in redacted.orderBy("doc_id").collect()] == ["write to [EMAIL] now", "[EMAIL], call [PHONE].", None, "nothing here"]


def test_redaction_adds_addresses_with_plain_dots_or_capitals(spark, tables):
    model = personal_data.train_trees(tables[0])
    # Made-up addresses.
    hidden = ["ann.42 (at) example.com", "ann.42 [at] mail.example.com", "ann.42 AT example DOT com"]
    docs = spark.createDataFrame([(i, f"write to {t} now") for i, t in enumerate(hidden)] + [(9, "we met at noon. Then we left at 5.")], "doc_id long, text string")
    redacted = [r["text"] for r in personal_data.redact(docs, model).orderBy("doc_id").collect()]
    assert redacted == ["write to [EMAIL] now"] * 3 + ["we met at noon. Then we left at 5."]


def test_training_examples_are_bounded_and_copies_count_once(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(personal_data, "boost", lambda x, y: sizes.append(len(y)))
    # Made-up addresses and numbers.
    once = spark.createDataFrame([("a@b.example, 1.2.3.4",), ("c@d.example 1234567",)], "text string")
    personal_data.train_trees(once)
    personal_data.train_trees(once.crossJoin(spark.range(50)).select("text"))
    monkeypatch.setattr(personal_data, "MOST_EXAMPLES", 4, raising=False)
    personal_data.train_trees(once)
    assert sizes[0] == sizes[1] > 4 and sizes[2] == 4


def test_long_texts_stand_in_where_a_label_has_no_others(spark):
    # Made-up texts: all of label 1 are long, and half of label 0.
    long = "a line of a long book\n" * 1000
    docs = spark.createDataFrame([(i, long if i % 4 else "short") for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    texts, known = training_sample(docs, labels, "toxic", 10)
    assert known.tolist().count(0) == known.tolist().count(1) == 10
    assert {t for t, k in zip(texts, known) if k == 0} == {"short"}
    assert all(len(t) <= MOST_SAMPLE_CHARS and set(t.split("\n")) == {"a line of a long book"} for t, k in zip(texts, known) if k)


def test_columns_of_any_name_come_through(spark):
    docs = spark.createDataFrame([(1, "mail a@b.example", 0.5, "e", "r", "t")], "doc_id long, text string, _score double, _email string, row string, _spans string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, labels).collect() == line_quality.keep_good(docs, labels).collect() == docs.collect()
    assert [tuple(r) for r in personal_data.redact(docs, personal_data.BoostedTrees()).collect()] == [(1, "mail [EMAIL]", 0.5, "e", "r", "t")]


def test_splits_reach_over_all_values():
    assert personal_data.split_values(np.array([3, 1, 2, 1])).tolist() == [1, 2]
    many = personal_data.split_values(np.arange(1000.0))
    assert len(many) == 64 and many[0] == 0 and many[-1] == 998


def test_judged_columns(spark):
    scores = spark.createDataFrame([(1, 0.2), (None, 0.9)], "doc_id long, score double")
    assert [tuple(r)[2:] for r in judged(scores, 0.3).collect()] == [(0.2, 0), (0.9, 1)]


def test_training_holds_the_parts_of_few_words_at_once(monkeypatch):
    """The memory of the n-grams grows with their number alone, and slices change no result."""
    import tracemalloc
    # Hand-made words.
    words = [f"word{number * 7919}part{number}" for number in range(60_000)]
    tracemalloc.start()
    whole, grams, count = toxicity.word_grams(words)
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 3 * held
    toxic, clean = np.arange(len(words)) % 3, np.arange(len(words)) % 5
    odds = toxicity.log_odds(grams, count, toxic, clean)
    monkeypatch.setattr(toxicity, "SLICE", len(words))
    for got, want in zip((whole, grams, count, odds), (*toxicity.word_grams(words), toxicity.log_odds(grams, count, toxic, clean))):
        assert np.array_equal(got, want)
