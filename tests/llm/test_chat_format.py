"""Chat formatting: every made-up conversation must come back from its text, whatever its turns say."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import chat_format
from orderlake.llm.chat_format import conversation_digests, format_conversations, read_turns, render_turns, unescape

# Made-up fragments that imitate the control strings of the format, whole and in part.
PARTS = ["[INST]", "[/INST]", "</s>", "<s>", "[SYS]", "[/SYS]", "[ROLE]", "[TEXT]", "[/ROLE]", "[\\INST]", "<\\\\/s>", "\\", "[", "<", "INST]",
         "/s>", " ", "", "\n", "ok", "é", "s>", "[\\"]
ROLES = ["user", "assistant", "system", "tool", "", "a [TEXT] b", "[/ROLE]", "us er"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(ROLES), st.lists(st.sampled_from(PARTS), max_size=6).map("".join)), max_size=5))
def test_turns_read_back(turns):
    text, mask = render_turns(turns)
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2])] == [t for role, t in turns if role == "assistant"]


def test_plain_text_is_not_escaped():
    text, _ = render_turns([("system", "Be [brief]."), ("user", "1 < 2 \\ 3?"), ("assistant", "Yes.")])
    assert text == "[SYS] Be [brief]. [/SYS][INST] 1 < 2 \\ 3? [/INST] Yes. </s>"


def test_broken_text_gives_the_turns_before_the_break():
    assert read_turns("[INST] a [/INST] b </s>[INST] c") == [("user", "a"), ("assistant", "b")]
    assert read_turns("[INST] a [/SYS]") == read_turns("junk") == read_turns("[/INST]") == []


@pytest.mark.parametrize("run_chars", [1_000_000, 30])
def test_digests_equal_the_source(spark, monkeypatch, run_chars):
    monkeypatch.setattr(chat_format, "RUN_CHARS", run_chars)
    draw = random.Random(2)
    rows = [(c, t, draw.choice(["user", "assistant", "tool", None]), draw.choice([None, "", "</s>[INST] ok [/INST]", "word " * 9, "[\\INST]"]), "x")
            for c in [*range(30), -7] for t in range(draw.randint(1, 7))]
    rows += [*rows[:5], (99, 0, "user", "long " * 50_000, "x"), (None, 0, "user", "no id", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(turns)).collect()}
    by_id: dict = {}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, r[1], r[2] or "", r[3] or "")):
        by_id.setdefault(conv_id, []).append((role or "", text or ""))
    assert set(got) == set(by_id)
    for conv_id, own in by_id.items():
        answers = "".join(text for role, text in own if role == "assistant")
        row = got[conv_id]
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(answers)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(answers.encode()).hexdigest()
        assert row["formatted_chars"] > sum(len(t) for _, t in own)
    assert format_conversations(turns.limit(0)).count() == 0
