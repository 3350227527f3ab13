r"""Conversations as training text that can be read back without loss.

Every turn is marked by control strings, and a loss mask covers the assistant's texts:

    <s>[SYS] text [/SYS][INST] text [/INST] answer </s>[ROLE] tool [TEXT] text [/ROLE]

A deterministic parser reads the rendered text back.  Where it does not recover the turns,
the texts from the first wrong turn on get their control strings escaped by a backslash after the first
character (``[\INST]``; one more where backslashes are there already), until both agree.

Defined results: a null text or role counts as empty; turns go by number, then role and text, and
repeated rows are repeated turns; an empty table gives no conversations; other columns are
ignored.  A conversation longer than RUN_CHARS comes as several rows, cut between turns, whose texts follow
one another by ``part``.  So a task holds no more than that and one turn, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_CHARS = 1_000_000
BEGIN, ASSISTANT, OTHER = "<s>", "assistant", ""
#: The control strings around the text of each role; any other role is named in its turn.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), ASSISTANT: ("", "</s>"), OTHER: ("[ROLE]", "[/ROLE]")}
NAMED = "[TEXT]"
CONTROLS = [BEGIN, NAMED, *(mark for pair in MARKS.values() for mark in pair if mark)]

_CONTROL = re.compile("(" + "|".join(map(re.escape, CONTROLS)) + ")")
_LIKE_CONTROL = re.compile(r"([<\[])(\\*)(?=" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")")
_ESCAPED = re.compile(_LIKE_CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)"))
_ROLE_OF = {pair[0]: role for role, pair in MARKS.items()}

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _LIKE_CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def write_turns(turns: list[Turn]) -> tuple[str, list[int]]:
    """The marked text of the turns, and where each assistant text starts and ends in it."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        first, last = MARKS.get(role or "-", MARKS[OTHER])
        head = first + " " if role in MARKS and role else f"{first} {role} {NAMED} "
        if role == ASSISTANT:
            mask += [at + len(head), at + len(head) + len(text)]
        parts += [head, text, " ", last]
        at += len(head) + len(text) + 1 + len(last)
    return "".join(parts), mask


def read_turns(text: str) -> list[Turn]:
    """The turns of a marked text, up to the first place that breaks the grammar."""
    pieces, turns, at = _CONTROL.split(text), [], 0
    # Texts stand at even places, control strings at odd ones.
    body = lambda i: unescape(pieces[i][1:-1]) if i < len(pieces) and len(pieces[i]) > 1 and pieces[i][0] == pieces[i][-1] == " " else None
    control = lambda i: pieces[i] if i < len(pieces) else ""
    while at + 1 < len(pieces):
        if pieces[at]:
            role, words, end = ASSISTANT, body(at), at + 1
        else:
            role, words, end = _ROLE_OF.get(control(at + 1)), body(at + 2), at + 3
            if role == OTHER:
                role, words, end = words, body(at + 4) if control(at + 3) == NAMED else None, at + 5
                if role in MARKS and role:
                    break
        if role is None or words is None or control(end) != MARKS.get(role or "-", MARKS[OTHER])[1]:
            break
        turns.append((role, words))
        at = end + 1
    return turns


def render_turns(turns: list[Turn]) -> tuple[str, list[int]]:
    """The marked text that reads back as ``turns``, and its loss mask."""
    written, sound = list(turns), 0
    while True:
        text, mask = write_turns(written)
        found = read_turns(text)
        if found == turns:
            return text, mask
        wrong = next((i for i, (a, b) in enumerate(zip(turns, found)) if a != b), min(len(found), len(turns) - 1))
        if wrong < sound:
            raise ValueError("escaped turns do not read back")
        written[wrong:] = [(role if role in MARKS else escape(role), escape(words)) for role, words in turns[wrong:]]
        sound = len(turns)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: conv_id, part, turns (their number), text, and loss_mask.

    The mask lists the start and end, in characters of ``text``, of every assistant text.
    """
    chosen = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                          F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    dealt = chosen.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, part, held, size, begun = None, 0, [], 0, False

        def row() -> pa.RecordBatch:
            text, mask = render_turns(held)
            start = "" if part else BEGIN
            return pa.RecordBatch.from_arrays(
                [pa.array([conversation], pa.int64()), pa.array([part], pa.int32()), pa.array([len(held)], pa.int32()),
                 pa.array([start + text]), pa.array([[at + len(start) for at in mask]], pa.list_(pa.int64()))],
                names=["conv_id", "part", "turns", "text", "loss_mask"])

        for batch in batches:
            for own, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
                other = not begun or own != conversation
                if held and (other or size >= RUN_CHARS):
                    yield row()
                    held, size, part = [], 0, part + 1
                if other:
                    conversation, part, begun = own, 0, True
                held.append((role, text))
                size += len(text)
        if held:
            yield row()

    return dealt.select("conv_id", "role", "text").mapInArrow(
        render, "conv_id long, part int, turns int, text string, loss_mask array<long>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, text under the loss mask, and their digests."""
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: list = []
        row = lambda: pa.RecordBatch.from_pydict({
            "conv_id": pa.array([own[0]], pa.int64()), "n_turns": [own[1]], "turns_sha256": [own[2].hexdigest()],
            "loss_chars": [own[3]], "loss_sha256": [own[4].hexdigest()], "formatted_chars": [own[5]]})
        for batch in batches:
            for conversation, part, text, mask in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "part", "text", "loss_mask"))):
                if part == 0:
                    if own:
                        yield row()
                    own = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = read_turns(text if part else text.removeprefix(BEGIN))
                own[1] += len(turns)
                own[2].update("".join(f"{role}\n{words}\n" for role, words in turns).encode())
                under = "".join(unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2]))
                own[3] += len(under)
                own[4].update(under.encode())
                own[5] += len(text)
        if own:
            yield row()

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(digest, columns)
