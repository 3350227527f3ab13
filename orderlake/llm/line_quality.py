"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its own (shares of character kinds, word lengths,
repeated words) and those of the lines before and after it.  The field labels
each line good or bad; its forward-backward marginals, weighted by line length,
give the share of a document that is good, and a calibration turns this share
into the probability that the document's label is 1.

Features come from whole byte arrays, and the forward-backward passes run over
all documents of a batch at once, line by line.  Training is plain numpy on the
driver, on a bounded sample of labelled documents; a document's label holds for
all of its lines.

Defined results: null and empty texts have one empty line, and so a fixed score;
repeated rows score alike; an empty table gives no rows; without labels of both
kinds every text scores 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.labelled import fit_logistic, free_name, judged, logistic, training_sample, with_scores
from orderlake.llm.ragged import give_back_memory, held, starts_of, text_chunks

#: Documents per label that training may use.
SAMPLE_PER_CLASS = 1500
STEPS, RATE, RIDGE = 120, 0.1, 1e-3
THRESHOLD = 0.3

SPACE, LOWER, UPPER, DIGIT, STOP, COMMA, SHOUT, BAR, SYMBOL, BEYOND = range(10)
#: The kind of each byte; bytes beyond ASCII are parts of letters here.
KIND = np.full(256, BEYOND, np.uint8)
KIND[:128] = SYMBOL
for _chars, _kind in ((b" \t\r\n", SPACE), (bytes(range(97, 123)), LOWER), (bytes(range(65, 91)), UPPER),
                      (b"0123456789", DIGIT), (b".", STOP), (b",;:'-\"()", COMMA), (b"!?", SHOUT), (b"|", BAR)):
    KIND[list(_chars)] = _kind
KINDS = 10
OWN_FEATURES = KINDS + 5


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features [line, feature], length of each line in bytes, and number of lines of each text."""
    # A line feed ends every text, so each text has at least one line and each line at least one byte.
    data = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(data == 10)
    length = np.diff(ends, prepend=-1)
    lines = np.array([t.count("\n") + 1 for t in texts], np.int64)
    kind = KIND[data]
    line = np.repeat(np.arange(len(ends), dtype=np.int64) * KINDS, length)
    counts = np.bincount(line + kind, minlength=len(ends) * KINDS).reshape(-1, KINDS)
    counts[:, SPACE] -= 1
    # Words: runs of bytes between white space, and a hash of each that depends on the order of its bytes.
    solid = kind != SPACE
    word_begin = np.flatnonzero(solid & ~np.concatenate([[False], solid[:-1]]))
    own = np.zeros((len(ends), OWN_FEATURES), np.float32)
    size = np.maximum(length - 1, 1)[:, None]
    own[:, :KINDS] = counts / size
    if len(word_begin):
        index, begins = np.arange(len(data)), np.zeros(len(data), np.int64)
        begins[word_begin] = word_begin
        place = index - np.maximum.accumulate(begins)
        value = (data.astype(np.int64) + 7) * (place * place + 3 * place + 11) * solid
        hashes = np.add.reduceat(value, word_begin)
        word_line = np.searchsorted(ends, word_begin)
        words = np.bincount(word_line, minlength=len(ends))
        same = (hashes[1:] == hashes[:-1]) & (word_line[1:] == word_line[:-1])
        repeated = np.bincount(word_line[1:][same], minlength=len(ends))
        some = np.maximum(words, 1)
        own[:, KINDS] = repeated / some
        own[:, KINDS + 1] = np.minimum((length - 1) / some, 40) / 10
        own[:, KINDS + 2] = (counts[:, SHOUT] + counts[:, BAR] + counts[:, SYMBOL]) / some
        own[:, KINDS + 3] = np.log1p(words) / 5
    own[:, KINDS + 4] = length == 1
    first, last = np.zeros(len(ends), bool), np.zeros(len(ends), bool)
    first[starts_of(lines)] = True
    last[np.cumsum(lines) - 1] = True
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[last] = 0, 0
    edges = np.column_stack([first, last, np.ones(len(ends))]).astype(np.float32)
    return np.hstack([own, before, after, edges]), length, lines


@dataclass
class LineField:
    """Weights of the field: of a good line's features, and of the four transitions [from, to]."""

    emission: np.ndarray
    transition: np.ndarray
    calibration: np.ndarray

    def marginals(self, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """P(line is good), P(two labels in a row) summed over all pairs, and log Z of each text.

        Texts are sorted by their number of lines, so that step t handles the
        t-th line of all texts that have one.
        """
        good = (features @ self.emission).astype(np.float64)
        score = np.stack([np.zeros_like(good), good], 1)
        order = np.argsort(-lines, kind="stable")
        start, many = starts_of(lines)[order], lines[order]
        active = np.searchsorted(-many, -np.arange(many[0] if len(many) else 0), side="left")
        forward, backward = np.empty_like(score), np.zeros_like(score)
        for t, n in enumerate(active):
            at = start[:n] + t
            if t:
                step = forward[at - 1][:, :, None] + self.transition
                forward[at] = np.logaddexp(step[:, 0], step[:, 1]) + score[at]
            else:
                forward[at] = score[at]
        for t in range(len(active) - 1, 0, -1):
            at = start[: active[t]] + t
            step = self.transition + (score[at] + backward[at])[:, None, :]
            backward[at - 1] = np.logaddexp(step[:, :, 0], step[:, :, 1])
        ends = np.cumsum(lines) - 1
        total = np.logaddexp(forward[ends, 0], forward[ends, 1])
        whole = np.repeat(total, lines)
        later = np.ones(len(good), bool)
        later[starts_of(lines)] = False
        at = np.flatnonzero(later)
        pairs = np.exp(forward[at - 1][:, :, None] + self.transition + (score[at] + backward[at])[:, None, :]
                       - whole[at][:, None, None]).sum(0)
        return np.exp(forward[:, 1] + backward[:, 1] - whole), pairs, total

    def good_share(self, features: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """The length-weighted mean of the marginals of each text's lines, as log-odds."""
        good = self.marginals(features, lines)[0]
        share = np.add.reduceat(good * length, starts_of(lines)) / np.add.reduceat(length, starts_of(lines))
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that the label of each text is 1."""
        return logistic(self.good_share(*line_features(texts))[:, None], self.calibration)


def train_field(texts: list[str], labels: np.ndarray) -> LineField:
    """Maximise the penalised likelihood of the lines' labels, then calibrate document scores."""
    if len(set(labels.tolist())) < 2:
        raise ValueError("training needs labelled texts of both kinds")
    features, length, lines = (np.concatenate(x) for x in zip(*map(line_features, text_chunks(texts))))
    line_label = np.repeat(labels, lines)
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)), np.array([1.0, 0.0]))
    seen = np.array([[np.sum((lines - 1) * (labels == 0)), 0], [0, np.sum((lines - 1) * (labels == 1))]], float)
    count = len(features)
    moments = [np.zeros(len(field.emission) + 4), np.zeros(len(field.emission) + 4)]
    for step in range(1, STEPS + 1):
        good, pairs, _ = field.marginals(features, lines)
        gradient = np.concatenate([features.T @ (good - line_label) / count + RIDGE * field.emission,
                                   ((pairs - seen) / count + RIDGE * 10 * field.transition).ravel()])
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        change = RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        field.emission -= change[:-4]
        field.transition -= change[-4:].reshape(2, 2)
    field.calibration = fit_logistic(field.good_share(features, length, lines)[:, None], labels)
    return field


def scorer(docs: DataFrame, labels: DataFrame, target: str = "quality",
           sample_per_class: int = SAMPLE_PER_CLASS) -> Callable[[list[str]], np.ndarray]:
    """A function from texts to scores, trained on labels outside the held-out fold.

    Without labels of both kinds nothing can be learnt, and every text scores 1.
    """
    texts, known = training_sample(docs, labels, target, sample_per_class)
    if len(set(known.tolist())) < 2:
        return lambda texts: np.ones(len(texts))
    field = train_field(texts, known)
    del texts
    give_back_memory()

    def score(texts: list[str]) -> np.ndarray:
        held("lines", lambda: None)  # lets go of word tables that earlier stages left in this worker
        return field.score(texts)

    return score


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score all documents: doc_id, held_out, score and predicted."""
    return judged(with_scores(docs, scorer(docs, labels), ["doc_id"]), threshold)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score below the threshold."""
    score = free_name(docs, "_score")
    return with_scores(docs, scorer(docs, labels), name=score).where(F.col(score) >= threshold).drop(score)
