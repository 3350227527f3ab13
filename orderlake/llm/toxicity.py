"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

A word enters the network as one vector made of a word embedding and the mean
embedding of its character n-grams, so an unseen form of a known stem is still
recognised.  The network scores windows of WINDOW words that overlap by half;
every window of every text is scored.  A document's score is calibrated from its
highest window score and its number of windows.

Training is plain numpy on the driver, on a bounded sample.  Labels are known per
document only, so after the first pass a document is represented by its highest
window: the one that must be toxic if the document is, and that must not be if it
isn't.

Defined results: null and empty texts have one window of padding and so a low,
fixed score; repeated rows score alike; an empty table gives no rows; without
labels of both kinds every text scores 0.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.labelled import fit_logistic, free_name, judged, logistic, training_sample, with_scores
from orderlake.llm.ragged import WordTable, give_back_memory, held, starts_of, take_rows

WINDOW, STRIDE = 32, 16
WIDTH, HIDDEN = 16, 8
BUCKETS = 1 << 15
#: Lengths of character n-grams, and of beginnings of words, which tell stems apart.
GRAMS, BEGINNINGS = (3, 4), (5, 6, 7, 8, 9)
#: Documents per label that training may use.
SAMPLE_PER_CLASS = 1500
EPOCHS, BATCH, RATE = 5, 128, 0.01
THRESHOLD = 0.5
#: Windows that the network scores at once.
BLOCK = 1024
#: Words whose n-grams are worked on at once.
SLICE = 4_000
#: Occurrences that a word or n-gram needs before it tells much.
DAMPING = 5.0
STRIP = ".,;:!?\"'()[]{}«»„“”…-–"


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash bucket of each word, and those of its character n-grams: (words, grams, grams per word).

    Case and punctuation around a word are ignored; marks for its begin and end
    count as characters.  A slice of words at a time bounds the memory.
    """
    slices = [_slice_grams(words[a:a + SLICE]) for a in range(0, max(1, len(words)), SLICE)]
    whole, grams, count = zip(*slices)
    return np.concatenate(whole), np.concatenate(grams), np.concatenate(count)


def _slice_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    marked = [f"^{w.strip(STRIP).lower()}$$" for w in words]
    length = np.array([len(w) for w in marked], np.int64)
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), length)
    left = np.repeat(starts_of(length) + length, length) - np.arange(len(codes))
    mix = lambda h: ((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(40)
    step, value = np.uint64(0x100000001B3), np.zeros(len(codes), np.uint64)
    grams, owners = [], []
    for n in range(1, max(BEGINNINGS) + 1):
        ahead = codes[n - 1:]
        value[: len(ahead)] = value[: len(ahead)] * step + ahead
        if n in GRAMS:
            fits = left >= n
            grams.append((mix(value[fits] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int32))
            owners.append(owner[fits])
        elif n in BEGINNINGS:
            fits = np.flatnonzero(length >= n)
            grams.append((mix(value[starts_of(length)[fits]] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int32))
            owners.append(fits)
    order = np.argsort(np.concatenate(owners), kind="stable")
    place = (np.arange(len(codes)) - np.repeat(starts_of(length), length)).astype(np.uint64)
    whole = np.add.reduceat((codes + np.uint64(31)) * (np.uint64(2) * place + np.uint64(1)) * (codes + place + step), starts_of(length))
    count = np.bincount(np.concatenate(owners), minlength=len(words))
    return (mix(whole) % np.uint64(BUCKETS)).astype(np.int32), np.concatenate(grams)[order], count


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """The network's weights, with scoring of windows and training steps."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        near = lambda *shape, by: (draw.standard_normal(shape) * by).astype(np.float32)
        self.p = {"word": near(BUCKETS, WIDTH, by=0.1), "gram": near(BUCKETS, WIDTH, by=0.1),
                  "attend": near(2 * HIDDEN, by=0.1), "out": near(2 * HIDDEN, by=0.3), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"in_{side}": near(WIDTH, 3 * HIDDEN, by=0.3), f"own_{side}": near(HIDDEN, 3 * HIDDEN, by=0.3),
                       f"gate_{side}": np.zeros(3 * HIDDEN, np.float32)}
        self.calibration = np.zeros(3)

    def embed(self, words: list[str]) -> np.ndarray:
        """The input vector of each word."""
        return self.combine(*word_grams(words))

    def combine(self, whole: np.ndarray, grams: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The input vectors of words given by their hash buckets; a slice of words at a time bounds the memory."""
        vectors, starts = self.p["word"][whole], starts_of(count)
        for a in range(0, len(whole), SLICE):
            own = slice(a, a + SLICE)
            begins, counts = starts[own], count[own]
            total = np.add.reduceat(self.p["gram"][grams[begins[0]: begins[-1] + counts[-1]]], begins - begins[0])
            vectors[own] += total / counts[:, None].astype(np.float32)
        return vectors

    def _states(self, inputs: list[np.ndarray], present: list[np.ndarray], side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states [step, HIDDEN, window] in reading order.

        ``inputs`` holds, per step, what the words send to the gates [3 * HIDDEN,
        window].  Windows lie along the last axis, so that each array operation
        runs over contiguous memory.
        """
        own, h = self.p[f"own_{side}"].T.copy(), np.zeros((HIDDEN, len(present[0])), np.float32)
        states = np.empty((len(inputs), *h.shape), np.float32)
        for t in range(len(inputs)) if side == "f" else range(len(inputs) - 1, -1, -1):
            sent, own_in = inputs[t], own @ h
            both = sigmoid(sent[: 2 * HIDDEN] + own_in[: 2 * HIDDEN])
            z, r = both[:HIDDEN], both[HIDDEN:]
            new = np.tanh(sent[2 * HIDDEN:] + r * own_in[2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, z, r, new, own_in[2 * HIDDEN:]))
            h = (new + z * (h - new)) * present[t]
            states[t] = h
        return states

    def _gates(self, vectors: np.ndarray, side: str) -> np.ndarray:
        return self.p[f"in_{side}"].T @ vectors.T + self.p[f"gate_{side}"][:, None]

    def _pool(self, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention weights [step, window] and the pooled state [state, window]."""
        score = self.p["attend"] @ states
        score = np.exp(score - score.max(0)) * present
        weight = score / np.maximum(score.sum(0), 1e-9)
        return weight, (weight[:, None] * states).sum(0)

    def score(self, vectors: np.ndarray, blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """The log-odds of windows.

        ``blocks`` [block, STRIDE] names rows of ``vectors``, or -1 for padding; a
        window is a block and the next one.  Neighbouring windows share their
        blocks, so each block's inputs are computed once.
        """
        result = np.empty(len(blocks), np.float32)
        vectors = np.vstack([vectors, np.zeros((1, WIDTH), np.float32)])
        for a in range(0, len(blocks) - 1, BLOCK):
            at = blocks[a:a + BLOCK + 1].T
            size = at.shape[1] - 1
            there = (at >= 0).astype(np.float32)
            present = [there[t % STRIDE, t // STRIDE:][:size] for t in range(WINDOW)]
            words = [vectors[x] for x in at]
            states = []
            for side in "fb":
                gates = [self._gates(x, side) for x in words]
                states.append(self._states([gates[t % STRIDE][:, t // STRIDE:][:, :size] for t in range(WINDOW)], present, side))
            result[a:a + size] = self.p["out"] @ self._pool(np.concatenate(states, 1), np.array(present))[1] + self.p["bias"]
        return result[windows]

    def gradients(self, vectors: np.ndarray, places: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss: of the weights above the inputs, and of the input vectors."""
        p, at = self.p, places.T.copy()
        present = (at >= 0).astype(np.float32)
        at[at < 0] = len(vectors)
        kept: dict[str, list] = {"f": [], "b": []}
        padded = np.vstack([vectors, np.zeros((1, WIDTH), np.float32)])
        states = np.concatenate([self._states(list(self._gates(padded, s).T[at].transpose(0, 2, 1)), list(present), s, kept[s]) for s in "fb"], 1)
        weight, pooled = self._pool(states, present)
        error = (sigmoid(p["out"] @ pooled + p["bias"]) - labels) / len(labels)
        grad = {"out": pooled @ error, "bias": error.sum(keepdims=True)}
        to_pooled = p["out"][:, None] * error
        to_weight = (states * to_pooled).sum(1)
        to_score = weight * (to_weight - (weight * to_weight).sum(0))
        grad["attend"] = np.einsum("tb,thb->h", to_score, states)
        to_states = weight[:, None] * to_pooled + to_score[:, None] * p["attend"][:, None]
        words, order = np.unique(at, return_inverse=True)[0], np.argsort(at, axis=None, kind="stable")
        begin = np.searchsorted(at.ravel()[order], words)
        to_vectors = np.zeros((len(vectors) + 1, WIDTH), np.float32)
        for side, part in zip("fb", (slice(None, HIDDEN), slice(HIDDEN, None))):
            own, back = p[f"own_{side}"], np.zeros((HIDDEN, len(places)), np.float32)
            to_own, to_gates = np.zeros_like(own), np.zeros((len(present), 3 * HIDDEN, len(places)), np.float32)
            for t, h, z, r, new, own_new in reversed(kept[side]):
                back = (back + to_states[t, part]) * present[t]
                to_new = back * (1 - z) * (1 - new * new)
                to_gates[t] = np.concatenate([back * (h - new) * z * (1 - z), to_new * own_new * r * (1 - r), to_new])
                through = np.concatenate([to_gates[t, : 2 * HIDDEN], to_new * r])
                to_own += h @ through.T
                back = back * z + own @ through
            sent = to_gates.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
            by_word = np.zeros((len(vectors) + 1, 3 * HIDDEN), np.float32)
            by_word[words] = np.add.reduceat(sent[order], begin)
            grad[f"own_{side}"], grad[f"gate_{side}"] = to_own, by_word[:-1].sum(0)
            grad[f"in_{side}"] = vectors.T @ by_word[:-1]
            to_vectors += by_word @ p[f"in_{side}"].T
        return grad, to_vectors[:-1]


def sum_rows(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values of each."""
    order = np.argsort(rows, kind="stable")
    distinct, begin = np.unique(rows[order], return_index=True)
    return distinct, np.add.reduceat(values[order], begin)


def text_blocks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut consecutive texts of so many words into blocks of STRIDE words.

    Returns the word positions of the blocks (-1: padding), the first block of
    every window, and the number of windows of each text, which is one at least.
    """
    count = np.maximum(1, -(-words // STRIDE) - 1)
    text = np.repeat(np.arange(len(words)), count + 1)
    number = np.arange(len(text)) - np.repeat(starts_of(count + 1), count + 1)
    place = number[:, None] * STRIDE + np.arange(STRIDE)
    blocks = np.where(place < words[text, None], place + starts_of(words)[text, None], -1)
    return blocks, np.flatnonzero(number < count[text]), count


def word_slices(count: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Consecutive words, SLICE at a time, and the place of their n-grams, of which each word has so many."""
    ends = np.append(0, np.cumsum(count))
    for a in range(0, len(count), SLICE):
        b = min(a + SLICE, len(count))
        yield slice(a, b), slice(ends[a], ends[b])


def log_odds(grams: np.ndarray, count: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """How much more often each bucket occurs in toxic texts than in others, as damped log-odds.

    ``toxic`` and ``clean`` say in how many texts of each kind a word occurs, and ``count`` how many of ``grams`` it has.
    """
    a, b = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for own, parts in word_slices(count):
        for total, texts in ((a, toxic), (b, clean)):
            total += np.bincount(grams[parts], weights=np.repeat(texts[own], count[own]), minlength=BUCKETS)
    share = a.sum() / max(a.sum() + b.sum(), 1.0)
    return np.log((a + DAMPING * share) / (share * (a + b + DAMPING))) - np.log((b + DAMPING * (1 - share)) / ((1 - share) * (a + b + DAMPING)))


def train_network(texts: list[str], labels: np.ndarray, seed: int = 7) -> GatedNetwork:
    """Fit the network and its calibration to labelled texts."""
    if len(set(labels.tolist())) < 2:
        raise ValueError("training needs labelled texts of both kinds")
    draw, net = np.random.default_rng(seed), GatedNetwork(seed)
    index: dict[str, int] = {}
    words = [np.array([index.setdefault(w, len(index)) for w in text.split()], np.int64) for text in texts]
    rows = np.concatenate(words)
    vocabulary = list(index) or [""]
    whole, grams, gram_count = word_grams(vocabulary)
    gram_start = starts_of(gram_count)
    share = (1 / gram_count).astype(np.float32)[:, None]
    blocks, windows, count = text_blocks(np.array([len(w) for w in words], np.int64))
    first = starts_of(count)
    blocks = np.where(blocks >= 0, np.append(rows, 0)[blocks], -1)

    def window_scores() -> np.ndarray:
        return net.score(net.combine(whole, grams, gram_count), blocks, windows)

    # The first pass sees the windows that hold the words whose parts are most telling of toxic texts.
    number = np.unique(np.repeat(np.arange(len(words)), [len(w) for w in words]) * len(vocabulary) + rows)
    toxic = np.bincount(number % len(vocabulary), weights=labels[number // len(vocabulary)], minlength=len(vocabulary))
    clean = np.bincount(number % len(vocabulary), minlength=len(vocabulary)) - toxic
    del number
    odds = log_odds(grams, gram_count, toxic, clean)
    telling = [np.add.reduceat(odds[grams[parts]], gram_start[own] - parts.start) / gram_count[own] for own, parts in word_slices(gram_count)]
    telling = np.append(np.concatenate(telling), -np.inf)[blocks].max(1)
    scores = np.maximum(telling[windows], telling[windows + 1])

    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step = 0
    # Both kinds weigh alike: the rarer kind is repeated.
    kinds = [np.flatnonzero(labels == k) for k in (0, 1)]
    most = max(len(k) for k in kinds)
    for epoch in range(EPOCHS):
        if epoch:
            scores = window_scores()
        chosen = np.array([a + int(np.argmax(scores[a:a + n])) for a, n in zip(first, count)])
        other = first + draw.integers(0, count)
        picks = [(chosen[np.resize(draw.permutation(k), most)], np.full(most, float(kind), np.float32)) for kind, k in enumerate(kinds)]
        picks.append((other[kinds[0]], np.zeros(len(kinds[0]), np.float32)))
        picked, wanted = (np.concatenate(x) for x in zip(*picks))
        order = draw.permutation(len(picked))
        for a in range(0, len(order), BATCH):
            take = order[a:a + BATCH]
            block = windows[picked[take]]
            used, at = np.unique(np.hstack([blocks[block], blocks[block + 1]]), return_inverse=True)
            at = at.reshape(len(take), WINDOW) - (used[0] < 0)
            used = used[used >= 0]
            if not len(used):
                continue
            own_count = gram_count[used]
            own = take_rows(grams, gram_start[used], own_count)
            vectors = net.p["word"][whole[used]] + np.add.reduceat(net.p["gram"][own], starts_of(own_count)) * share[used]
            grad, to_vectors = net.gradients(vectors, at, wanted[take])
            changes = {name: (slice(None), g) for name, g in grad.items()}
            changes["word"] = sum_rows(whole[used], to_vectors)
            changes["gram"] = sum_rows(own, np.repeat(to_vectors * share[used], own_count, 0))
            step += 1
            # Adam; of the embeddings only the rows that the batch uses.
            for name, (where, g) in changes.items():
                mean, square = moments[name]
                mean[where] += 0.1 * (g - mean[where])
                square[where] += 0.001 * (g * g - square[where])
                net.p[name][where] -= RATE * (mean[where] / (1 - 0.9**step)) / (np.sqrt(square[where] / (1 - 0.999**step)) + 1e-6)
    scores = window_scores()
    features = np.column_stack([np.maximum.reduceat(scores, first), np.log(count)])
    net.calibration = fit_logistic(features, labels, ridge=1.0)
    return net


def score_texts(texts: list[str], net: GatedNetwork, table: WordTable) -> np.ndarray:
    """The probability that each text is toxic."""
    rows, words = table.lookup([text.split() for text in texts])
    blocks, windows, count = text_blocks(words)
    vectors = table.flat[rows] if len(rows) else np.zeros((0, WIDTH), np.float32)
    best = np.maximum.reduceat(net.score(vectors, blocks, windows), starts_of(count))
    return logistic(np.column_stack([best, np.log(count)]), net.calibration)


def input_table(net: GatedNetwork) -> WordTable:
    """The network's input vectors of words met so far."""
    return WordTable(lambda words: (net.embed(words), np.ones(len(words), np.int64)), limit=300_000, keep=200_000)


def scorer(docs: DataFrame, labels: DataFrame, target: str = "toxic",
           sample_per_class: int = SAMPLE_PER_CLASS) -> Callable[[list[str]], np.ndarray]:
    """A function from texts to scores, trained on labels outside the held-out fold.

    Without labels of both kinds nothing can be learnt, and every text scores 0.
    """
    texts, known = training_sample(docs, labels, target, sample_per_class)
    if len(set(known.tolist())) < 2:
        return lambda texts: np.zeros(len(texts))
    shared, key = docs.sparkSession.sparkContext.broadcast(train_network(texts, known)), uuid.uuid4().hex
    del texts
    give_back_memory()

    def score(texts: list[str]) -> np.ndarray:
        return score_texts(texts, shared.value, held(key, lambda: input_table(shared.value)))

    return score


def judge_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score all documents: doc_id, held_out, score and predicted."""
    return judged(with_scores(docs, scorer(docs, labels), ["doc_id"]), threshold)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score at or above the threshold."""
    score = free_name(docs, "_score")
    return with_scores(docs, scorer(docs, labels), name=score).where(F.col(score) < threshold).drop(score)
