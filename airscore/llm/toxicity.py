"""Toxicity by a bidirectional gated recurrent network with attention pooling.

Every word enters as a learned vector of its own plus the mean of those of all
its runs of four bytes. A long word enters as several tokens, so that none of its
runs is lost in the mean. Texts are read in windows that overlap by half; the
most toxic window decides. Training is back-propagation in NumPy through each
training text's highest window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airscore.llm.tokens import find_words, pieces
from airscore.session import ship_package

WINDOW, STEP = 32, 16
TOKEN_GRAMS = 16  # most runs of four bytes in one token
BUCKETS = 1 << 15  # of words and of runs; one more row stands for padding
BLOCK = 4096  # windows searched at once in training
WIDTH, HIDDEN = 6, 4

Params = dict[str, np.ndarray]


@dataclass(frozen=True)
class Tokens:
    """Buckets of tokens: token i has ``word[i]`` and ``gram[start[i]:start[i + 1]]``."""

    word: np.ndarray
    gram: np.ndarray
    start: np.ndarray

    def take(self, chosen: np.ndarray) -> Tokens:
        sizes = self.start[chosen + 1] - self.start[chosen]
        start = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(start[-1]) + np.repeat(self.start[chosen] - start[:-1], sizes)
        return Tokens(self.word[chosen], self.gram[at], start)


def _inputs(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """All tokens, and where each text's start. One more token at the end is padding."""
    parts, first, grams = [], [np.zeros(1, dtype=np.int64)], 0
    for some in pieces(texts):
        words = find_words(some)
        sizes = np.maximum(words.end - words.begin - 2, 1)
        begins = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(sizes)), sizes)
        number = np.arange(len(word)) - begins[word]
        at, end = words.begin[word] + number, words.end[word]
        code = np.zeros(len(word), dtype=np.uint32)
        for j in range(4):
            code = code << np.uint32(8) | words.data[np.minimum(at + j, end)]
        start = np.flatnonzero(number % TOKEN_GRAMS == 0)
        parts.append(((words.hashes[word[start]] >> np.uint64(49)).astype(np.uint16),
                      (code * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.uint16), start + grams))
        first.append(first[-1][-1] + np.searchsorted(word[start], words.first[1:]))
        grams += len(word)
    padding = np.array([BUCKETS], dtype=np.uint16)
    word, gram, start = zip(*parts, (padding, padding, np.array([grams, grams + 1])), strict=True)
    return Tokens(*map(np.concatenate, (word, gram, start))), np.concatenate(first)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, (window, WINDOW), and each text's first window.

    The last window ends with the text; a shorter text is padded.
    """
    sizes = np.diff(first)
    counts = np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1
    begins = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(begins[-1]) - begins[text]
    start = first[text] + np.minimum(number * STEP, np.maximum(sizes[text] - WINDOW, 0))
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < first[text + 1][:, None], at, first[-1]), begins[:-1]


def _own(tokens: Tokens, at: np.ndarray) -> tuple[Tokens, np.ndarray]:
    """Only the tokens of some windows, and the windows in terms of these."""
    used, where = np.unique(at, return_inverse=True)
    return tokens.take(used), where.reshape(at.shape)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(gates: np.ndarray, at: np.ndarray, recurrent: np.ndarray, trace: list | None) -> np.ndarray:
    """Run the recurrent cell over the windows: its states, (WINDOW, window, HIDDEN)."""
    state = np.zeros((len(at), HIDDEN), dtype=np.float32)
    states = np.empty((WINDOW, len(at), HIDDEN), dtype=np.float32)
    for t in range(WINDOW):
        given, carried = gates[at[:, t]], state @ recurrent
        both = _sigmoid(given[:, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
        keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((state, keep, reset, new, carried[:, 2 * HIDDEN:]))
        state = new + keep * (state - new)
        states[t] = state
    return states


def _forward(p: Params, tokens: Tokens, at: np.ndarray, traces: list | None = None):
    """Log-odds of every window, with what back-propagation needs."""
    grams = np.add.reduceat(p["gram"][tokens.gram], tokens.start[:-1])
    words = p["word"][tokens.word] + grams / np.diff(tokens.start)[:, None].astype(np.float32)
    states = []
    for side, order in (("f", at), ("b", at[:, ::-1])):
        trace = None if traces is None else []
        states.append(_read(words @ p["in_" + side] + p["bias_" + side], order, p["re_" + side], trace))
        if traces is not None:
            traces.append(trace)
    both = np.concatenate([states[0], states[1][::-1]], axis=2)
    focus = both @ p["focus"]
    share = np.exp(focus - focus.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tw,twh->wh", share, both)
    return pooled @ p["out"] + p["out_bias"][0], words, both, share, pooled


def _gradients(p: Params, tokens: Tokens, at: np.ndarray, labels: np.ndarray) -> Params:
    traces: list = []
    odds, words, both, share, pooled = _forward(p, tokens, at, traces)
    error = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["out"], g["out_bias"] = pooled.T @ error, np.array([error.sum()], dtype=np.float32)
    back = np.outer(error, p["out"])
    d_share = np.einsum("twh,wh->tw", both, back)
    d_focus = share * (d_share - (share * d_share).sum(axis=0))
    g["focus"] = np.einsum("tw,twh->h", d_focus, both)
    d_words = np.zeros_like(words)
    d_both = share[..., None] * back + d_focus[..., None] * p["focus"]
    for side, order, d_states, trace in (
            ("f", at, d_both[..., :HIDDEN], traces[0]),
            ("b", at[:, ::-1], d_both[::-1, :, HIDDEN:], traces[1])):
        d_state = np.zeros_like(d_states[0])
        for t in range(WINDOW - 1, -1, -1):
            before, keep, reset, new, carried = trace[t]
            d_state = d_state + d_states[t]
            d_keep = d_state * (before - new) * keep * (1 - keep)
            d_new = d_state * (1 - keep) * (1 - new * new)
            d_reset = d_new * carried * reset * (1 - reset)
            d_carried = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_given = np.concatenate([d_keep, d_reset, d_new], axis=1)
            g["re_" + side] += before.T @ d_carried
            g["in_" + side] += words[order[:, t]].T @ d_given
            g["bias_" + side] += d_given.sum(axis=0)
            np.add.at(d_words, order[:, t], d_given @ p["in_" + side].T)
            d_state = d_state * keep + d_carried @ p["re_" + side].T
    sizes = np.diff(tokens.start)
    np.add.at(g["word"], tokens.word, d_words)
    np.add.at(g["gram"], tokens.gram, np.repeat(d_words / sizes[:, None].astype(np.float32), sizes, axis=0))
    return g


def _start(tokens: Tokens, first: np.ndarray, labels: np.ndarray, rng: np.random.RandomState) -> Params:
    """Small random weights; the first input dimension starts at a bucket's class log-odds."""
    small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    p: Params = {"focus": small(2 * HIDDEN), "out": small(2 * HIDDEN),
                 "out_bias": np.zeros(1, dtype=np.float32)}
    for side in "fb":
        p |= {"in_" + side: small(WIDTH, 3 * HIDDEN), "re_" + side: small(HIDDEN, 3 * HIDDEN),
              "bias_" + side: np.zeros(3 * HIDDEN, dtype=np.float32)}
    for name, buckets, begins in (("word", tokens.word, first), ("gram", tokens.gram, tokens.start[first])):
        counts = np.full((2, BUCKETS + 1), 5.0)
        for label, low, high in zip(labels, begins[:-1], begins[1:], strict=True):
            counts[label, np.unique(buckets[low:high])] += 1
        p[name] = small(BUCKETS + 1, WIDTH) * 0.1
        p[name][:, 0] = np.log(counts[1] / counts[0])
    return p


def train(sample: pa.Table, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 1) -> Params:
    """Fit on (text, label) rows with Adam."""
    rng = np.random.RandomState(seed)
    labels = sample["label"].to_numpy()
    tokens, first = _inputs(sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string()))
    p = _start(tokens, first, labels, rng)
    if not len(labels):
        return p
    at, begins = _windows(first)
    ends = np.append(begins[1:], len(at))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    step = 0
    for _ in range(epochs):
        odds = np.concatenate([_forward(p, *_own(tokens, at[low:low + BLOCK]))[0] for low in range(0, len(at), BLOCK)])
        top = np.array([b + int(np.argmax(odds[b:e])) for b, e in zip(begins, ends, strict=True)])
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            step += 1
            found = _gradients(p, *_own(tokens, at[top[chosen]]), labels[chosen])
            for k, grad in found.items():
                m, v = moments[k]
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                p[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return p


def score_texts(texts: pa.Array, model: Params) -> np.ndarray:
    """Chance that each text is toxic: that of its most toxic window."""
    tokens, first = _inputs(texts)
    at, begins = _windows(first)
    return _sigmoid(np.maximum.reduceat(_forward(model, tokens, at)[0], begins).astype(np.float64))


def _score(batches: Iterator[pa.RecordBatch], model: Params) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [score_texts(p, model) for p in pieces(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.concatenate([*scores, np.zeros(0)]))], ["doc_id", "score"])


def score_documents(documents: DataFrame, model: Params) -> DataFrame:
    """(doc_id, score) of every row; null text scores as empty."""
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(partial(_score, model=model), f"doc_id {rows.dtypes[0][1]}, score double")
