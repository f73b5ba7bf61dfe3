"""Document quality by supervised subword embeddings.

Hashed words and character n-grams have learned vectors. A document is the
average of the vectors of all its features, and a softmax over that average
gives the classes. Training is stochastic gradient descent in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airscore.llm.tokens import find_words, pieces, text_bytes
from airscore.session import ship_package

BUCKETS = 1 << 16  # for words, and as many for n-grams
GRAM = 4
WIDTH = 8


@dataclass(frozen=True)
class QualityModel:
    """What each feature adds to the log-odds of class 1, and the log-odds without features.

    The average and the softmax's input are linear, so a feature's vector times
    the output weights is all that scoring needs.
    """

    feature_odds: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every word and of every n-gram, and where each text's start."""
    words = find_words(texts, fold=False)
    data, starts = text_bytes(texts)
    code = np.zeros(max(len(data) - GRAM + 1, 0), dtype=np.uint32)
    for j in range(GRAM):
        code = (code << np.uint32(8)) | data[j:len(data) - GRAM + 1 + j]
    grams = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return (words.hashes >> np.uint64(48)).astype(np.int64), words.first, grams, starts


def train(sample: pa.Table, epochs: int = 6, rate: float = 2.0, seed: int = 1) -> QualityModel:
    """Fit on (text, label) rows; without both classes every score is the base rate."""
    labels = sample["label"].to_numpy()
    bags = []
    for text in sample["text"]:
        words, _, grams, _ = _features(pa.array([text.as_py()], pa.string()))
        bags.append(np.unique(np.concatenate([words, grams + BUCKETS]), return_counts=True))
    rng = np.random.RandomState(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (2 * BUCKETS, WIDTH)).astype(np.float32)
    output = np.zeros((WIDTH, 2), dtype=np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.log(np.array([1 - share, share], dtype=np.float64))
    steps = epochs * len(labels)
    for step, i in enumerate(np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
                             if len(labels) else []):
        ids, counts = bags[i]
        if not len(ids):
            continue
        weights = (counts / counts.sum()).astype(np.float32)
        mean = weights @ vectors[ids]
        logits = mean @ output + bias
        chance = np.exp(logits - logits.max())
        error = chance / chance.sum()
        error[labels[i]] -= 1
        now = rate * (1 - step / steps)
        back = (output @ error).astype(np.float32)
        output -= now * np.outer(mean, error).astype(np.float32)
        vectors[ids] -= now * np.outer(weights, back)
    odds = vectors @ (output[:, 1] - output[:, 0])
    return QualityModel(odds.astype(np.float64), float(bias[1] - bias[0]))


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Chance of class 1 for every text; a text without features gets the base rate."""
    words, first, grams, starts = _features(texts)
    word_sums = np.concatenate([[0], np.cumsum(model.feature_odds[words])])
    gram_sums = np.concatenate([[0], np.cumsum(model.feature_odds[BUCKETS:][grams])])
    stop = np.maximum(starts[1:] - GRAM + 1, starts[:-1])
    begin = np.minimum(starts[:-1], len(grams))
    stop = np.maximum(np.minimum(stop, len(grams)), begin)
    total = word_sums[first[1:]] - word_sums[first[:-1]] + gram_sums[stop] - gram_sums[begin]
    odds = total / np.maximum(np.diff(first) + stop - begin, 1) + model.bias
    return 1 / (1 + np.exp(-odds))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [score_texts(p, model) for p in pieces(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.concatenate([*scores, np.zeros(0)]))], ["doc_id", "score"])


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row; null text scores as empty."""
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(partial(_score, model=model), f"doc_id {rows.dtypes[0][1]}, score double")
