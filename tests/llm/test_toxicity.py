"""Toxic passages are found wherever they stand. All texts and insults are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from airscore.llm import toxicity

PLAIN = "river stone window garden music letter market silver morning travel paper bridge winter kitchen".split()
INSULT = "you vile wretched scumbag nobody wants your rotten filthy face around here".split()


def prose(rng, n):
    return [rng.choice(PLAIN) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(5)
    texts = []
    for i in range(400):
        words = prose(rng, 60)
        at = rng.randrange(60)
        texts.append(" ".join(words[:at] + (INSULT if i % 2 else prose(rng, 12)) + words[at:]))
    return toxicity.train(pa.table({"text": texts, "label": [i % 2 for i in range(400)]}))


def test_passages_are_found_at_every_place(model):
    rng = random.Random(6)
    words = prose(rng, 150)
    texts = [" ".join(words[:at] + INSULT + words[at:]) for at in range(151)]
    scores = toxicity.score_texts(pa.array([*texts, " ".join(words)]), model)
    assert (scores[:-1] >= 0.5).all() and scores[-1] < 0.5


def test_every_window_of_17_tokens_lies_whole_in_one(model):
    at, _ = toxicity._windows(np.array([0, 500]))
    held = {(int(w[0]), int(w[-1])) for w in at}
    assert all(any(low <= i and i + 16 <= high for low, high in held) for i in range(484))


def test_tokens_hold_every_run_of_four_bytes_once():
    texts = ["a", "", None, "abcd efghi", "x" * 100 + " y", "überaus " * 3]
    tokens, first = toxicity._inputs(pa.array(texts))
    grams = [sum(max(len(w.encode()) - 3, 1) for w in (t or "").split()) for t in texts]
    assert np.diff(tokens.start[first]).tolist() == grams
    assert np.diff(tokens.start).max() == toxicity.TOKEN_GRAMS
