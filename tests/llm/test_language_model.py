"""The likelihood of texts against a plain version that counts every context in dictionaries."""

import math
import re
from collections import Counter, defaultdict

import pytest

from airscore.llm import language_model

# Made-up texts: repeats, upper case, several scripts, empty and missing ones.
TEXTS = ["the cat sat on the mat", "The Cat sat on that", "the the the the", "", None, "\t \n", "空气质量 空气污染",
         "empty sets and the empty set", "zebra", "ÄÖ ä", "the cat sat on the mat", "x" * 500]
TRAIN = [i % 4 != 3 for i in range(len(TEXTS))]


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_scores(texts, train):
    after, words = defaultdict(Counter), Counter()
    sides = [b"\xff" * 5 + folded(t).encode() + b"\xff" for t in texts]
    split = [[*re.findall("[^\x20\x09-\x0D]+", folded(t)), None] for t in texts]
    for data, tokens, learn in zip(sides, split, train, strict=True):
        if learn:
            words.update(tokens)
            for i in range(5, len(data)):
                for depth in range(6):
                    after[data[i - depth:i]][data[i]] += 1
    for data, tokens in zip(sides, split, strict=True):
        score = 0.0
        for i in range(5, len(data)):
            left, gone = 1.0, set()
            for depth in range(5, -1, -1):
                seen = after.get(data[i - depth:i], {})
                open_bytes = {b: n for b, n in seen.items() if b not in gone}
                if data[i] in open_bytes:
                    left *= (open_bytes[data[i]] - 0.5) / sum(open_bytes.values())
                    break
                if open_bytes:
                    left *= len(open_bytes) / (2 * sum(open_bytes.values()))
                gone |= set(seen)
            else:
                left /= max(256 - len(gone), 1)
            score += math.log10(left)
        space = words.total() + len(words) + 1
        yield (len(tokens), sum(words[t] > 0 for t in tokens), words.total(),
               sum(math.log10((words[t] + 1) / space) for t in tokens), score)


@pytest.mark.parametrize("chunk_bytes", [language_model.CHUNK_BYTES, 100])
def test_scores_match_plain_counts(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk_bytes)
    for train in (TRAIN, [False] * len(TEXTS)):
        rows = list(zip(range(len(TEXTS)), TEXTS, train, strict=True))
        found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean"))
        got = {r["doc_id"]: r for r in found.collect()}
        for i, wanted in enumerate(plain_scores(TEXTS, train)):
            row = tuple(got[i][c] for c in ("n_tokens", "n_known", "train_tokens", "base_score", "score"))
            assert row == pytest.approx(wanted, rel=1e-5), TEXTS[i]
