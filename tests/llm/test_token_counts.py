"""Token counts of chunked texts against encoding them whole."""

import os
import random

import pytest
from pyspark.sql import functions as F

from airscore.llm import token_counts

# Spaces, long runs, characters without a token of their own, and strings that look special.
PARTS = ["a", "aa", " ", "  ", "日", "龘", "the ", "▁", "\n", "é", "<s>", "0", "ing", "==="]


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE), "rb") as file:
        return token_counts.ChunkEncoder(file.read())


@pytest.mark.parametrize("chunk, overlap", [(5, 1), (16, 4), (40, 16)])
def test_chunks_join_to_the_encoding_of_the_whole_text(encoder, chunk, overlap):
    rng = random.Random(chunk)
    for _ in range(300):
        text = "".join(rng.choice(PARTS) * rng.choice([1, 1, 1, 60]) for _ in range(rng.randint(0, 40)))
        ids = token_counts.encode_in_chunks(encoder, text, chunk, overlap)
        assert ids.tolist() == encoder.model.encode(text), text


def test_counts_of_odd_rows(spark, encoder):
    long = "naïve words 日本 " * 3000 + "x" * 40_000
    texts = [None, "", " ", "one two", "one two", long]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = token_counts.count_tokens(documents)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        ((i, len((t or "").encode()), len(encoder.model.encode(t or ""))) for i, t, _ in rows), key=str)
    assert token_counts.count_tokens(documents.where(F.lit(False))).collect() == []
