"""Periodic runs against a comparison of every lag, and the queries' digest of them."""

import hashlib
import random

from pyspark.sql import functions as F

from airscore.llm import periodic_runs
from airscore.llm.queries import run_digest


def runs_by_every_lag(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - at + lag >= max(12, 2 * lag):
                found.setdefault((at - lag, end - at + lag), lag)
            at = end + (end == at)
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_all_runs_are_found():
    rng = random.Random(5)
    for case in range(1500):
        kinds = rng.randint(1, 4)
        if case % 2:
            words = [rng.randint(0, kinds) for _ in range(rng.randint(0, 120))]
        else:
            words = []
            for _ in range(rng.randint(1, 12)):
                words += [rng.randint(0, kinds) for _ in range(rng.randint(1, 20))] * rng.randint(1, 7)
        assert periodic_runs.find_runs(words) == runs_by_every_lag(words), words


def test_a_long_text_of_one_word_and_one_without_repeats():
    assert periodic_runs.find_runs(["a"] * 50_000) == [(0, 50_000, 1)]
    assert periodic_runs.find_runs(range(50_000)) == []


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digest_of_odd_rows(spark):
    echo = "start " + "do it\xa0now  " * 6 + "end"  # a no-break space does not part words
    rows = [(1, None, "x"), (2, "", "x"), (3, echo, "x"), (3, echo, "x"), (None, "a b", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, run_digest(documents).collect()), key=str)
    none = (0, None, None, None, None, sha(""))
    assert found == sorted([(1, *none, sha("")), (2, *none, sha("")), (None, *none, sha("a b")),
                            *[(3, 1, 1, 12, 2, 6000, sha("1,12,2\n"), sha("start do it\xa0now end"))] * 2], key=str)
    assert run_digest(documents.where(F.lit(False))).collect() == []
