"""The stages of the corpus pipeline, on a small made-up corpus and on none."""

import random
import string
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airscore.session import work_path


def prose(words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))) for _ in range(words)) + "."


LEAKED, NOTICE = prose(12, 1), prose(12, 2)
TEXTS = {1: f"{prose(200, 3)}\n{NOTICE}", 2: f"{prose(200, 4)}\n{NOTICE}", 3: f"{prose(200, 3)} and more",
         4: f"{prose(150, 5)} {LEAKED} {prose(50, 6)}", 5: "too short", 6: None, 7: prose(9000, 7)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "web", 0) for i, t in TEXTS.items()],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_sequences_can_be_rebuilt_from_the_result_alone(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    texts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
    # The shared notice stays once; the near-copy, the leaked passage and the short texts are gone.
    assert texts == {1: TEXTS[1], 2: prose(200, 4), 7: TEXTS[7]}
    for r in sorted(rows, key=lambda r: (r.sequence, r.offset)):
        assert r.offset == len(sequences.get(r.sequence, "")) and r.size == len(r.text)
        sequences[r.sequence] = sequences.get(r.sequence, "") + r.text
    assert max(map(len, sequences.values())) <= 16384


def test_every_stage_takes_no_documents(spark, tables):
    nothing = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, nothing, tables)
        assert left.count() == 0
        assert name == "packing" or left.columns == nothing.columns


def test_only_the_result_stays_on_disk(spark, tables):
    def stored():
        return {p for p in Path(work_path(spark, "runs")).glob("**/*.parquet") if p.is_file()}

    before = stored()
    rows = corpus_pipeline.run(spark, tables)
    assert {str(p) for p in stored() - before} == {f.removeprefix("file://") for f in rows.inputFiles()}
