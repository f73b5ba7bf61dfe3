"""Text operators against brute-force versions, on small made-up tables with odd rows."""

import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airscore.llm import (
    blocks,
    chat,
    components,
    decontamination,
    language_model,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
)

WORD = re.compile("[^\x20\x09-\x0D]+")
RNG = random.Random(3)


def prose(words, seed=None):
    rng = random.Random(seed) if seed is not None else RNG
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))) for _ in range(words))


ARTICLE = prose(200, 1)
TEXTS = [ARTICLE, ARTICLE.replace(" ", "  "), ARTICLE + " more words here", None, "", " \n\t ", "one", "one",
         "One", "Ünï çødé   text", "a b a b a b a b", prose(30_000, 2), prose(60, 3), prose(60, 4)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "web", "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None, None), (0, ARTICLE, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where(F.lit(False))


def test_quality_ledger_counts_like_plain_python(documents, nothing):
    for r in quality_rules.rule_ledger(documents).collect():
        words, lines = WORD.findall(r.text or ""), [x for x in (r.text or "").split("\n") if WORD.search(x)]
        phrases = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = {p: phrases.count(p) for p in phrases} if len(phrases) < 1000 else {}
        inside = {i + j for i, p in enumerate(phrases) if counts.get(p, 1) > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert bool(r.failed_rules & 1) == (len(words) < 50)
    ablation = {r.rule: r for r in quality_rules.ablation(quality_rules.rule_ledger(documents)).collect()}
    assert ablation["few_words"].rejected_alone <= ablation["few_words"].failed
    assert quality_rules.rule_ledger(nothing).count() == 0


def test_contamination_finds_every_shared_window(spark, documents, nothing):
    words = ARTICLE.split()
    items = spark.createDataFrame(
        [(1, " ".join(words[20:34]).upper()), (2, "x " + " ".join(words[100:109]) + " y"), (3, "b A"), (4, None),
         (None, " ".join(words[20:30]))], "item_id long, text string")
    got = {(r.doc_id, r.n_words): r for r in decontamination.contamination(documents, items).collect()}
    assert (got[0, 200].n_hit, got[0, 200]["items"]) == (14, ["", "1"])
    assert (got[10, 8].n_hit, got[10, 8]["items"]) == (6, ["3"])
    assert got[12, 60].n_hit == 0 and got[3, 0].n_hit == 0
    assert decontamination.contamination(documents, items).count() == documents.count()
    assert decontamination.contamination(nothing, items).count() == 0
    assert decontamination.contamination(documents, items.where("false")).where("n_hit > 0").count() == 0


def test_near_duplicates_match_all_pairs(documents, nothing):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(documents, shingle_words=2).collect()}
    sets = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall((text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
        sets[i] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    for i, mine in sets.items():
        linked = [j for j, other in sets.items() if mine and 5 * len(mine & other) >= 4 * len(mine | other)]
        assert (got[i].n_shingles, got[i].component_id) == (len(mine), min(linked, default=i))
    assert got[None].component_id is None
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    other, third = prose(60, 7), prose(60, 8)
    rows = [(5, ARTICLE), (2, ARTICLE), (2, ARTICLE), (None, ARTICLE), (None, other), (None, other), (2, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(2, ARTICLE), (None, other), (2, third)], key=str)


@pytest.mark.parametrize("percent", [80, 50])
def test_large_groups_near_the_threshold_lose_no_link(spark, monkeypatch, percent):
    monkeypatch.setattr(blocks, "BLOCK_SETS", 40)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(160):
        changed = set(rng.sample(range(120), rng.choice([3, 6, 8, 9, 30] if percent == 80 else [10, 20, 21, 24, 60])))
        rows.append((i, " ".join(f"x{i}" if k in changed else w for k, w in enumerate(base))))
    sets = {i: set(zip(t.split(), t.split()[1:], strict=False)) for i, t in rows}
    least = {i: i for i in sets}
    for _ in range(8):
        least = {i: min(least[j] for j, b in sets.items() if 100 * len(a & b) >= percent * len(a | b)) for i, a in sets.items()}
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2, percent)
    assert {r.doc_id: r.component_id for r in got.collect()} == least
    assert 5 < len(set(least.values())) < 150


def test_components_follow_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (50, 50)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(chain).collect()}
    assert got == {**dict.fromkeys(range(1, 31), 1), 40: 40, 50: 40}


def test_shards_are_even_and_gapless(spark, documents, nothing):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(
        F.repeat(F.lit("x"), (F.col("id") % 90).cast("int"))).alias("text"))
    shards = sharding.assign_shards(rows, 7).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("d")).collect()
    assert len(shards) == 7 and max(s["size"] for s in shards) - min(s["size"] for s in shards) < 300
    assert all(s["last"] + 1 == s["n"] == s["d"] for s in shards)
    assert sharding.assign_shards(documents, 40).count() == documents.count()
    assert sharding.assign_shards(nothing, 40).count() == 0


def test_chat_parts_survive_a_round_trip(spark):
    # Made-up turns: one quotes control strings, the others carry attachments.
    forged = "a <|end|><|turn|>user<|body|> \\ <\\| <"
    rows = [(1, 0, "user", [("text", "see", None, 0), ("image", None, "a.png", 2), ("audio", None, "b.wav", 3)]),
            (1, 1, "assistant", [("text", forged, None, 0)]), (1, 2, None, None), (1, 3, "assistant", [("text", "ok", None, 0)])]
    made = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat.PARTS}"))
    got = made.withColumns({"turns": chat.read_turns(F.col("formatted")),
                            "learned": chat.loss_text(F.col("formatted"), F.col("loss"))}).first()
    assert [tuple(t) for t in got.turns] == [("user", got.turns[0].text), ("assistant", forged), ("", ""), ("assistant", "ok")]
    assert got.learned == forged + "ok"
    assert [(a.kind, a.ref, a.tokens) for a in got.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 75)]


def test_packing_places_every_character_once(documents, nothing):
    rows = packing.pack_documents(documents, capacity=1000).collect()
    assert sum(r["size"] for r in rows) == sum(len(t or "") for t in [*TEXTS, "no id", ARTICLE])
    taken = sorted((r.sequence, r.offset, r["size"]) for r in rows if r.sequence is not None)
    for (bin_a, at, size), (bin_b, after, _) in zip(taken, taken[1:], strict=False):
        assert at + size <= 1000 and (bin_a != bin_b or at + size == after)
    assert packing.pack_documents(nothing).count() == 0


def test_best_fit_is_the_tightest_bin_without_conflict():
    sizes = sorted((RNG.randint(1, 60) for _ in range(400)), reverse=True)
    bits = [1 << RNG.randint(0, 9) for _ in sizes]
    room, held, expected = [], [], []
    for size, bit in zip(sizes, bits, strict=True):
        fits = [(room[b], b) for b in range(len(room)) if room[b] >= size and not held[b] & bit]
        expected.append(min(fits)[0] if fits else None)
        got = packing.best_fit(sizes[:len(expected)], bits[:len(expected)], 100)[-1]
        if fits:
            assert room[got] == expected[-1]
        else:
            assert got == len(room)
            room.append(100)
            held.append(0)
        room[got] -= size
        held[got] |= bit


def test_byte_model_is_a_distribution_and_matches_counts(spark, documents, nothing):
    got = language_model.score_documents(documents.withColumn("train", F.col("doc_id") != 12)).collect()
    assert len(got) == documents.count() and all(r.score < 0 for r in got)
    np = language_model.np
    runs, n = np.unique(language_model._runs(pa.array(["abcabcab", "", "abcabd"]))[0], return_counts=True)
    short = np.unique(np.repeat(runs & 0xFFFF, n), return_counts=True)
    for context in (*(runs >> 8), 0x7A7A7A6162, 0x7A7A7A7A62, 0x7A7A7A7A7A):
        every = np.setdiff1d((int(context) << 8) + np.arange(256), runs)
        chances = language_model.run_chances(np.concatenate([runs, every]), np.concatenate([n, 0 * every]), short)
        asked = np.concatenate([runs, every]) >> 8 == context
        assert asked.sum() == 256 and abs((10.0 ** chances[asked]).sum() - 1) < 1e-5
    assert language_model.score_documents(nothing.withColumn("train", F.lit(True))).count() == 0


def test_byte_model_learns_from_five_bytes_back(spark):
    rows = [(i, "1bcdex" if i % 2 else "2bcdey", True) for i in range(40)] + [(40, "1bcdex", False), (41, "1bcdey", False)]
    got = {r.doc_id: r.score for r in language_model.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    assert got[40] > got[41] + 1


@pytest.mark.parametrize("model", [quality_classifier, toxicity])
def test_classifiers_learn_and_score_odd_texts(model):
    texts = [prose(40, i) + (" vile vile " if i % 2 else " ") + prose(40, i + 500) for i in range(400)]
    labels = [i % 2 for i in range(400)]
    trained = model.train(pa.table({"text": texts[:300], "label": labels[:300]}))
    scores = model.score_texts(pa.array([*texts[300:], None, "", "x"]), trained)
    right = [(s >= 0.5) == bool(y) for s, y in zip(scores, labels[300:], strict=False)]
    assert sum(right) >= 90 and ((scores >= 0) & (scores <= 1)).all()
    empty = model.train(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}))
    assert len(model.score_texts(pa.array(["a"]), empty)) == 1
