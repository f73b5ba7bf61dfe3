"""Reports over the text tables of a folder, one per operator.

Each function takes (spark, tables_dir), applies an operator with its
production settings to every row, and returns a compact digest of the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airscore.llm import (
    chat,
    conversation_repair,
    decontamination,
    language_model,
    near_dedup,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
)
from airscore.llm.labels import held_out, training_sample
from airscore.llm.storage import saved
from airscore.sources.tables import read_table


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current policy for every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = quality_rules.rule_ledger(documents)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes().alias("kept"), "failed_rules")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document belong to passages of benchmark items."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies of every document, over two-word shingles; the first is kept."""
    found = near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, for 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format text-only conversations and read turns and loss text back from the result."""
    made = chat.format_conversations(conversations.withColumn("parts", chat.text_part(F.col("text"))))
    read = made.withColumns({"turns": chat.read_turns(F.col("formatted")),
                             "learned": chat.loss_text(F.col("formatted"), F.col("loss"))})
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def quality_scores(spark: SparkSession, tables_dir: str, per_class: int = 2000) -> DataFrame:
    """Quality of every document, learned from at most ``per_class`` labelled ones of each class."""
    documents = read_table(spark, tables_dir, "documents")
    sample = training_sample(documents, read_table(spark, tables_dir, "labels"), "quality",
                             ~held_out("doc_id", 4, 2), per_class)
    scored = quality_classifier.score_documents(documents, quality_classifier.train(sample))
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str, per_class: int = 1500) -> DataFrame:
    """Toxicity of every document, learned from at most ``per_class`` labelled ones of each class."""
    documents = read_table(spark, tables_dir, "documents")
    sample = training_sample(documents, read_table(spark, tables_dir, "labels"), "toxic",
                             ~held_out("doc_id", 5, 0), per_class)
    scored = toxicity.score_documents(documents, toxicity.train(sample))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under models of the six sevenths it may learn from."""
    held = held_out("doc_id", 7, 2)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held).alias("train"))
    return language_model.score_documents(documents).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_digest(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    columns = longest.cast("struct<length:bigint,start:bigint,period:bigint>")
    return found.withColumn("longest", columns).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which follow one another; only one line is held at a time."""
    current, digest = (), hashlib.sha256()

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([current[0]], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    for batch in batches:
        for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if current == (conversation,):
                digest.update(b"\n")
            else:
                if current:
                    yield result()
                current, digest = (conversation,), hashlib.sha256()
            digest.update(line.encode())
    if current:
        yield result()


def repair_digest(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, its cheapest repair, and a digest of the repaired turns."""
    checked = saved(conversation_repair.checked_turns(turns))
    plans = saved(conversation_repair.plan_repairs(checked))
    lines = conversation_repair.repaired_turns(checked, plans).select(
        F.col("conv_id").cast("long"), "turn", F.concat_ws(":", "role", "text").alias("line"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select("conv_id", "line")
               .mapInArrow(_hash_lines, "conv_id long, repaired_sha256 string"))
    return plans.drop("kept").alias("p").join(
        digests.alias("d"), F.col("p.conv_id").eqNullSafe(F.col("d.conv_id")), "left").select(
        "p.*", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
