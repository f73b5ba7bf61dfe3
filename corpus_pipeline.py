"""Prepare a corpus for training a language model, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept. All but the last return documents; the last returns the
pieces of text that make up the training sequences.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airscore.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    quality_rules,
)
from airscore.llm.storage import result_only, saved, scratch_folder
from airscore.llm.text import text_key
from airscore.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a rule of the current quality policy."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    # Exploded, since a filter pushed into the measurements would repeat them for every word.
    ledger = quality_rules.rule_ledger(rows).select("row", F.explode(F.array("failed_rules")).alias("failed_rules"))
    return ledger.where(quality_rules.passes()).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of every group of similar lines, and bring ``n_chars`` up to date."""
    left = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near-copies, also where ids repeat or are missing."""
    rows = saved(docs.withColumn("row_id", F.monotonically_increasing_id()))

    def first_rows() -> DataFrame:
        groups = near_dedup.near_duplicates(rows, doc_id="row_id").select(F.col("doc_id").alias("row_id"), "component_id")
        first = rows.select("row_id", "doc_id").join(groups, "row_id").groupBy("component_id").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first"))
        return first.select("first.row_id")

    return rows.join(result_only(spark, first_rows), "row_id", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    hit = result_only(spark, lambda: decontamination.contamination(docs, benchmark).where("n_hit > 0").select(
        "doc_id", "text_key")).alias("h")
    same = (F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))) & (text_key(F.col("d.text")) == F.col("h.text_key"))
    return docs.alias("d").join(hit, same, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of text its place in a training sequence.

    The pieces of a sequence, put together by ``offset``, are its whole text.
    """
    rows = saved(docs.withColumn("row_id", F.monotonically_increasing_id()))
    placed = packing.pack_documents(rows.select(F.col("row_id").alias("doc_id"), "text", "source")).alias("p")
    piece = F.substring("r.text", F.col("p.start") + 1, F.col("p.size"))
    return placed.join(rows.alias("r"), F.col("p.doc_id") == F.col("r.row_id")).select(
        "p.sequence", "p.offset", "r.doc_id", "p.start", "p.size", F.coalesce(piece, F.lit("")).alias("text"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage.

    A stage's tables are deleted once nothing reads them, so that the disk holds two results at most.
    """
    docs = read_table(spark, tables_dir, "documents")
    *earlier, (_, last) = STAGES
    with ExitStack() as read:
        for _, stage in earlier:
            with ExitStack() as written:
                folder = written.enter_context(scratch_folder(spark))
                docs = result_only(spark, lambda stage=stage, docs=docs: stage(spark, docs, tables_dir), folder)
                read.close()
                read.push(written.pop_all())
        return result_only(spark, lambda: last(spark, docs, tables_dir))
