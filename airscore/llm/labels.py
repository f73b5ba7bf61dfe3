"""Bounded samples of labelled documents to train a classifier on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no training may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int) -> pa.Table:
    """(text, label) of at most ``per_class`` usable labelled documents of each class.

    The choice follows a hash of the id, so it is repeatable and independent
    of partitioning. Its size is bounded, so it may be broadcast and collected.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for c in (0, 1)]
    return (documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label").toArrow())
