"""Near-duplicate documents by circulant MinHash.

A document is its set of distinct word shingles. Two permutations of the
32-bit hash values give the whole signature: the first scatters the shingles,
the second, shifted circularly by one more step per coordinate, ranks them.
Documents that agree on a band of coordinates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airscore.llm.blocks import compare_blocks
from airscore.llm.components import near_components
from airscore.llm.storage import saved
from airscore.llm.tokens import find_words, mix, pieces
from airscore.session import ship_package

# Coordinates of a signature, and how rarely a pair at the least similarity may share no band of them.
COORDINATES, MISSES = 80, 1e-4
SHIFT = 0x9E3779B1
# Factors of the two permutations.
SCATTER, RANK = (0x7FEB352D, 0x846CA68B), (0x21F0AAAD, 0xD35A2D97)


def band_rows(percent: int) -> int:
    """Coordinates in a band: as many as find pairs that share ``percent`` of their union (4 for 80)."""
    return max(r for r in range(1, COORDINATES + 1)
               if r == 1 or (1 - (percent / 100) ** r) ** (COORDINATES // r) <= MISSES)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's set starts.

    A text with fewer words than a shingle has its whole sequence as the only
    one; a text without words has an empty set.
    """
    found = find_words(texts)
    hashes, first = found.hashes, found.first
    counts = np.diff(first)
    joined = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(words):
        # Short texts wrap into the next one; their rows are replaced below.
        joined = mix(joined * np.uint64(0x2545F4914F6CDD1D) + np.roll(hashes, -j))
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        value = np.full(1, counts[i], dtype=np.uint64)
        for h in hashes[first[i]:first[i + 1]]:
            value = mix(value * np.uint64(0x2545F4914F6CDD1D) + h)
        joined[first[i]] = value[0]
    lengths = np.where(counts < words, np.minimum(counts, 1), counts - words + 1)
    real = np.arange(len(hashes)) - np.repeat(first[:-1], counts) < np.repeat(lengths, counts)
    shingles = joined[real]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    for lo, hi in zip(starts[:-1], starts[1:], strict=True):
        shingles[lo:hi].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[starts[:-1][lengths > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[starts]


def _permute(x: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A permutation of the 32-bit values for every two odd factors."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(factors[0])
    x = (x ^ (x >> np.uint32(15))) * np.uint32(factors[1])
    return x ^ (x >> np.uint32(16))


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One column of minima per set, a row for each coordinate; no set may be empty."""
    scattered = _permute((shingles >> np.uint64(32)).astype(np.uint32), SCATTER)
    return np.stack([np.minimum.reduceat(_permute(scattered + np.uint32(k * SHIFT & 0xFFFFFFFF), RANK), starts)
                     for k in range(1, COORDINATES + 1)])


def _describe(batches: Iterator[pa.RecordBatch], words: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Per document: size of its set, two sums that identify the set, and its keys for bands of ``rows``."""
    bands = COORDINATES // rows
    for batch in batches:
        at = 0
        for texts in pieces(batch["text"]):
            shingles, starts = shingle_sets(texts, words)
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            sums = np.zeros((2, len(texts)), dtype=np.uint64)
            keys = np.zeros((len(full), bands), dtype=np.uint64)
            if len(full):
                begin = starts[:-1][full]
                sums[0, full] = np.add.reduceat(shingles, begin)
                sums[1, full] = np.add.reduceat(mix(shingles), begin)
                coordinates = signatures(shingles, begin)
                for band in range(bands):
                    key = np.full(len(full), band + 1, dtype=np.uint64)
                    for row in coordinates[band * rows:(band + 1) * rows]:
                        key = mix(key * np.uint64(0x2545F4914F6CDD1D) + row)
                    keys[:, band] = key
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, len(texts)), pa.array(sizes.astype(np.int64)),
                 pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "size", "sum1", "sum2", "buckets"])
            at += len(texts)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in pieces(batch["text"]):
            shingles, starts = shingle_sets(texts, words)
            items = [shingles[lo:hi].tobytes() for lo, hi in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["node"].slice(at, len(texts)), pa.array(items, pa.binary())], ["node", "items"])
            at += len(texts)


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets share at least ``percent`` of their union."""
    for batch in batches:
        keep = []
        for a, b in zip(batch["items_a"], batch["items_b"], strict=True):
            x = np.frombuffer(a.as_buffer(), dtype=np.uint64)
            y = np.frombuffer(b.as_buffer(), dtype=np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= percent * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the component of near-duplicates it belongs to.

    Two documents are linked when their sets of distinct shingles share at
    least ``percent`` of their union. Returns ``doc_id`` (long), ``n_shingles``
    and ``component_id``, the smallest id reachable over links. A text without
    words is alone; a row without an id has no component. Rows that repeat an
    id are one document in the links and each come back.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = saved(texts.mapInArrow(
        partial(_describe, words=shingle_words, rows=band_rows(percent)),
        "doc_id long, size long, sum1 long, sum2 long, buckets array<long>"))
    same_set = ["size", "sum1", "sum2"]
    # Equal sets are one class, so thousands of copies cost one row from here on.
    classes = saved(described.where("size > 0 and doc_id is not null").groupBy(*same_set)
                    .agg(F.min("doc_id").alias("node"), F.min("buckets").alias("buckets")))

    def load_sets(nodes: DataFrame) -> DataFrame:
        return (texts.join(nodes, texts["doc_id"] == nodes["node"]).select("node", "text")
                .dropDuplicates(["node"])
                .mapInArrow(partial(_sets, words=shingle_words), "node long, items binary"))

    def similar(pairs: DataFrame) -> DataFrame:
        return pairs.mapInArrow(partial(_similar, percent=percent), "a long, b long")

    found = near_components(classes, load_sets, similar, partial(compare_blocks, percent=percent), percent)
    labels = classes.join(found, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("class_component"))
    return described.drop("buckets").join(labels, same_set, "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id")).alias("component_id"))
