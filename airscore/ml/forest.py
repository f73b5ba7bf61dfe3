"""Regression forest, grown level by level on Spark over train-scaled features.

100 trees of depth at most 10, at least 5 rows to split a node and 2 per leaf,
every feature tried at each split, seed 42. Rows are binned once to one byte a
feature and checkpointed in large shards; 256 bins keep the step-shaped score
learnable. For every level, each task sums its rows by tree, node and bin, Spark
brings the sums of a node together, and the best splits, a few numbers a node,
return to the driver. Rows stay where they are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airscore.session import ship_package

SHARD_SCHEMA = "shard int, codes binary, labels binary"
SUMS_SCHEMA = "tree int, part int, cells binary, n binary, total binary"
SPLIT_SCHEMA = ("tree int, slot int, feature int, bin int, gain double, n double, total double, "
                "left_n double, left_total double")
# A task holds one shard. Fewer rows than the least are not worth another task, which sums all nodes anew.
LEAST_ROWS, MOST_ROWS = 20_000, 3_000_000
# Nodes of a tree whose sums are brought together at a time.
PART = 16
BLOCK = 8192
# How often a bootstrap of many rows draws a row, by a random number of 16 bits.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                        (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


@dataclass
class ForestParams:
    """Forest settings; ``settings()`` are the ones stored with a bundle."""
    trees: int = 100
    max_depth: int = 10
    min_rows_to_split: int = 5
    min_rows_per_leaf: int = 2
    seed: int = 42
    max_bins: int = 256

    def settings(self) -> dict:
        return {"trees": self.trees, "max_depth": self.max_depth,
                "min_rows_to_split": self.min_rows_to_split,
                "min_rows_per_leaf": self.min_rows_per_leaf, "seed": self.seed}


@dataclass
class ForestModel:
    """All trees in one list of nodes, the roots first.

    A row goes to node ``child`` if its feature is at most ``threshold``, else to
    the one after it. A leaf is its own child and has an infinite threshold.
    """
    inputs: list[str]
    trees: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    importances: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean of the trees' values for each row of ``x``."""
        total = np.zeros(len(x))
        for tree in range(self.trees):
            total += self.value[_descend(x, tree, self.depth, self.feature, self.threshold, self.child)]
        return total / self.trees

    def prediction(self) -> Column:
        """The forest's score as a column over the input columns."""
        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.column_stack([c.to_numpy(np.float64) for c in columns])))
        return score(*self.inputs)

    def transform(self, rows: DataFrame) -> DataFrame:
        ship_package(rows.sparkSession)
        return rows.withColumn("prediction", self.prediction())


def _descend(x: np.ndarray, tree: int, steps: int, feature: np.ndarray, cut: np.ndarray, child: np.ndarray) -> np.ndarray:
    """The node that each row of ``x`` reaches in a tree after ``steps`` splits."""
    found = np.empty(len(x), np.int64)
    # Blocks that stay in the processor's cache.
    for first in range(0, len(x), BLOCK):
        block = x[first:first + BLOCK]
        flat, start = block.ravel(), np.arange(0, block.size, x.shape[1])
        node = np.full(len(block), tree)
        for _ in range(steps):
            node = child.take(node) + (flat.take(start + feature.take(node)) > cut.take(node))
        found[first:first + BLOCK] = node
    return found


def _pack_shard(inputs: list[str], label: str, cuts: list[np.ndarray]) -> Callable:
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, labels = [np.zeros((0, len(inputs)), np.uint8)], [np.zeros(0)]
        for frame in frames:
            codes.append(np.column_stack([np.searchsorted(c, frame[f]) for f, c in zip(inputs, cuts)]).astype(np.uint8))
            labels.append(frame[label].to_numpy(np.float64))
        code, y = np.concatenate(codes), np.concatenate(labels)
        # Rows arrive in any order; sorted, the same rows are drawn in every run.
        order = np.lexsort((y, *code.T))
        yield pd.DataFrame({"shard": [TaskContext.get().partitionId()], "codes": [code[order].tobytes()],
                            "labels": [y[order].tobytes()]})
    return pack


def _sum_level(grown, level: int, bins: list[int], params: ForestParams) -> Callable:
    """Number and sum of the labels drawn, by tree, open node, feature and bin."""
    ends = np.cumsum(bins)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        feature, cut, child, slot, nodes = grown.value
        for shard, codes, labels in (row for frame in frames for row in frame.itertuples(index=False)):
            code, y = np.frombuffer(codes, np.uint8).reshape(-1, len(bins)), np.frombuffer(labels)
            for tree in np.flatnonzero(nodes):
                draw = np.random.default_rng([params.seed, shard, tree]).integers(0, 65536, len(y), np.uint16)
                weight = DRAWS[draw]
                drawn = np.flatnonzero(weight)
                place = slot[_descend(code[drawn], tree, level, feature, cut, child)]
                going = np.flatnonzero(place >= 0)
                drawn, place = drawn[going], place[going]
                x, n = code[drawn], weight[drawn].astype(np.float64)
                total = n * y[drawn]
                counts, totals = np.zeros((2, nodes[tree], ends[-1]))
                for i, (width, end) in enumerate(zip(bins, ends)):
                    cell = place * width + x[:, i]
                    for found, weights in ((counts, n), (totals, total)):
                        found[:, end - width:end] = np.bincount(cell, weights, nodes[tree] * width).reshape(-1, width)
                parts = []
                for first in range(0, nodes[tree], PART):
                    c, t = counts[first:first + PART].ravel(), totals[first:first + PART].ravel()
                    cells = np.flatnonzero(c)
                    parts.append((tree, first // PART, cells.astype(np.int32).tobytes(), c[cells].astype(np.int32).tobytes(),
                                  t[cells].tobytes()))
                yield pd.DataFrame(parts, columns=["tree", "part", "cells", "n", "total"])
    return sums


def _best_splits(bins: list[int], params: ForestParams) -> Callable:
    """The split of each node that lowers the squared error most; gain 0 where none does."""
    ends = np.cumsum(bins)

    def best(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        cells = np.frombuffer(b"".join(frame["cells"]), np.int32)
        counts, totals = (np.bincount(cells, np.frombuffer(b"".join(frame[c]), kind), PART * ends[-1]).reshape(PART, -1)
                          for c, kind in (("n", np.int32), ("total", np.float64)))
        n, total = counts[:, :bins[0]].sum(1), totals[:, :bins[0]].sum(1)
        found = pd.DataFrame({"tree": key[0], "slot": key[1] * PART + np.arange(PART), "feature": 0, "bin": 0, "gain": 0.0,
                              "n": n, "total": total, "left_n": 0.0, "left_total": 0.0})
        every = np.arange(PART)
        left_n, left_total = (np.concatenate([np.cumsum(v[:, e - w:e], 1) for w, e in zip(bins, ends)], 1)
                              for v in (counts, totals))
        right_n, right_total = n[:, None] - left_n, total[:, None] - left_total
        with np.errstate(divide="ignore", invalid="ignore"):
            whole = total ** 2 / n
            gain = left_total ** 2 / left_n + right_total ** 2 / right_n - whole[:, None]
        gain[(left_n < params.min_rows_per_leaf) | (right_n < params.min_rows_per_leaf)] = 0.0
        at = gain.argmax(1)
        # Equal labels give no gain but for rounding.
        real = (gain[every, at] > 1e-12 * whole) & (n >= params.min_rows_to_split)
        feature = np.searchsorted(ends, at, "right")
        found["feature"], found["bin"] = feature, at - (ends - bins)[feature]
        found["gain"] = np.where(real, gain[every, at], 0.0)
        found["left_n"], found["left_total"] = left_n[every, at], left_total[every, at]
        return found[n > 0]
    return best


def train_forest(train: DataFrame, inputs: list[str], label: str = "score",
                 params: ForestParams | None = None) -> ForestModel:
    """Grow the forest on scaled training rows."""
    params = params or ForestParams()
    spark = train.sparkSession
    ship_package(spark)
    data = train.select(*[F.col(c).cast("double").alias(c) for c in inputs], F.col(label).cast("double").alias(label))
    rows, mean = data.agg(F.count("*"), F.avg(label)).first()
    if not rows:
        raise ValueError("a forest needs training rows")
    steps = [i / params.max_bins for i in range(1, params.max_bins)]
    cuts = [np.unique(q) for q in data.approxQuantile(inputs, steps, 0.1 / params.max_bins)]
    bins = [len(c) + 1 for c in cuts]
    cores = spark.sparkContext.defaultParallelism
    tasks = min(math.ceil(rows / LEAST_ROWS), cores * math.ceil(rows / (cores * MOST_ROWS)))
    shards = data.repartition(tasks).mapInPandas(_pack_shard(inputs, label, cuts), SHARD_SCHEMA).checkpoint(eager=True)

    trees = params.trees
    feature, cut, child = np.zeros(trees, np.int64), np.full(trees, 255, np.uint8), np.arange(trees)
    value, owner = np.full(trees, float(mean)), np.arange(trees)
    gains = np.zeros((trees, len(inputs)))
    still = np.arange(trees)
    for level in range(params.max_depth):
        # The open nodes of each tree are numbered from 0.
        nodes = np.bincount(owner[still], minlength=trees)
        first = np.cumsum(nodes) - nodes
        slot = np.full(len(child), -1)
        slot[still] = np.arange(len(still)) - first[owner[still]]
        grown = spark.sparkContext.broadcast((feature, cut, child, slot, nodes))
        found = (shards.mapInPandas(_sum_level(grown, level, bins, params), SUMS_SCHEMA).groupBy("tree", "part")
                 .applyInPandas(_best_splits(bins, params), SPLIT_SCHEMA).toPandas().sort_values(["tree", "slot"]))
        grown.unpersist()
        node = still[first[found["tree"]] + found["slot"]]
        value[node] = found["total"] / found["n"]
        split = found[found["gain"] > 0]
        if split.empty:
            break
        node = still[first[split["tree"]] + split["slot"]]
        np.add.at(gains, (split["tree"], split["feature"]), split["gain"])
        size = len(child)
        feature[node], cut[node], child[node] = split["feature"], split["bin"], size + 2 * np.arange(len(split))
        n = np.column_stack([split["left_n"], split["n"] - split["left_n"]]).ravel()
        total = np.column_stack([split["left_total"], split["total"] - split["left_total"]]).ravel()
        new = np.arange(size, size + len(n))
        feature, cut = np.append(feature, np.zeros(len(n), np.int64)), np.append(cut, np.full(len(n), 255, np.uint8))
        child, value, owner = np.append(child, new), np.append(value, total / n), np.append(owner, owner[node].repeat(2))
        still = new[n >= params.min_rows_to_split]
        if not len(still):
            break
    inner = child != np.arange(len(child))
    threshold = np.full(len(child), np.inf)
    threshold[inner] = [cuts[f][b] for f, b in zip(feature[inner], cut[inner])]
    shares = (gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)).sum(0)
    return ForestModel(list(inputs), trees, params.max_depth, feature, threshold, child, value,
                       shares / shares.sum() if shares.sum() else shares)


def forest_predictions(model: ForestModel, scaled: DataFrame) -> DataFrame:
    """Score scaled rows; adds ``prediction``."""
    return model.transform(scaled)


def importances(model: ForestModel, features: list[str]) -> list[tuple[str, float]]:
    """Impurity-based importance of each feature (they sum to one)."""
    return [(f, float(v)) for f, v in zip(features, model.importances)]


def importance_frame(spark, pairs: list[tuple[str, float]]) -> DataFrame:
    """Importances ranked largest first, ties by feature name."""
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(f, v, i) for i, (f, v) in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
