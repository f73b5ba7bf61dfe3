"""Compare all members of large buckets inside tasks, block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks hold about this many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 512, 2_000_000


def _common(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[value] > 1
    owner, value = owner[shared], (np.cumsum(count > 1) - 1)[value[shared]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(np.count_nonzero(count > 1)), columns):
        here = slice(*np.searchsorted(value, [low, low + columns]))
        held = np.zeros((len(sets), columns), dtype=np.float32)
        held[owner[here], value[here] - low] = 1
        common += held @ held.T
    return common


def _hashes(items: pa.ChunkedArray) -> list[np.ndarray]:
    """The sets of a column that holds them as arrays of longs or as their bytes."""
    if pa.types.is_list(items.type):
        return [x.values.to_numpy().view(np.uint64) for x in items]
    return [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in items]


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """Links that connect all similar sets of a block, without those inside known components."""
    sets = _hashes(block["items"])
    sizes = np.array([len(s) for s in sets])
    common = _common(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    left = np.ones(len(sets), dtype=bool)
    ends = []
    for start in range(len(sets)):
        reached = [start] if left[start] else []
        left[start] = False
        for i in reached:
            new = np.flatnonzero(linked[i] & left)
            left[new] = False
            reached.extend(new)
            ends.extend((i, j) for j in new)
    node, component = block["node"].to_numpy(), block["component"].to_numpy()
    i, j = np.array(ends, dtype=np.int64).reshape(-1, 2).T
    new = component[i] != component[j]
    return pa.table({"a": node[i[new]], "b": node[j[new]]})


def compare_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare all members of each bucket, two blocks to a task, so no pair becomes a row."""
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    dealt = (members.withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "node", "component"))
    return dealt.join(sets, "node").groupBy("bucket", "low", "high").applyInArrow(
        lambda block: _block_links(block, percent), "a long, b long")
