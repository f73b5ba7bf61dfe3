"""Pack documents into training sequences by conflict-constrained best fit.

Open sequences are kept by the room they have left. A piece goes into the one
with the least sufficient room whose contents do not conflict with it. Each
sequence carries a bitmap of its duplicate clusters and sources: copies of one
text never share a sequence, and a source fills only so many places of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airscore.llm.storage import saved
from airscore.session import ship_package

# Documents are dealt by hash into groups of about this many, packed side by side.
GROUP_ROWS = 20_000
# Places that one source may take in a sequence.
SOURCE_PLACES = 4
SOURCE_BITS, CLUSTER_BITS = 509, 1021


def best_fit(sizes: list[int], conflicts: list[int], capacity: int) -> list[int]:
    """The bin of each piece, given in the order of packing.

    ``conflicts`` are bitmaps; pieces whose bitmaps overlap never share a bin.
    A run of equal pieces continues its search where the last one ended, since
    the bins passed over still conflict, so thousands of copies stay cheap.
    """
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if an open bin has r left
    contents: list[int] = []
    placed, last, at = [], None, (0, 0)
    for size, conflict in zip(sizes, conflicts, strict=True):
        room, i = at if last == (size, conflict) else (size, 0)
        found = None
        while found is None:
            wider = rooms >> room
            if not wider:
                break
            step = (wider & -wider).bit_length() - 1
            room, i = room + step, i if step == 0 else 0
            bins = by_room[room]
            while i < len(bins) and contents[bins[i]] & conflict:
                i += 1
            if i < len(bins):
                found = bins.pop(i)
                if not bins:
                    rooms ^= 1 << room
            else:
                room, i = room + 1, 0
        last, at = (size, conflict), (room, i)
        left = (capacity if found is None else room) - size
        if found is None:
            found = len(contents)
            contents.append(0)
        contents[found] |= conflict
        placed.append(found)
        if left:
            by_room.setdefault(left, []).append(found)
            rooms |= 1 << left
    return placed


def _pack(group: pa.Table, capacity: int) -> pa.Table:
    size = group["size"].to_numpy()
    order = np.lexsort((group["start"].to_numpy(), group["doc_id"].fill_null(-1).to_numpy(),
                        group["cluster"].to_numpy(), -size))
    group = group.take(order)
    bits = [1 << s | 1 << SOURCE_BITS + c for s, c in
            zip(group["source"].to_pylist(), (group["cluster"].to_numpy() % CLUSTER_BITS).tolist(), strict=True)]
    bins = np.array(best_fit(group["size"].to_pylist(), bits, capacity), dtype=np.int64)
    by_bin = np.argsort(bins, kind="stable")
    sizes = group["size"].to_numpy()[by_bin]
    new = np.ones(len(bins), dtype=bool)
    new[1:] = np.diff(bins[by_bin]) > 0
    before = np.cumsum(sizes) - sizes
    offset = np.empty(len(bins), dtype=np.int64)
    offset[by_bin] = before - before[new][np.cumsum(new) - 1]
    return pa.table({"doc_id": group["doc_id"], "start": group["start"], "size": group["size"],
                     "sequence": (group["part"].to_numpy() << 32) + bins, "offset": offset})


def pack_documents(documents: DataFrame, capacity: int = 16384, cluster: Column | None = None) -> DataFrame:
    """Where every piece of every document goes: one row per piece.

    ``documents`` has doc_id (long), text and source. Sizes are in characters.
    A text longer than ``capacity`` is cut into full pieces and a rest.
    Returns doc_id, start and size (the piece of the text), sequence, and its
    offset there. ``cluster`` (a long) names groups of copies; by default equal
    texts. An empty or null text gives one row of size 0 without a sequence.
    A null source counts as a source; repeated rows are packed each.
    """
    ship_package(documents.sparkSession)
    body = F.coalesce("text", F.lit(""))
    lane = F.pmod(F.xxhash64("doc_id", F.lit("lane")), F.lit(SOURCE_PLACES))
    sized = saved(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.char_length(body).alias("length"),
        F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), lane), F.lit(SOURCE_BITS)).cast("int").alias("source"),
        F.pmod(F.xxhash64(body) if cluster is None else cluster, F.lit(1 << 62)).alias("cluster")))
    parts = sized.count() // GROUP_ROWS + 1
    pieces = (sized.where("length > 0")
              .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(capacity))))
              .select("doc_id", "start", F.least(F.col("length") - F.col("start"), F.lit(capacity)).alias("size"),
                      "source", "cluster",
                      F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).alias("part")))

    def pack(group: pa.Table) -> pa.Table:
        return _pack(group, capacity)

    packed = pieces.groupBy("part").applyInArrow(
        pack, "doc_id long, start int, size int, sequence long, offset long")
    none = sized.where("length = 0").select(
        "doc_id", F.lit(0).alias("start"), F.lit(0).alias("size"),
        F.lit(None).cast("long").alias("sequence"), F.lit(None).cast("long").alias("offset"))
    return packed.unionByName(none)
