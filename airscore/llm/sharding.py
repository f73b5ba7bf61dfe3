"""Deal rows into shards of nearly equal size by sampled splitters.

Rows are ordered by a hash of their text, then of their id, so equal texts lie
together but a text with very many copies can still be cut. A size-weighted
sample of that order gives range boundaries; ranges that turn out too large
are sampled again and subdivided. Running sums inside the ranges, moved by the
totals of the ranges before, then give every row its exact place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airscore.llm.storage import saved

RANGES_PER_SHARD = 2
SAMPLES_PER_RANGE = 32
MAX_SUBDIVISIONS = 6


def _splitters(keys: DataFrame, target: float, ranges: int) -> list[tuple[int, int]]:
    """Quantile keys of a sample in which a row's chance grows with its size."""
    chance = F.least(F.col("size") * SAMPLES_PER_RANGE / F.lit(float(target)), F.lit(1.0))
    draw = F.pmod(F.xxhash64("k1", "k2", F.lit(ranges)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = sorted((r["k1"], r["k2"]) for r in keys.where(draw < chance).select("k1", "k2").collect())
    return sorted(set(sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))


def _range_of(splitters: list[tuple[int, int]]) -> Column:
    """How many splitters are at or below the row's key."""
    if not splitters:
        return F.lit(0)
    bounds = F.array(*[F.struct(F.lit(a).alias("k1"), F.lit(b).alias("k2")) for a, b in splitters])
    return F.size(F.filter(bounds, lambda s: (s["k1"] < F.col("k1"))
                           | ((s["k1"] == F.col("k1")) & (s["k2"] <= F.col("k2")))))


def assign_shards(rows: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  overhead: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row.

    A row's size is the UTF-8 bytes of its text (null: none) plus
    ``overhead``. Shards hold equal shares of all bytes, up to one row. Slots
    count from 0 without gaps within a shard. Repeated rows each get a slot;
    with fewer rows than shards, some shards stay empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keys = saved(rows.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + overhead).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("k1"),
        F.xxhash64(F.col(doc_id), body).alias("k2")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    target = max(total / ranges, 1)

    # Driver-side lists here have a length set by ``shards``, not by the data.
    splitters = _splitters(keys, target, ranges) if total else []
    for step in range(1, MAX_SUBDIVISIONS):
        loads = keys.groupBy(_range_of(splitters).alias("part")).agg(F.sum("size").alias("size"))
        full = [r["part"] for r in loads.where(F.col("size") > 4 * target).collect()]
        if not full:
            break
        inside = keys.where(_range_of(splitters).isin(full))
        finer = sorted({*splitters, *_splitters(inside, target / 2, ranges + step)})
        if finer == splitters:
            break
        splitters = finer

    placed = keys.withColumn("part", _range_of(splitters))
    loads = placed.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n")) \
        .orderBy("part").collect()
    before, bytes_before, rows_before = [], 0, 0
    for r in loads:
        before.append((r["part"], bytes_before, rows_before))
        bytes_before, rows_before = bytes_before + r["size"], rows_before + r["n"]
    offsets = F.broadcast(rows.sparkSession.createDataFrame(
        before, "part int, bytes_before long, rows_before long"))

    order = Window.partitionBy("part").orderBy("k1", "k2", "doc_id")
    sums = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = saved(placed.withColumns({"bytes_to": F.sum("size").over(sums),
                                         "row": F.row_number().over(order)})
                     .join(offsets, "part").select(
        "doc_id", "size", "text_crc32",
        F.expr(f"cast((bytes_before + bytes_to - size) * {shards}L div {max(total, 1)}L as int)").alias("shard"),
        (F.col("rows_before") + F.col("row") - 1).alias("place")))
    starts = F.broadcast(numbered.groupBy("shard").agg(F.min("place").alias("start")))
    return numbered.join(starts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))


def write_shards(rows: DataFrame, path: str, shards: int, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Write the rows as Parquet, one folder for each shard, ordered by slot.

    Ids must be unique and not null, since rows find their shard by them.
    """
    placed = assign_shards(rows, shards, doc_id, text).select(
        F.col("doc_id").alias(doc_id), "shard", "slot")
    (rows.drop("shard", "slot").join(placed, doc_id).repartition("shard")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
