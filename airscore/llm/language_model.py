"""Text likelihood by prediction by partial matching (PPM) over bytes.

Counts of all six-byte runs of the training texts give every context of up to
five bytes. A byte is predicted from the longest known context. A byte new to
it escapes to the next shorter one, where the bytes already ruled out are
excluded. Each distinct byte gives half of one of its occurrences to the escape
(method D). The trained counts are fixed, so the chance of every run that occurs
is worked out once, and each chunk of texts gets those of its own runs.

Runs travel packed: a chunk sends each part of the runs one row, which holds its
sorted runs and their counts, and gets back a row with a value for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airscore.llm.storage import saved, scratch_folder
from airscore.llm.tokens import FOLD, find_words, pieces, text_bytes
from airscore.session import ship_package

DEPTH = 5
# No UTF-8 text holds this byte: it stands before each text and ends it.
EDGE = 0xFF
# Runs whose last context bytes, this many, are equal have their chances worked out together;
# what shorter contexts need is the counts of at most 65,536 two-byte runs.
SHARED = 2
# Texts scored together with the values of their words and runs, in bytes. There are as many parts as chunks.
CHUNK_BYTES = 16 << 20

COUNTS = "chunk long, kind string, part long, size long, keys binary, n binary"
VALUES = "chunk long, kind string, size long, keys binary, value binary, part_uses double, part_kinds long"


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The run of ``DEPTH + 1`` bytes ending at each byte and at each text's end, and where texts start."""
    data, starts = text_bytes(texts)
    sizes = np.diff(starts)
    padded = np.full(len(data) + DEPTH * (len(sizes) + 1), EDGE, dtype=np.uint8)
    shift = np.repeat(np.arange(1, len(sizes) + 1) * DEPTH, sizes)
    padded[np.arange(len(data)) + shift] = FOLD[data]
    code = np.zeros(len(padded) - DEPTH, dtype=np.int64)
    for j in range(DEPTH + 1):
        code = code << 8 | padded[j:len(padded) - DEPTH + j]
    # Position i of ``code`` predicts padded[i + DEPTH]; keep each text and one byte after it.
    keep = np.ones(len(code), dtype=bool)
    for j in range(1, DEPTH):
        keep[np.maximum(starts[1:] + np.arange(len(sizes)) * DEPTH + j, 0)[:len(sizes)]
             .clip(max=len(code) - 1)] = False
    if len(sizes):  # the last text's padding has no further positions
        keep[starts[-1] + (len(sizes) - 1) * DEPTH] = True
    return code[keep], starts + np.arange(len(sizes) + 1)


def _merge(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts."""
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, weights=n, minlength=len(distinct))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 for those that are not among the sorted keys."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def run_chances(runs: np.ndarray, n: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 chance of each run's last byte after the bytes before it.

    ``runs`` are distinct, with their training uses ``n`` (0 for runs to score
    only), and hold all training runs that agree in the last ``SHARED`` context
    bytes; ``short`` has all runs of ``SHARED`` bytes and their counts.
    """
    chance, left, waiting = np.zeros(len(runs)), np.ones(len(runs)), np.ones(len(runs), dtype=bool)
    longer = None
    for depth in range(DEPTH, -1, -1):
        mask = (1 << 8 * (depth + 1)) - 1
        keys, counts = (runs[n > 0], n[n > 0]) if depth >= SHARED else short
        keys, counts = _merge(keys & mask, counts)
        contexts, totals = _merge(keys >> 8, counts)
        _, kinds = _merge(keys >> 8, np.ones(len(keys)))
        own = runs & mask
        total, kind = _look_up(contexts, totals, own >> 8), _look_up(contexts, kinds, own >> 8)
        if longer is not None:
            # Bytes known to the longer context are ruled out here.
            contexts, gone = _merge(longer >> 8, _look_up(keys, counts, longer & mask))
            _, gone_kinds = _merge(longer >> 8, np.ones(len(longer)))
            before = (runs & (mask << 8 | 255)) >> 8
            total = total - _look_up(contexts, gone, before)
            kind = kind - _look_up(contexts, gone_kinds, before)
        uses = _look_up(keys, counts, own)
        found = waiting & (uses > 0)
        chance[found] = left[found] * (uses[found] - 0.5) / total[found]
        waiting &= ~found
        escape = waiting & (kind > 0)
        left[escape] *= kind[escape] / (2 * total[escape])
        longer = keys
    # What is left belongs to byte values that training never saw, equally.
    chance[waiting] = left[waiting] / max(256 - len(longer), 1)
    return np.log10(chance)


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers of eight bytes, all first bytes first, which suits small and similar numbers."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int, dtype: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).reshape(-1).view(dtype)


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=keys.dtype.type(0)))


def _unpack_keys(packed: bytes, size: int) -> np.ndarray:
    return np.cumsum(_unpack(packed, size, np.uint64), dtype=np.uint64)


def _column(rows: pa.Table | pa.RecordBatch, name: str, dtype: type | None = None) -> list[np.ndarray]:
    """The unpacked arrays of a packed column, one for each row; keys without ``dtype``."""
    both = zip(rows[name].to_pylist(), rows["size"].to_pylist(), strict=True)
    return [_unpack_keys(p, size) if dtype is None else _unpack(p, size, dtype) for p, size in both]


def _part_values(part: pa.Table, short: Broadcast | None) -> pa.Table:
    """What every chunk needs to know of its keys: chances of runs, or training uses of words."""
    own = _column(part, "keys")
    keys, n = _merge(np.concatenate(own), np.concatenate(_column(part, "n", np.int64)))
    # Single precision is ample for a chance, and packs into half the space.
    values = n if short is None else run_chances(keys.view(np.int64), n, short.value).astype(np.float32).astype(float)
    first = np.arange(len(part)) == 0
    return pa.table({
        "chunk": part["chunk"], "kind": part["kind"], "size": part["size"], "keys": part["keys"],
        "value": pa.array([_pack(values[np.searchsorted(keys, k)]) for k in own], pa.binary()),
        "part_uses": first * n.sum(), "part_kinds": first * np.count_nonzero(n)})


def _short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training uses of the last ``SHARED`` bytes of all runs of a task."""
    uses = np.zeros(1 << 8 * SHARED)
    for batch in batches:
        for keys, n in zip(_column(batch, "keys"), _column(batch, "n", np.int64), strict=True):
            uses += np.bincount((keys & np.uint64(len(uses) - 1)).view(np.int64), weights=n, minlength=len(uses))
    seen = np.flatnonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(uses[seen].astype(np.int64))], ["key", "n"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Each chunk with its rows, which follow each other but may span batches."""
    held, last = [], None
    for batch in batches:
        chunks = batch["chunk"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1), len(chunks)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if low == high:
                continue
            if held and chunks[low] != last:
                yield last, pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = chunks[low]
    if held:
        yield last, pa.Table.from_batches(held)


def _count(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Counts per chunk and part: how often training uses each of its words and byte runs."""
    for chunk, own in _chunks(batches):
        words, uses, runs, times = [], [], [], []
        for texts, train in _with_flags(own):
            found = find_words(texts)
            learned = np.repeat(train, np.diff(found.first))
            kinds, n = _merge(found.hashes, learned)
            words.append(kinds)
            uses.append(n)
            for learn in (True, False):
                kinds, n = np.unique(_runs(texts.filter(pa.array(train == learn)))[0], return_counts=True)
                runs.append(kinds)
                times.append(n * learn)
        for kind, keys, counts in (("word", words, uses), ("run", runs, times)):
            distinct, n = _merge(np.concatenate(keys).view(np.uint64), np.concatenate(counts))
            place = distinct if kind == "word" else distinct >> np.uint64(8) & np.uint64((1 << 8 * SHARED) - 1)
            part = (place * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            groups = [g for g in np.split(order, cuts) if len(g)]
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk] * len(groups), pa.int64()), "kind": pa.array([kind] * len(groups), pa.string()),
                "part": pa.array([int(part[g[0]]) for g in groups], pa.int64()),
                "size": pa.array([len(g) for g in groups], pa.int64()),
                "keys": pa.array([_pack_keys(distinct[g]) for g in groups], pa.binary()),
                "n": pa.array([_pack(n[g].astype(np.int64)) for g in groups], pa.binary())})


def _with_flags(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[pa.Array, np.ndarray]]:
    train = batch["train"].to_numpy(zero_copy_only=False).astype(bool)
    texts, at = batch["text"], 0
    for some in pieces(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts):
        yield some, train[at:at + len(some)]
        at += len(some)


def _score(texts: pa.Table, known: pa.Table, total: int, kinds: int, ends: int) -> pa.Table:
    """Score a chunk's texts, given the corpus count of each of their words and the chance of each run."""
    def sorted_values(kind: str) -> tuple[np.ndarray, np.ndarray]:
        own = known.filter(pc.equal(known["kind"], kind))
        keys = np.concatenate([*_column(own, "keys"), np.zeros(0, dtype=np.uint64)])
        order = np.argsort(keys)
        return keys[order], np.concatenate([*_column(own, "value", np.float64), np.zeros(0)])[order]

    keys, uses = sorted_values("word")
    run_keys, chances = sorted_values("run")
    columns: dict[str, list] = {k: [] for k in ("n_tokens", "n_known", "base_score", "score")}
    space = np.log10(float(total + kinds + 1))
    for some, _ in _with_flags(texts):
        words = find_words(some)
        n = uses[np.searchsorted(keys, words.hashes)] if len(words.hashes) else np.zeros(0)
        sums = lambda x, first: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
        tokens = np.diff(words.first) + 1
        columns["n_tokens"].append(tokens)
        columns["n_known"].append(sums(n > 0, words.first) + (ends > 0))
        columns["base_score"].append(sums(np.log10(n + 1.0), words.first) + np.log10(ends + 1.0) - tokens * space)
        runs, first = _runs(some)
        # Looking up each distinct run once, in order, stays within the CPU caches.
        distinct, where = np.unique(runs.view(np.uint64), return_inverse=True)
        columns["score"].append(sums(chances[np.searchsorted(run_keys, distinct)][where], first))
    return pa.table({"doc_id": texts["doc_id"].cast(pa.int64()), "train": texts["train"],
                     **{k: np.concatenate(v) for k, v in columns.items()}})


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every text by a byte model and by word counts learned from the ``train`` rows.

    ``documents`` has doc_id (long), text and train (boolean). Returns doc_id,
    train, n_tokens (words and one end), n_known (tokens that training saw),
    train_tokens, base_score and score, both log10 chances of the text with
    A-Z lower-cased; the byte model also predicts the text's end. A null text
    is empty, repeated rows count and are scored each, and with nothing to
    learn from every byte is equally likely.
    """
    spark = documents.sparkSession
    ship_package(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    with scratch_folder(spark) as folder:
        # Words and runs are too many to broadcast: each chunk of texts gets the values of its own.
        texts = documents.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), "doc_id",
            F.coalesce("text", F.lit("")).alias("text"), F.coalesce("train", F.lit(False)).alias("train"))
        texts = saved(texts.repartition(int(chunks), "chunk").sortWithinPartitions("chunk"), folder)
        counts = saved(texts.mapInArrow(partial(_count, parts=int(chunks)), COUNTS), folder)
        ends = texts.where("train").count()

        words, runs = counts.where("kind = 'word'"), counts.where("kind = 'run'")
        short = runs.mapInArrow(_short_runs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
        short = spark.sparkContext.broadcast((short["key"].to_numpy(), short["n"].to_numpy()))
        words = saved(words.groupBy("part").applyInArrow(lambda part: _part_values(part, None), VALUES), folder)
        runs = runs.groupBy("part").applyInArrow(lambda part: _part_values(part, short), VALUES)
        seen = words.agg(F.sum("part_uses").cast("long").alias("n"), F.sum("part_kinds").alias("kinds")).first()
        total, kinds = (seen["n"] or 0) + ends, (seen["kinds"] or 0) + (ends > 0)

        def score(left: pa.Table, right: pa.Table) -> pa.Table:
            return _score(left, right, total, kinds, ends)

        # A chunk counted in two pieces gets some values twice, which does no harm.
        return saved(texts.groupBy("chunk").cogroup(words.union(runs).groupBy("chunk")).applyInArrow(
            score,
            "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"
        ).withColumn("train_tokens", F.lit(total).cast("long")))
