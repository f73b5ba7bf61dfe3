"""Find stretches of a text that repeat the same words over and over.

Words a fixed lag apart are equal all along such a stretch, so it shows as a
long match on one diagonal of the text against itself. The text is read once
for each range of lags, from the smallest up. For each block of words, its
earlier occurrences within the range lengthen the matches that are active on
their lags; a match that ends is measured to the word and, if long enough,
reported at once. A match that counts is at least as long as its lag, so blocks
may grow with the lags, and a text of n words costs no more than about n steps
for each doubling of the lag, however often it repeats itself.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airscore.session import ship_package

# A run has at least so many words, and its period at least twice.
MIN_WORDS = 12
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _name_blocks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct key, and where each key stood last before (or -1)."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order[1:]] == keys[order[:-1]]])
    names, earlier = np.empty(len(keys), dtype=np.int64), np.full(len(keys), -1)
    names[order] = np.cumsum(~same)
    earlier[order[same]] = order[np.flatnonzero(same) - 1]
    return names, earlier


def find_runs(words: Sequence[Hashable], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run cannot be extended with its period, which is its smallest one; it has
    at least ``min_words`` words, 12 or more, and twice its period.
    """
    numbers: dict[Hashable, int] = {}
    names = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    levels, size, least = [(1, names)], 2, 1
    found: dict[tuple[int, int], int] = {}

    def end_match(lag: int, first: int, end: int) -> None:
        """Measure a match of whole blocks to the word, and keep it if it makes a run."""
        for step, name in reversed(levels[:-1]):
            if end + step <= len(words) and name[end] == name[end - lag]:
                end += step
            if first - step - lag >= 0 and name[first - step] == name[first - step - lag]:
                first -= step
        length = end - first + lag
        if length >= max(min_words, 2 * lag):
            # Multiples of the smallest period match along the same words.
            place = (first - lag, length)
            found[place] = min(found.get(place, lag), lag)

    while 2 * least <= len(words) and size <= len(names):
        half = size // 2
        names, earlier = _name_blocks(names[:-half] * (len(words) + 1) + names[half:])
        levels.append((size, names))
        blocks = np.arange(0, len(names), size)
        recent = earlier[blocks]
        if earlier.max() < 0:
            break
        active: dict[int, int] = {}
        last = -size
        for block in blocks[(recent >= 0) & (blocks - recent < 4 * size)].tolist():
            if last != block - size:
                for lag, first in active.items():
                    end_match(lag, first, last + size)
                active = {}
            longer, before = {}, int(earlier[block])
            while before >= 0 and block - before < 4 * size:
                if block - before >= least:
                    longer[block - before] = active.pop(block - before, block)
                before = int(earlier[before])
            for lag, first in active.items():
                end_match(lag, first, last + size)
            active, last = longer, block
        for lag, first in active.items():
            end_match(lag, first, last + size)
        least, size = 4 * size, 2 * size
    return sorted((start, length, lag) for (start, length), lag in found.items())


def _describe(text: str | None) -> tuple[list[dict[str, int]], str]:
    # Bytes split at ASCII white space only.
    words = (text or "").encode().split()
    runs = find_runs(words)
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return ([{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words).decode())


def periodic_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed): every text's runs, and the text with each run cut to one period.

    Words lie between ASCII white space and are numbered from 0; ``runs`` is
    ordered by start and period. A word is left out of ``collapsed`` if it lies in
    any run after that run's first period. Null and empty texts have no runs and
    an empty ``collapsed``. Repeated rows and rows without an id each come back;
    an empty table gives no rows; other columns are ignored.
    """
    ship_package(documents.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            described = [_describe(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([runs for runs, _ in described], kind),
                 pa.array([left for _, left in described], pa.string())], ["doc_id", "runs", "collapsed"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, runs array<{RUN}>, collapsed string")
