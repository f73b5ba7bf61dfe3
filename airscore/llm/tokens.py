"""Hashed words of whole batches of text, computed with NumPy.

Texts of an Arrow column lie back to back in one buffer. Working on that
buffer as an array of bytes avoids a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text is worked on in pieces of about this many bytes, to stay within the CPU caches.
PIECE_BYTES = 1 << 20

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A-Z to a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors)
    return series(_BASE), series(pow(_BASE, -1, 2**64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each starts; null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts) or starts[-1] == starts[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return (np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0])


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a column into runs of whole texts of about ``PIECE_BYTES``."""
    _, starts = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(starts, starts[at] + PIECE_BYTES, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield texts.slice(at, end - at)
        at = end


@dataclass(frozen=True)
class Words:
    """All words of a run of texts; text i has words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray  # of a word's first and last byte in ``data``
    end: np.ndarray
    data: np.ndarray


def find_words(texts: pa.Array, fold: bool = True) -> Words:
    """Words between ASCII white space, with 64-bit hashes; ``fold`` lower-cases A-Z first."""
    data, starts = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(starts), dtype=np.int64), none, none, data)
    if fold:
        data = FOLD[data]
    powers, inverses = _powers(1 << max(20, int(len(data)).bit_length()))
    inside = ~_IS_SPACE[data]
    bounds = starts[(starts > 0) & (starts < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds] = inside[bounds]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[bounds - 1] = inside[bounds - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[end + 1] - sums[begin]) * inverses[begin])
    return Words(hashes, np.searchsorted(begin, starts), begin, end, data)
