"""Vectorised 64-bit hashes of the words of many texts, for use inside Spark tasks.

Texts arrive as UTF-8 bytes.  A word is a maximal run of non-separator bytes; A-Z
count as a-z.  All words of a batch are hashed at once with NumPy from running sums
of a polynomial over the bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the memory of the running sums.
BLOCK = 1 << 20

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, which bounds the arrays held for their words."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


class Words(NamedTuple):
    """Words of a batch: their hashes, byte positions, and per text the range it owns.

    ``prefixes`` has a row of hashes for each length asked for, of the words' first bytes;
    a shorter word has its own hash there.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    prefixes: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


@cache
def _byte_values() -> np.ndarray:
    """One 64-bit value per byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]).cumprod(dtype=np.uint64)
                 for b in (_BASE, inverse))


def split_words(texts: list[bytes | None], separators: bytes = WHITE_SPACE,
                prefixes: tuple[int, ...] = ()) -> Words:
    """Find and hash every word of the texts (None texts are empty)."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    is_gap = np.zeros(256, bool)
    is_gap[list(separators)] = True
    is_gap[32] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[True], is_gap[data]])))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    hashes = _hash_ranges(data, starts, [ends, *(np.minimum(ends, starts + n) for n in prefixes)])
    return Words(hashes[0], starts, ends, np.searchsorted(starts, offsets), hashes[1:])


def _hash_ranges(data: np.ndarray, starts: np.ndarray, stops: list[np.ndarray]) -> np.ndarray:
    """Hashes of the byte ranges from ``starts`` to each of the arrays in ``stops``."""
    hashes = np.empty((len(stops), len(starts)), np.uint64)
    ends = stops[0]
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = ends[last - 1]
        powers, inverses = _powers(max(BLOCK, int(high - low)))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_byte_values()[data[low:high]] * powers[:high - low], out=sums[1:])
        a = starts[first:last] - low
        for row, stop in zip(hashes, stops):
            b = stop[first:last] - low
            row[first:last] = mix((sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64))
        first = last
    return hashes


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` white-space separated words.

    A text with fewer words has its whole sequence as one shingle; one without words none.
    """
    words_found = split_words(texts)
    hashes, bounds = words_found.hashes, words_found.bounds
    runs = hashes.copy()
    for k in range(1, min(words, len(hashes))):
        runs[:-k] = runs[:-k] * _ODD + hashes[k:]
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole * _ODD + hashes[k:k + 1])
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
