"""Hashes of the words of whole texts, computed over Arrow buffers with numpy.

A word is a maximal run of characters other than space and ASCII 9-13, with
A-Z lower-cased. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 250_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the SplitMix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def _random(seed: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return mix(steps + np.uint64(seed)) | np.uint64(1)


_LETTERS = _random(11, 256)
_LETTERS[65:91] = _LETTERS[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTERS[_IS_SPACE] = 0


@dataclass
class TextChunk:
    """Consecutive texts of one Arrow column: rows ``first`` to ``last``.

    ``letters`` holds the hash value of every byte (0 for white space),
    ``starts`` where each word starts, ``bounds`` the first word of each text
    and, at the end, the number of words.
    """

    first: int
    last: int
    raw: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def places(self) -> np.ndarray:
        """Each byte's position counted from the start of its word."""
        size = len(self.letters)
        opened = np.concatenate([[0], self.starts])
        return np.arange(size) - np.repeat(opened, np.diff(np.append(opened, size)))

    def hashes(self, places: np.ndarray | None = None, prefix: int | None = None) -> np.ndarray:
        """One hash per word; of its first ``prefix`` bytes, if given."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        places = self.places() if places is None else places
        letters = self.letters if prefix is None else np.where(places < prefix, self.letters, 0)
        weights = _random(29, int(places.max()) + 1)
        return mix(np.add.reduceat(letters * weights[places], self.starts))


def row_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` bytes of text; no text is ever cut."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))])
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Split a text column into chunks of about ``limit`` bytes; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    for first, last in row_chunks(column, limit):
        part, texts = raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        space = _IS_SPACE[part]
        opens = ~space
        opens[1:] &= space[:-1]
        heads = texts[:-1][texts[:-1] < texts[1:]]
        opens[heads] = ~space[heads]
        starts = np.flatnonzero(opens)
        yield TextChunk(first, last, part, _LETTERS[part], starts,
                        np.searchsorted(starts, texts))
