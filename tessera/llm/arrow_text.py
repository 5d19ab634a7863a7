"""Vectorised views of Arrow text columns: slices of bounded size, words, lines and their hashes.

A word is a run of bytes other than the ASCII white space 0x09-0x0D and 0x20. Hashes are
64-bit and depend on the content only, so they agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
LONG_RANGE = 256
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range, whatever its position."""
    size = 1 << max(16, int(len(values)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    # Sums of powers are equal for some pairs of different ranges, but only for long ones.
    for i in np.flatnonzero(ends - starts > LONG_RANGE):
        hashes[i] = xxhash.xxh3_64_intdigest(values[starts[i] : ends[i]].tobytes())
    return hashes


@dataclass
class Slice:
    """Consecutive texts of a column: their bytes, and where each text starts in them."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, texts: slice) -> Slice:
        first, last, _ = texts.indices(len(self))
        offsets = self.offsets[first : last + 1]
        return Slice(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def per_text(self, positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Number (or summed weight) of sorted byte positions that fall in each text."""
        at = np.searchsorted(positions, self.offsets)
        if weights is None:
            return np.diff(at)
        sums = np.zeros(len(weights) + 1, np.int64)
        np.cumsum(weights, out=sums[1:])
        return np.diff(sums[at])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words; none spans two texts."""
        n = len(self.data)
        inside = np.zeros(n + 1, bool)
        inside[:n] = ~IS_SPACE[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.offsets[1:-1]
        edges = edges[edges < n]
        begins[edges] = inside[edges]
        ends = np.zeros(n + 1, bool)
        ends[1:] = inside[:-1] & (~inside[1:] | begins[1:])
        return np.flatnonzero(begins), np.flatnonzero(ends)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.searchsorted(self.offsets, self.words[0], side="right") - 1

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        data = ASCII_LOWER[self.data] if lower else self.data
        return range_hashes(_BYTE_VALUE[data], *self.words)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all lines, cut at line feeds; an empty text has one empty line."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], feeds]), kind="stable")
        return starts, ends

    @cached_property
    def line_text(self) -> np.ndarray:
        """The text that each line belongs to."""
        counts = self.per_text(np.flatnonzero(self.data == 10)) + 1
        return np.repeat(np.arange(len(self)), counts)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES, max_texts: int = 4096) -> Iterator[Slice]:
    """Cut a text column into slices of at most ``max_texts`` texts and about ``max_bytes``; a
    longer text is a slice of its own. A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        to = min(to, at + max_texts, n)
        yield Slice(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def window_hashes(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` consecutive words within one text, and the window's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    first = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[first]), first
