"""Words and word shingles of whole texts as 64-bit hashes.

The functions work with numpy on the UTF-8 bytes of an Arrow column, half a
megabyte of text at a time, so memory does not follow the batch size. Words
are runs of bytes other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values that makes all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the rows in them) for runs of rows of a binary
    column that hold about ``SLICE_BYTES`` together; a longer text is a run of its own."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words before each offset) over one byte slice."""
    starts, hashes = located_words(data, offsets)
    return hashes, np.searchsorted(starts, offsets)


def located_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, hash) of each word of one byte slice."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = ~_SPACE[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~breaks[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~breaks[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data]] * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts]
    return starts, scramble(hashes + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``starts``:``ends`` of a sequence of hashes, order included."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(_BASE, len(hashes)), out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(hashes) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingles of ``length`` words; a text with fewer
    words has its whole word sequence as its one shingle, a text without words none."""
    def joined(hashes: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
        out = hashes[at] + np.uint64(count)
        for k in range(1, count):
            out = scramble(out * np.uint64(_BASE) + hashes[at + k])
        return out

    for _, data, offsets in byte_slices(column):
        hashes, bounds = word_hashes(data, offsets)
        full = joined(hashes, np.arange(max(0, len(hashes) - length + 1)), length)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= length:
                yield np.unique(full[start:end - length + 1])
            elif end > start:
                yield joined(hashes, np.array([start]), end - start)
            else:
                yield np.zeros(0, np.uint64)
