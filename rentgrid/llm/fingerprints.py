"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch: every paragraph digest is added to
one cell in each of three parts. Subtracting two fingerprints cancels what both texts
have; a cell with a single digest left reveals it, and taking that digest out of its
other cells reveals more. If digests stay hidden, the sketch was too small for the
difference, and both texts are sketched again at twice the size.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm import words
from rentgrid.llm.tables import text_bytes

# Cells of each of the three parts of a fingerprint.
CELLS = 8
# A long paragraph is cut after about every so many words, where a word's hash says so, so
# that an insertion moves no cut but the next one.
CUT = 16
_PARTS = np.arange(3)


def paragraphs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, digest) of every paragraph of a column of texts. A repeated paragraph of a
    row has another digest each time."""
    rows, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, data, offsets in words.byte_slices(column):
        at, hashes = words.located_words(data, offsets)
        row = np.searchsorted(offsets, at, "right") - 1
        lines = np.cumsum(data == 10)[at] if len(at) else at
        begins = np.ones(len(at), dtype=bool)
        begins[1:] = (np.diff(row) != 0) | (np.diff(lines) != 0) | (hashes[:-1] % np.uint64(CUT) == 0)
        starts = np.flatnonzero(begins)
        rows.append(row[starts] + first)
        digests.append(words.run_hashes(hashes, starts, np.append(starts[1:], len(at))[:len(starts)]))
    row, digest = np.concatenate(rows), np.concatenate(digests)
    order = np.lexsort((digest, row))
    row, digest = row[order], digest[order]
    changes = np.ones(len(row), dtype=bool)
    changes[1:] = (np.diff(row) != 0) | (np.diff(digest) != 0)
    repeat = np.arange(len(row)) - np.maximum.accumulate(np.where(changes, np.arange(len(row)), 0))
    return row, words.scramble(digest + repeat.astype(np.uint64))


def _places(row: np.ndarray, digest: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest, in one array that holds all rows' sketches."""
    spread = np.stack([words.scramble(digest + np.uint64(part + 1)) % np.uint64(cells) for part in range(3)], axis=1).astype(np.int64)
    return (row[:, None] * 3 + _PARTS) * cells + spread


class Sketches:
    """Sketches of many rows: per cell the number of digests, their sum and a check sum."""

    def __init__(self, rows: int, cells: int) -> None:
        self.cells = cells
        self.count = np.zeros(rows * 3 * cells, np.int64)
        self.total = np.zeros(rows * 3 * cells, np.uint64)
        self.check = np.zeros(rows * 3 * cells, np.uint64)

    def add(self, row: np.ndarray, digest: np.ndarray, sign: np.ndarray | int = 1) -> None:
        places = _places(row, digest, self.cells).ravel()
        sign = np.repeat(np.broadcast_to(np.asarray(sign, np.int64), len(row)), 3)
        digest = np.repeat(digest, 3)
        np.add.at(self.count, places, sign)
        np.add.at(self.total, places, digest * sign.astype(np.uint64))
        np.add.at(self.check, places, words.scramble(digest) * sign.astype(np.uint64))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Takes out and returns (row, digest, sign) of all digests that can be told apart."""
        found = []
        size = 3 * self.cells
        at = np.flatnonzero(self.count)
        while len(at):
            at = at[np.abs(self.count[at]) == 1]
            sign = self.count[at]
            digest = self.total[at] * sign.astype(np.uint64)
            single = self.check[at] * sign.astype(np.uint64) == words.scramble(digest)
            at, sign, digest = at[single], sign[single], digest[single]
            # A digest may be alone in several of its cells; it is taken out once.
            row = at // size
            order = np.lexsort((digest, row))
            row, digest, sign = row[order], digest[order], sign[order]
            first = (np.diff(row, prepend=-1) != 0) | (np.diff(digest, prepend=np.uint64(0)) != 0)
            row, digest, sign = row[first], digest[first], sign[first]
            if not len(row):
                break
            self.add(row, digest, -sign)
            found.append((row, digest, sign))
            at = np.unique(_places(row, digest, self.cells))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (
            np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def unsolved(self) -> np.ndarray:
        """Whether each row still holds digests."""
        return (self.count != 0).reshape(-1, 3 * self.cells).any(axis=1) | (self.total != 0).reshape(-1, 3 * self.cells).any(axis=1)

    def texts(self) -> list[str]:
        """Each row's sketch in base64."""
        packed = np.stack([self.count.astype(np.uint64), self.total, self.check], axis=1).astype("<u8").reshape(-1, 9 * self.cells)
        return [base64.b64encode(row.tobytes()).decode() for row in packed]


def differences(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, digest, sign) of the paragraphs that only ``one`` (1) or ``other`` (-1) has."""
    row, digest = (np.concatenate(x) for x in zip(one, other, strict=True))
    sign = np.repeat([1, -1], [len(one[0]), len(other[0])])
    found, cells, names = [], CELLS, np.arange(rows)
    while len(names):
        sketches = Sketches(len(names), cells)
        sketches.add(row, digest, sign)
        at, revealed, side = sketches.peel()
        hidden = sketches.unsolved()
        solved = ~hidden[at]
        found.append((names[at[solved]], revealed[solved], side[solved]))
        left = hidden[row]
        row, digest, sign = (np.cumsum(hidden) - 1)[row[left]], digest[left], sign[left]
        names, cells = names[hidden], cells * 2
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (names, digest, sign)


def fingerprints(found: tuple[np.ndarray, np.ndarray], rows: int) -> list[str]:
    """Each row's fingerprint from the (row, digest) of its paragraphs."""
    sketches = Sketches(rows, CELLS)
    sketches.add(*found)
    return sketches.texts()


def comparison(texts: pa.Array, others: list[pa.Array]) -> list[pa.Array]:
    """The fingerprints of ``texts``, then for each of ``others``, whose texts stand beside them, its
    fingerprints and the likeness of both."""
    rows = len(texts)
    own = paragraphs(texts)
    out = [pa.array(fingerprints(own, rows), pa.string())]
    for column in others:
        other = paragraphs(column)
        total = np.bincount(own[0], minlength=rows) + np.bincount(other[0], minlength=rows)
        apart = np.bincount(differences(own, other, rows)[0], minlength=rows)
        out += [pa.array(fingerprints(other, rows), pa.string()), pa.array(1 - apart / np.maximum(1, total), pa.float64())]
    return out


def stored_differences(one: str, other: str) -> tuple[list[int], list[int]] | None:
    """The digests of the paragraphs that only the first and only the second text has, from their stored
    fingerprints alone; nothing if these differ in more than fingerprints of this size can tell."""
    a, b = (np.frombuffer(base64.b64decode(text), "<u8").reshape(-1, 3).T for text in (one, other))
    sketch = Sketches(1, a.shape[1] // 3)
    sketch.count, sketch.total, sketch.check = (a - b).astype(np.int64)[0], (a - b)[1], (a - b)[2]
    _, digest, sign = sketch.peel()
    return None if sketch.unsolved().any() else (digest[sign > 0].tolist(), digest[sign < 0].tolist())


def compared(docs: DataFrame, doc_id: str, text: str, others: list[str]) -> DataFrame:
    """(``doc_id``, fingerprint, then fingerprint_X and likeness_X for each column X of
    ``others``) for every row of ``docs``.

    The likeness of two texts is the share of their paragraphs that isn't in the recovered
    difference, from 0 to 1; it is 1 for two texts without words. Null texts count as
    empty ones. Texts of any length have fingerprints of the same size.
    """
    columns = ["fingerprint", *(f"{kind}_{x}" for x in others for kind in ("fingerprint", "likeness"))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                yield pa.record_batch([batch.column(0), *comparison(batch.column(1), batch.columns[2:])], [doc_id, *columns])

    kinds = ", ".join(f"`{c}` {'double' if c.startswith('likeness') else 'string'}" for c in columns)
    kept = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), *(text_bytes(c).alias(f"text{k}") for k, c in enumerate([text, *others]))).mapInArrow(
        compare, f"`{doc_id}` {kept}, {kinds}")
