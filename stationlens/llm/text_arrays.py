"""Whole columns of text as byte arrays, so that words, lines and windows are found with numpy.

A *block* is a run of rows of an Arrow string column seen as one UTF-8 buffer with row offsets.
Words are runs of bytes other than ASCII white space; since UTF-8 never uses those bytes inside a
longer character, byte positions and characters agree. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RADIX = 0x9E3779B97F4A7C15
_WINDOW_RADIX = 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


@dataclass
class Block:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch; row i is data[offsets[i]:offsets[i+1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> str:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Words:
    """Byte ranges of all words of a block; row i has the words bounds[i] to bounds[i+1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES, max_rows: int = 1 << 14) -> Iterator[Block]:
    """Cut a string column into blocks of about ``max_bytes``; a longer text is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), lo + max_rows, len(column))
        yield Block(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def find_runs(block: Block, inside: np.ndarray) -> Words:
    """Maximal runs of bytes marked ``inside``, never across two rows."""
    if not len(block.data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(block.rows + 1, np.int64))
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[block.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def find_words(block: Block) -> Words:
    return find_runs(block, ~IS_SPACE[block.data])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys evenly."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        inverse = pow(_RADIX, -1, 1 << 64)
        tables = []
        for radix in (_RADIX, inverse):
            factors = np.full(size, radix, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers, _inverse_powers = tables


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same wherever the bytes stand."""
    out = np.zeros(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(int(np.searchsorted(ends, starts[lo] + BLOCK_BYTES, side="right")), lo + 1)
        base, top = int(starts[lo]), int(ends[hi - 1])
        _grow_powers(top - base + 1)
        sums = np.zeros(top - base + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[base:top]] * _powers[: top - base], out=sums[1:])
        a, b = starts[lo:hi] - base, ends[lo:hi] - base
        out[lo:hi] = (sums[b] - sums[a]) * _inverse_powers[a] + (b - a).astype(np.uint64)
        lo = hi
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive entries, by doubling: entry i covers i to i + width - 1."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, covered = None, 0
    power, length, factor = hashes, 1, _WINDOW_RADIX
    rest = width
    while rest:
        if rest & 1:
            part = power[covered : covered + n]
            total = part.copy() if total is None else total * np.uint64(factor) + part
            covered += length
        rest >>= 1
        if rest:
            power = power[:-length] * np.uint64(factor) + power[length:]
            length *= 2
            factor = factor * factor % (1 << 64)
    return mix(total)


def inside_one_row(bounds: np.ndarray, width: int) -> np.ndarray:
    """For each window position of a block, whether its ``width`` words belong to one row."""
    n = int(bounds[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    return row[:n] == row[width - 1 :]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def row_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes made distinct by row, to find repeats within each row of a block at once."""
    return hashes ^ mix(rows.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs more than once."""
    if len(keys) < 2:
        return np.zeros(len(keys), dtype=bool)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys


def covered(marks: np.ndarray, width: int, total: int) -> np.ndarray:
    """Entries lying in a marked window of ``width`` entries, of ``total`` entries."""
    steps = np.zeros(total + 1, dtype=np.int64)
    at = np.flatnonzero(marks)
    steps[at] += 1
    np.subtract.at(steps, at + width, 1)
    return np.cumsum(steps[:-1]) > 0
