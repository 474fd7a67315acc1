"""Byte strings looked up by number, for whole arrays of numbers at once."""

from __future__ import annotations

import hashlib

import numpy as np


CHUNK = 1 << 17


class StringTable:
    def __init__(self, strings: list[bytes]):
        self.sizes = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        """The bytes of the strings with these numbers, one after another."""
        out = np.empty(int(self.sizes[numbers].sum()), np.uint8)
        at = 0
        for lo in range(0, len(numbers), CHUNK):  # the places of all bytes take far more memory than the bytes
            part = numbers[lo : lo + CHUNK]
            sizes = self.sizes[part]
            ends = np.cumsum(sizes)
            out[at : at + ends[-1]] = self.data[np.repeat(self.starts[part] - ends + sizes, sizes) + np.arange(ends[-1])]
            at += int(ends[-1])
        return out


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of several adjoining ranges starts, and where the last one ends."""
    return np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)))


def row_digests(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """SHA-256 of each range of bytes, as lower-case hex."""
    view = memoryview(np.ascontiguousarray(data))
    return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
