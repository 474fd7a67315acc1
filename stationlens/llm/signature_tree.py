"""Links between similar sets, found by walking a tree of signatures against itself.

A node covers a run of sets, ordered by size. It holds the OR of their token bitmaps, their smallest and
largest size, and how many tokens of a set may share bits. For two nodes these give the greatest overlap
that any two of their sets can have; if it is too small, all pairs below are ruled out at once. A pair of
nodes whose sets are already linked together needs no work either, so a large group of near copies costs
about one comparison for each member instead of one for each pair.
"""

from __future__ import annotations

import numpy as np

LEAF = 16
FANOUT = 4


class SignatureTree:
    def __init__(self, sets: list[np.ndarray], bits: int):
        """``sets`` are sorted arrays of distinct token hashes."""
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], np.int64)
        words = bits // 64
        bitmaps = np.zeros((len(sets), words), np.uint64)
        row = np.repeat(np.arange(len(sets)), self.sizes)
        at = (np.concatenate(sets) if sets else np.zeros(0, np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits.bit_length() + 1)
        np.bitwise_or.at(bitmaps.reshape(-1), row * words + (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        self.bitmaps = bitmaps
        self.shared = self.sizes - np.bitwise_count(bitmaps).sum(axis=1)
        # levels[k] holds (bitmap, smallest, largest, shared) of nodes covering LEAF * FANOUT**k sets
        self.levels = []
        source = (bitmaps, self.sizes, self.sizes, self.shared)
        while True:
            cuts = np.arange(0, len(source[0]), LEAF if not self.levels else FANOUT)
            functions = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            source = tuple(f.reduceat(x, cuts, axis=0) for f, x in zip(functions, source))
            self.levels.append(source)
            if len(cuts) == 1:
                return


def required_overlap(size_a, size_b, percent: int):
    """The least intersection for 100 * intersection >= percent * union."""
    return -(-percent * (size_a + size_b) // (100 + percent))


def link_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int, split: int | None = None) -> list[tuple[int, int]]:
    """A spanning forest of the pairs that reach ``percent`` similarity.

    Sets with equal ``labels`` count as linked already. With ``split``, only pairs of a set before and one
    after that index are looked for.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ordered = [sets[i] for i in order]
    labels = np.unique(labels, return_inverse=True)[1][order]
    side = order >= split if split is not None else None
    mean = max(64, int(np.mean([len(s) for s in sets])))
    tree = SignatureTree(ordered, bits=min(1 << 14, 1 << (4 * mean - 1).bit_length()))
    found: list[tuple[int, int]] = []

    def spanned(level: int, node: int) -> slice:
        width = LEAF * FANOUT**level
        return slice(node * width, min((node + 1) * width, len(ordered)))

    def compare(a: slice, b: slice) -> None:
        common = np.bitwise_count(tree.bitmaps[a][:, None] & tree.bitmaps[b][None]).sum(axis=2, dtype=np.int64)
        bound = common + np.minimum(tree.shared[a][:, None], tree.shared[b][None])
        likely = bound >= required_overlap(tree.sizes[a][:, None], tree.sizes[b][None], percent)
        likely &= labels[a][:, None] != labels[b][None]
        if a == b:
            likely = np.triu(likely, 1)
        for i, j in zip(*np.nonzero(likely)):
            i, j = int(i) + a.start, int(j) + b.start
            if labels[i] == labels[j] or (side is not None and side[i] == side[j]):
                continue
            small, large = ordered[i], ordered[j]
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            overlap = int((large[at] == small).sum())
            if 100 * overlap >= percent * (len(small) + len(large) - overlap):
                found.append((int(order[i]), int(order[j])))
                labels[labels == labels[j]] = labels[i]

    pending = [(len(tree.levels) - 1, 0, 0)]
    while pending:
        level, a, b = pending.pop()
        of_a, of_b = spanned(level, a), spanned(level, b)
        low = labels[of_a].min()
        if low == labels[of_a].max() == labels[of_b].min() == labels[of_b].max():
            continue
        bitmap, least, most, shared = tree.levels[level]
        if 100 * most[a] < percent * least[b] or 100 * most[b] < percent * least[a]:
            continue
        if a != b:
            bound = int(np.bitwise_count(bitmap[a] & bitmap[b]).sum()) + min(shared[a], shared[b])
            if bound < required_overlap(least[a], least[b], percent):
                continue
        if level == 0:
            compare(of_a, of_b)
            continue
        below = len(tree.levels[level - 1][0])
        first = range(a * FANOUT, min((a + 1) * FANOUT, below))
        second = range(b * FANOUT, min((b + 1) * FANOUT, below))
        pairs = [(level - 1, i, j) for i in first for j in second if a != b or i <= j]
        pending += sorted(pairs, key=lambda p: p[1] - p[2])  # neighbours are taken first
    return found
