"""Pack tokenised texts into training windows of near-equal length.

Texts are packed in groups of neighbouring rows, each inside one task. A text longer than a window is
cut into full windows, and what is left of it into quarters of a window; a very small share of texts is
cut into short fillers that even out the last differences. Karmarkar-Karp differencing then spreads these items over the least possible
number of windows: it starts with one partial partition per item, each a list of window sums, and
always merges the two most uneven ones so that their imbalances oppose each other. If a window ends
up over capacity, the number of windows rises and the group is packed again.

Null and empty texts consist of their end id. Every id lies in exactly one piece; pieces of one window
follow each other without gaps. Repeated rows are packed as separate texts, an empty table gives none.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.text_arrays import blocks
from stationlens.llm.token_ids import TextEncoder

MAX_ITEM_SHARE = 4
FILLER_SHARE = 0.01
FILLER_SIZES = (32, 16, 8, 4, 2, 1)


def difference_partition(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """The window of each item, by multiway Karmarkar-Karp differencing.

    A partition is a list of window sums less the smallest one, in ascending order, with the tree of
    items in each window. The largest items always meet in one partition first, one to a window.
    """
    n = len(sizes)
    left, right = list(range(n)), [-1] * n
    largest = np.argsort(-sizes, kind="stable")
    top, singles = largest[:n_windows], largest[n_windows:]
    sums, nodes = np.zeros(n_windows, np.int64), np.full(n_windows, -1, np.int64)
    sums[n_windows - len(top) :], nodes[n_windows - len(top) :] = sizes[top][::-1], top[::-1]
    sums -= sums[0]
    heap = [(-int(sums[-1]), n, sums, nodes)]
    heap += [(-size, item, None, None) for item, size in zip(singles.tolist(), sizes[singles].tolist())]
    heapq.heapify(heap)

    def join(a: int, b: int) -> int:
        if a < 0 or b < 0:
            return max(a, b)
        left.append(a)
        right.append(b)
        return len(left) - 1

    serial = n + 1
    while len(heap) > 1:
        size_a, item_a, sums, nodes = heapq.heappop(heap)
        size_b, item_b, sums_b, nodes_b = heapq.heappop(heap)
        if sums is None and sums_b is None:
            sums, nodes = np.zeros(n_windows, np.int64), np.full(n_windows, -1, np.int64)
            sums[-1], nodes[-1] = -size_a, item_a
        elif sums is None:
            sums, nodes, sums_b, size_b, item_b = sums_b, nodes_b, None, size_a, item_a
        if sums_b is None:  # one more item goes to the emptiest window
            total, node = int(sums[0]) - size_b, join(int(nodes[0]), item_b)
            at = int(np.searchsorted(sums[1:], total))
            sums[:at], nodes[:at] = sums[1 : at + 1].copy(), nodes[1 : at + 1].copy()
            sums[at], nodes[at] = total, node
        else:
            sums = sums + sums_b[::-1]
            nodes = np.array([join(a, b) for a, b in zip(nodes.tolist(), nodes_b[::-1].tolist())])
            order = np.argsort(sums, kind="stable")
            sums, nodes = sums[order], nodes[order]
        sums -= sums[0]
        heapq.heappush(heap, (-int(sums[-1]), serial, sums, nodes))
        serial += 1
    window = np.zeros(n, np.int64)
    for number, root in enumerate(heap[0][3].tolist()):
        pending = [root] if root >= 0 else []
        while pending:
            node = pending.pop()
            if right[node] < 0:
                window[node] = number
            else:
                pending += [left[node], right[node]]
    return window


def cut_texts(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces as (text, start, length): full windows, quarters of windows, and fillers from a few texts."""
    full = lengths // capacity
    text = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    pieces = [np.column_stack([text, start, np.full(len(text), capacity)])]
    rest = lengths - full * capacity
    order = np.argsort(rest, kind="stable")
    order = order[rest[order] > 0]
    filler = order[np.cumsum(rest[order]) <= FILLER_SHARE * rest.sum()]
    whole = np.setdiff1d(np.flatnonzero(rest), filler)
    limit = max(1, capacity // MAX_ITEM_SHARE)
    parts = -(-rest[whole] // limit)
    text = np.repeat(whole, parts)
    within = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * limit
    pieces.append(np.column_stack([text, full[text] * capacity + within, np.minimum(limit, rest[text] - within)]))
    for i in filler.tolist():
        at, left, turn = int(full[i]) * capacity, int(rest[i]), i
        while left:
            size = min(FILLER_SIZES[turn % len(FILLER_SIZES)], left)
            pieces.append(np.array([[i, at, size]]))
            at, left, turn = at + size, left - size, turn + 1
    return tuple(np.concatenate(pieces).astype(np.int64).T)


def pack_group(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Pieces of one group as (text, start, length, window, offset)."""
    text, start, size = cut_texts(lengths, capacity)
    window = np.zeros(len(text), np.int64)
    full = size == capacity
    window[full] = np.arange(int(full.sum()))
    rest = np.flatnonzero(~full)
    if len(rest):
        total = int(size[rest].sum())
        n_windows = -(-total // capacity)
        while True:
            own = difference_partition(size[rest], n_windows)
            over = int(np.bincount(own, size[rest]).max()) - capacity
            if over <= 0:
                break
            n_windows = max(n_windows + 1, int(total / (capacity - over)))
        window[rest] = own + int(full.sum())
    order = np.lexsort((start, text, window))
    text, start, size, window = text[order], start[order], size[order], window[order]
    before = np.cumsum(size) - size
    first = np.concatenate(([True], window[1:] != window[:-1])) if len(window) else np.zeros(0, bool)
    offset = before - np.repeat(before[first], np.diff(np.append(np.flatnonzero(first), len(window))))
    return text, start, size, window, offset


def pack_texts(
    docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, group_bytes: int = 1 << 19, with_ids: bool = False
) -> DataFrame:
    """One row per piece: its text, ``start`` and ``length`` in the text's ids, window and offset there.

    ``ids_crc32`` is the checksum of the piece's little-endian 32-bit ids; ``with_ids`` adds the ids.
    No shuffle is needed, since a group of ``group_bytes`` of text fills hundreds of windows.
    """
    source = docs.select(id_col, F.col(text_col).alias("_text"))

    def run(batches):
        encoder = TextEncoder.of(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in blocks(batch.column(1), group_bytes):
                ids, offsets = encoder.encode(block)
                lengths = np.diff(offsets)
                text, start, size, window, offset = pack_group(lengths, capacity)
                raw = memoryview(ids.astype("<u4").tobytes())
                at = 4 * (offsets[text] + start)
                pieces = [raw[a:b] for a, b in zip(at.tolist(), (at + 4 * size).tolist())]
                arrays = [
                    batch.column(0).slice(block.first, block.rows).take(pa.array(text)),
                    pa.array(start),
                    pa.array(size),
                    pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                    pa.array(lengths[text]),
                    pa.array(window + sequence),
                    pa.array(offset),
                ]
                names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
                if with_ids:
                    arrays.append(pa.array([p.tobytes() for p in pieces], pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names=names)
                sequence += int(window.max(initial=-1)) + 1

    schema = f"`{id_col}` {dict(source.dtypes)[id_col]}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return source.mapInArrow(run, schema + (", ids binary" if with_ids else ""))
