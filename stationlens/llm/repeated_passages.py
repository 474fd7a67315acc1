"""Remove passages of many words that also stand elsewhere in the corpus.

A passage of ``width`` words always contains a whole block of about half that width from the fixed grid of
its text. So the blocks of every text are an index of anchors, probed with every rolling window of block
size; only places with a hit can lie in a repeat. There the windows of full width are compared, and the
words covered by repeated windows, which make up the maximal exact repeats, are removed.

Both comparisons deal window hashes out by value. A task gathers the windows of many texts, settles repeats
among them on the spot, and sends one entry for each distinct hash, packed by bucket, so that a passage
in a third of all texts costs each receiving task one entry per sender. The answers return to the sender's
*slice* of texts by position. ``docs`` must be a stored table, so that a repeated task sees equal rows.

Null texts count as empty. Repeats within one text and whole copies count too; windows are judged on
the texts as they came. Ids must be unique and not null.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.text_arrays import (
    Block,
    blocks,
    covered,
    find_words,
    inside_one_row,
    range_hashes,
    repeated,
    row_sums,
    window_hashes,
)
from stationlens.llm.token_files import decode_ranks, encode_ranks
from stationlens.session import materialize

SLICE_WORDS = 2_000_000
_DIRECTORY, _SETTLED = -2, -1


def kept_digests(block: Block, words, removed: np.ndarray) -> list[str]:
    """SHA-256 of each row's kept words joined by single spaces."""
    keep = np.zeros(len(block.data) + 1, dtype=np.int8)
    starts, ends = words.starts[~removed], words.ends[~removed]
    np.add.at(keep, starts, 1)
    np.add.at(keep, ends, -1)
    inside = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    data = np.where(inside, block.data, np.uint8(0x20))
    inside[np.setdiff1d(ends, block.offsets)] = True
    text = data[inside].tobytes()
    sizes = np.concatenate(([0], np.cumsum(row_sums(inside, block.offsets)))).tolist()
    return [hashlib.sha256(text[a:b].rstrip(b" ")).hexdigest() for a, b in zip(sizes, sizes[1:])]


class _Slice:
    """Windows of the texts gathered so far by one task."""

    def __init__(self, number: int, n_buckets: int, exact: bool, id_type: pa.DataType):
        self.number, self.n_buckets, self.exact, self.id_type = number, n_buckets, exact, id_type
        self.words, self.hashes, self.places, self.anchors = 0, [], [], []
        self.ids, self.sizes, self.digests = [], [], []

    def add(self, ids: pa.Array, counts: np.ndarray, digests: list[str], hashes: np.ndarray, places: np.ndarray, anchors: np.ndarray) -> None:
        self.hashes.append(hashes)
        self.places.append((places + self.words).astype(np.uint32))
        self.anchors.append(anchors)
        self.ids.append(ids)
        self.sizes.append(counts)
        self.digests += digests
        self.words += int(counts.sum())

    def rows(self) -> pa.RecordBatch:
        hashes, places, anchors = (np.concatenate(x) for x in (self.hashes, self.places, self.anchors))
        twice = np.flatnonzero(repeated(hashes))
        send = np.ones(len(hashes), dtype=bool)
        if len(twice):
            _, first = np.unique(hashes[twice], return_index=True)
            send[twice] = False
            send[twice[first]] = anchors[twice[first]] = True
        settled = places[twice]
        hashes, places, anchors = hashes[send], places[send], anchors[send]
        bucket = ((hashes >> np.uint64(32)) * np.uint64(self.n_buckets) >> np.uint64(32)).astype(np.uint16 if self.n_buckets < 1 << 16 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.n_buckets + 1))
        keys = hashes.astype("<u8" if self.exact else "<u4")[order]
        places, anchors = places[order].astype(np.int64), anchors[order]
        buckets, payloads, controls, data = [_DIRECTORY, _SETTLED], [np.concatenate(self.sizes).astype("<i8").tobytes(), settled.tobytes()], [None, None], [None, None]
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[i], cuts[i + 1])
            steps = np.diff(places[own], prepend=0)
            control, packed = encode_ranks(steps * 2 + anchors[own])
            buckets.append(i)
            payloads.append(keys[own].tobytes())
            controls.append(control.tobytes())
            data.append(packed.tobytes())
        ids = pa.concat_arrays(self.ids)
        lists = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(buckets), pa.int32()), ids)
        digests = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(buckets), pa.int32()), pa.array(self.digests, pa.string()))
        binary = pa.binary()
        return pa.RecordBatch.from_arrays(
            [pa.array(buckets, pa.int32()), pa.array([self.number] * len(buckets), pa.int64()), pa.array(payloads, binary), pa.array(controls, binary), pa.array(data, binary), lists, digests],
            names=["bucket", "slice", "payload", "control", "data", "ids", "digests"],
        )


def _shared_places(batch: pa.RecordBatch, exact: bool) -> list[tuple[int, bytes]]:
    """For the rows of one bucket, the places whose hash came from two entries, one of them an anchor."""
    payloads = [np.frombuffer(p, "<u8" if exact else "<u4") for p in batch.column("payload").to_pylist()]
    sizes = [len(p) for p in payloads]
    marks = [decode_ranks(np.frombuffer(c, np.uint8), np.frombuffer(d, np.uint8), n) for c, d, n in zip(batch.column("control").to_pylist(), batch.column("data").to_pylist(), sizes)]
    keys = np.concatenate(payloads)
    if exact:
        order = np.argsort(keys)
        keys = keys[order]
    else:
        combined = np.sort(keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64))
        order, keys = (combined & np.uint64(0xFFFFFFFF)).astype(np.int64), combined >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.diff(np.append(first, len(keys)))
    anchored = np.logical_or.reduceat((np.concatenate(marks)[order] & 1).astype(bool), first)
    hit = np.zeros(len(keys), dtype=bool)
    hit[order] = np.repeat((counts > 1) & anchored, counts)
    found, at = [], 0
    for number, n, mark in zip(batch.column("slice").to_pylist(), sizes, marks):
        own = hit[at : at + n]
        if own.any():
            found.append((number, np.cumsum(mark >> 1, dtype=np.int64)[own].astype("<u4").tobytes()))
        at += n
    return found


def _by_value(batches, column: str):
    """Regroup sorted batches into one table for each value of ``column``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = np.asarray(batch.column(column))
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)] if len(values) else []
        for lo, hi in zip(cuts, cuts[1:]):
            if held and held[0].column(column)[0].as_py() != values[lo]:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _repeated_windows(texts: DataFrame, width: int, n_buckets: int, near: int | None) -> DataFrame:
    """Per text of ``texts`` (id, _text[, places]) the word places where a repeated window starts.

    Without ``near``, every window is a probe and those on the text's grid of ``width`` words are anchors.
    With ``near``, only windows starting up to that many words before one of ``places`` are compared, all of
    them anchors, by their full hash.
    """
    exact = near is not None
    id_type = dict(texts.dtypes)["id"]

    def send(batches):
        base = TaskContext.get().partitionId() << 32
        held = None
        for batch in batches:
            for block in blocks(batch.column(1)):
                held = held or _Slice(base, n_buckets, exact, batch.column(0).type)
                words = find_words(block)
                hashes = range_hashes(block.data, words.starts, words.ends)
                wanted = inside_one_row(words.bounds, width)
                if exact:
                    raw = batch.column(2).slice(block.first, block.rows).to_pylist()
                    at = [np.frombuffer(p, "<u4").astype(np.int64) + b for p, b in zip(raw, words.bounds[:-1])]
                    hits = np.zeros(len(hashes) + near + 1, dtype=bool)
                    hits[np.concatenate(at)] = True
                    sums = np.concatenate(([0], np.cumsum(hits)))
                    wanted &= sums[near + 1 :][: len(wanted)] > sums[: len(wanted)]
                places = np.flatnonzero(wanted)
                rows = np.repeat(np.arange(block.rows), words.counts)
                anchors = np.ones(len(places), bool) if exact else (places - words.bounds[rows[places]]) % width == 0
                digests = [""] * block.rows if exact else kept_digests(block, words, np.zeros(len(hashes), bool))
                held.add(batch.column(0).slice(block.first, block.rows), words.counts, digests, window_hashes(hashes, width)[places], places, anchors)
                if held.words >= SLICE_WORDS:
                    yield held.rows()
                    base, held = base + 1, None
        if held:
            yield held.rows()

    def answer(batches):
        for batch in _by_value(batches, "bucket"):
            if batch.column("bucket")[0].as_py() < 0:
                yield batch.select(["slice", "bucket", "payload", "ids", "digests"])
                continue
            found = _shared_places(batch, exact)
            if found:
                numbers, places = zip(*found)
                nothing = [pa.nulls(len(found), batch.column(c).type) for c in ("ids", "digests")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int64()), pa.array([0] * len(found), pa.int32()), pa.array(places, pa.binary()), *nothing], names=["slice", "bucket", "payload", "ids", "digests"]
                )

    def collect(batches):
        for batch in _by_value(batches, "slice"):
            payloads = batch.column("payload").to_pylist()
            sizes = np.frombuffer(payloads[0], "<i8")
            places = np.sort(np.concatenate([np.frombuffer(p, "<u4") for p in payloads[1:]]).astype(np.int64))
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            cuts = np.searchsorted(places, bounds).tolist()
            own = [places[a:b] for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("ids").slice(0, 1).flatten(),
                    pa.array(sizes),
                    batch.column("digests").slice(0, 1).flatten(),
                    pa.array([(p - b).astype("<u4").tobytes() if len(p) else None for p, b in zip(own, bounds)], pa.binary()),
                ],
                names=["id", "n_words", "sha256", "places"],
            )

    lists = f"ids array<{id_type}>, digests array<string>"
    sent = texts.mapInArrow(send, f"bucket int, slice long, payload binary, control binary, data binary, {lists}")
    # directory rows have one bucket each, so that they spread over the tasks
    dealt = sent.repartition(F.when(F.col("bucket") < 0, -1 - F.col("slice")).otherwise(F.col("bucket"))).sortWithinPartitions("bucket")
    answers = dealt.mapInArrow(answer, f"slice long, bucket int, payload binary, {lists}")
    return answers.repartition("slice").sortWithinPartitions("slice", "bucket").mapInArrow(collect, f"id {id_type}, n_words long, sha256 string, places binary")


def remove_repeats(docs: DataFrame, work_dir: str, *, id_col: str = "doc_id", text_col: str = "text", width: int = 35, with_text: bool = False) -> DataFrame:
    """``n_words``, ``n_removed`` and ``kept_sha256`` of every text; ``with_text`` adds the kept words.

    The number of hash buckets follows ``spark.sql.shuffle.partitions``, which sets the memory of a task.
    """
    spark = docs.sparkSession
    n_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    block_width = (width + 1) // 2
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"))
    anchors = materialize(_repeated_windows(texts, block_width, n_buckets, None), f"{work_dir}/anchors")
    hits = anchors.filter("places is not null")
    likely = materialize(texts.join(hits.select("id", "places"), "id"), f"{work_dir}/likely")
    windows = materialize(_repeated_windows(likely, width, n_buckets, width - block_width).filter("places is not null").select("id", "places"), f"{work_dir}/windows")

    def cut(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block)
                marks = np.zeros(len(words.starts), dtype=bool)
                raw = batch.column(2).slice(block.first, block.rows).to_pylist()
                marks[np.concatenate([np.frombuffer(p, "<u4").astype(np.int64) + b for p, b in zip(raw, words.bounds[:-1])])] = True
                removed = covered(marks, width, len(marks))
                arrays = [batch.column(0).slice(block.first, block.rows), pa.array(words.counts), pa.array(row_sums(removed, words.bounds))]
                arrays.append(pa.array(kept_digests(block, words, removed)))
                if with_text:
                    spans = [np.flatnonzero(~removed[a:b]) + a for a, b in zip(words.bounds, words.bounds[1:])]
                    data = block.data.tobytes()
                    arrays.append(pa.array([" ".join(data[words.starts[i] : words.ends[i]].decode("utf-8", "replace") for i in s) for s in spans], pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["id", "n_words", "n_removed", "kept_sha256", *(["kept_text"] if with_text else [])]
    schema = f"id {dict(texts.dtypes)['id']}, n_words long, n_removed long, kept_sha256 string" + (", kept_text string" if with_text else "")
    changed = likely.select("id", "_text").join(windows, "id").mapInArrow(cut, schema)
    same = anchors.join(windows.select("id"), "id", "left_anti").select("id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("sha256").alias("kept_sha256"))
    if with_text:
        same = same.join(texts, "id").withColumn("kept_text", F.trim(F.regexp_replace(F.coalesce("_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))).drop("_text")
    return changed.unionByName(same).withColumnRenamed("id", id_col)
