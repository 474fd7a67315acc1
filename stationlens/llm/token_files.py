"""Token ids in files of byte-aligned variable-length codes.

Ids are replaced by their frequency rank over the whole corpus, so that common ids need one byte and
nearly all others two. Four two-bit lengths share a control byte; control bytes stand apart from the
data bytes, which lets numpy decode a whole block by table lookup.

A file is a sequence of blocks of texts in ascending id order::

    header      5 x int64    texts, ids, control bytes, data bytes, bytes of text ids
    text ids    UTF-8 JSON list
    sizes       int64 per text
    control     2 bits per id: its length less one, lowest bits first
    data        the ranks, little-endian without leading zero bytes

Null texts count as empty; every text ends with the end id. Null text ids sort first, and repeated
text ids keep one entry for each row. An empty table gives no entries.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.files import qualified, store
from stationlens.llm.text_arrays import blocks
from stationlens.llm.token_ids import TextEncoder
from stationlens.session import materialize

BLOCK_IDS = 1 << 20
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return control, data


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    lengths = _LENGTHS[control].ravel()[:n]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    values = padded[at].astype(np.uint32)
    for i in (1, 2, 3):
        longer = np.flatnonzero(lengths > i)
        values[longer] |= padded[at[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return values


def encoded_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_ids`` and ``packed``, the compressed ids of each text with the end id."""
    source = docs.select(id_col, F.col(text_col).alias("_text"))

    def run(batches):
        encoder = TextEncoder.of(tokenizer_path)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, offsets = encoder.encode(block)
                packed = [_pack(ids[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(np.diff(offsets)), pa.array(packed, pa.binary())], names=[id_col, "n_ids", "packed"]
                )

    return source.mapInArrow(run, f"`{id_col}` {dict(source.dtypes)[id_col]}, n_ids long, packed binary")


def _pack(ids: np.ndarray) -> bytes:
    """The four bytes of all ids one after another, so that the mostly empty upper ones cost nothing."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def _unpack(sizes: pa.Array, packed: pa.Array) -> list[np.ndarray]:
    codec, found = pa.Codec("zstd"), []
    for n, data in zip(sizes.to_pylist(), packed.to_pylist()):
        planes = np.frombuffer(codec.decompress(data, 4 * n), np.uint8).reshape(4, n)
        found.append(np.ascontiguousarray(planes.T).view("<u4").ravel())
    return found


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.tobytes())])


def frequency_ranks(encoded: DataFrame) -> np.ndarray:
    """Ids by falling frequency over all texts, ties by id. As long as the vocabulary in use."""

    def run(batches):
        counts = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                own = np.bincount(np.concatenate(_unpack(*batch.columns)))
                counts = np.pad(counts, (0, max(0, len(own) - len(counts))))
                counts[: len(own)] += own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    totals = encoded.select("n_ids", "packed").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return totals.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str, work_dir: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts into files below ``out_dir``, in ascending order of ``id_col``.

    Returns the index of the files in order: ``shard``, ``path``, ``texts`` and ``ids``. The ranks are
    in the file ``ranks.u32``. A repeated task writes a file of its own, and only the files of the
    index count.
    """
    spark = docs.sparkSession
    encoded = materialize(encoded_texts(docs, tokenizer_path, id_col, text_col), f"{work_dir}/encoded")
    vocabulary = frequency_ranks(encoded)
    target = qualified(spark, out_dir)
    root, path = store(target)
    root.create_dir(path)
    with root.open_output_stream(f"{path}/ranks.u32") as out:
        out.write(vocabulary.astype("<u4").tobytes())
    ranks = np.zeros(int(vocabulary.max(initial=0)) + 1, np.uint32)
    ranks[vocabulary] = np.arange(len(vocabulary))
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches):
        files, folder = store(target)
        shard = TaskContext.get().partitionId()
        name = f"{folder}/part-{shard:06d}-{uuid.uuid4().hex[:8]}.ids"
        texts = ids = 0
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or files.open_output_stream(name)
            own = _unpack(batch.column(1), batch.column(2))
            flat, offsets = np.concatenate(own), np.concatenate(([0], np.cumsum([len(x) for x in own])))
            lo = 0
            while lo < batch.num_rows:
                hi = max(int(np.searchsorted(offsets, offsets[lo] + BLOCK_IDS, side="right")) - 1, lo + 1)
                control, data = encode_ranks(shared.value[flat[offsets[lo] : offsets[hi]]])
                names = json.dumps(batch.column(0).slice(lo, hi - lo).to_pylist(), default=str).encode()
                out.write(np.array([hi - lo, offsets[hi] - offsets[lo], len(control), len(data), len(names)], "<i8").tobytes())
                out.write(names)
                for part in (np.diff(offsets[lo : hi + 1]).astype("<i8"), control, data):
                    out.write(part.tobytes())
                lo = hi
            texts, ids = texts + batch.num_rows, ids + len(flat)
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([name]), pa.array([texts]), pa.array([ids])], names=["shard", "path", "texts", "ids"])

    ordered = encoded.repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    index = materialize(ordered.mapInArrow(run, "shard long, path string, texts long, ids long"), f"{work_dir}/index")
    return index.orderBy("shard")


def read_token_files(spark: SparkSession, out_dir: str, index: DataFrame, *, id_col: str = "doc_id", id_type: str = "bigint") -> DataFrame:
    """Decode the files of ``index``: per text its id, ``start`` (ids of all texts before it) and ``ids``."""
    target = qualified(spark, out_dir)
    shards = [(r["path"], r["ids"]) for r in index.collect()]
    starts = np.concatenate(([0], np.cumsum([n for _, n in shards]))).astype(np.int64)
    arrow_type = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()

    def run(batches):
        files, folder = store(target)
        with files.open_input_stream(f"{folder}/ranks.u32") as source:
            vocabulary = np.frombuffer(source.read(), "<u4")
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                start = int(starts[shard])
                with files.open_input_stream(shards[shard][0]) as source:
                    while header := source.read(40):
                        texts, ids, n_control, n_data, n_names = np.frombuffer(header, "<i8").tolist()
                        names = json.loads(source.read(n_names))
                        sizes = np.frombuffer(source.read(8 * texts), "<i8")
                        control = np.frombuffer(source.read(n_control), np.uint8)
                        values = vocabulary[decode_ranks(control, np.frombuffer(source.read(n_data), np.uint8), ids)]
                        offsets = np.concatenate(([0], np.cumsum(sizes)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names, arrow_type), pa.array(start + offsets[:-1]), _binary(values, offsets * 4)], names=[id_col, "start", "ids"]
                        )
                        start += ids

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(run, f"`{id_col}` {id_type}, start long, ids binary")


def id_digests(texts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``n_tokens`` and ``ids_crc32`` in place of the ids."""
    return texts.select(id_col, "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
