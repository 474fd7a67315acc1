"""Write web pages to WARC archives with an index, and read selected records back by byte range.

Every page becomes one gzip member, so that any record can be read alone. Pages with equal payloads of
at least ``min_payload`` bytes are stored once: the one with the smallest id is a ``response``, the
others are ``revisit`` records that refer to it and repeat its payload digest and length, not the
payload. The index, written beside the archives, holds each record's file, offset, length, URL and
digest; readers sort the selected entries by offset and fetch neighbouring records with one read.

A null payload counts as empty and a null URL is left out of the record. Page ids are expected to be
unique; repeated rows give records of their own.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.files import qualified, store
from stationlens.session import materialize

DIGEST = "sha256:"
WRITTEN_AT = "2024-01-01T00:00:00Z"
INDEX_COLUMNS = "archive string, offset long, length long, url string, payload_digest string"


def _record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": WRITTEN_AT,
        "WARC-Target-URI": url and " ".join(url.split()),
        "WARC-Payload-Digest": DIGEST + digest,
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one uncompressed record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def payload_sources(pages: DataFrame, id_col: str, payload_col: str, min_payload: int) -> DataFrame:
    """Per page its digest, and for a repeated payload the id of the page that holds it.

    Only digests are grouped; partial minima keep a payload shared by many pages from landing in one task.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    digests = pages.select(F.col(id_col).alias("_page"), F.sha2(payload, 256).alias("_digest"), (F.length(payload) >= min_payload).alias("_large"))
    copies = digests.filter("_large").groupBy("_digest").agg(F.min("_page").alias("_first"), F.count("*").alias("_copies")).filter("_copies > 1")
    joined = digests.filter("_large").join(copies, "_digest").filter("_page > _first")
    return joined.select("_page", "_first").distinct()


def write_archives(
    pages: DataFrame, out_dir: str, work_dir: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_payload: int = 100, level: int = 6
) -> DataFrame:
    """Write all pages to archives below ``out_dir`` and return the index, also stored in ``out_dir``/index."""
    target = qualified(pages.sparkSession, out_dir)
    sources = materialize(payload_sources(pages, id_col, payload_col, min_payload), f"{work_dir}/sources")
    rows = pages.select(F.col(id_col).alias("_page"), F.col(url_col).alias("_url"), F.col(payload_col).cast("binary").alias("_payload"))
    rows = rows.join(sources, "_page", "left").select("_page", "_url", "_payload", "_first")

    def run(batches):
        files, folder = store(target)
        files.create_dir(folder)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            entries = []
            for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                payload = payload or b""
                digest = hashlib.sha256(payload).hexdigest()
                packer = zlib.compressobj(level, wbits=31)
                member = packer.compress(_record(str(page), url, payload, digest, None if first is None else str(first))) + packer.flush()
                out = out or files.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(member)
                entries.append((name, offset, len(member), url, digest))
                offset += len(member)
            if entries:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*entries), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    names=["archive", "offset", "length", "url", "payload_digest"],
                )
        if out:
            out.close()

    return materialize(rows.mapInArrow(run, INDEX_COLUMNS), f"{out_dir}/index")


def read_records(selected: DataFrame, archive_dir: str, *, max_gap: int = 1 << 16, max_read: int = 8 << 20, task_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """Read the records of the ``selected`` index rows.

    Entries are dealt out by archive and range of offsets, about ``task_bytes`` of records to a task,
    sorted, and joined into reads of up to ``max_read`` bytes across gaps of up to ``max_gap`` bytes. For a revisit, ``payload_bytes`` and
    ``payload_digest`` describe the payload that it refers to, and ``payload`` is null. A payload that does not
    match the length and digest of its record is an error.
    """
    target = qualified(selected.sparkSession, archive_dir)

    def fetch(files, folder, archive, offsets, lengths):
        entries = []
        with files.open_input_file(f"{folder}/{archive}") as source:
            lo = 0
            while lo < len(offsets):
                hi = lo + 1
                while hi < len(offsets) and offsets[hi] - offsets[hi - 1] - lengths[hi - 1] <= max_gap and offsets[hi] + lengths[hi] - offsets[lo] <= max_read:
                    hi += 1
                source.seek(int(offsets[lo]))
                data = source.read(int(offsets[hi - 1] + lengths[hi - 1] - offsets[lo]))
                for at, length in zip((offsets[lo:hi] - offsets[lo]).tolist(), lengths[lo:hi].tolist()):
                    fields, http, payload = parse_record(zlib.decompress(data[at : at + length], wbits=31))
                    revisit = fields["WARC-Type"] == "revisit"
                    size, digest = int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix(DIGEST)
                    if not revisit and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} in {archive} does not match its header")
                    entries.append((
                        fields["WARC-Record-ID"][10:-1], fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
                        fields["WARC-Refers-To"][10:-1] if revisit else None, payload if with_payload and not revisit else None,
                    ))
                lo = hi
        return entries

    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def run(batches):
        files, folder = store(target)
        for batch in batches:
            archives = np.array(batch.column(0).to_pylist(), dtype=object)
            offsets, lengths = np.asarray(batch.column(1)), np.asarray(batch.column(2))
            cuts = [0, *(np.flatnonzero(archives[1:] != archives[:-1]) + 1).tolist(), len(archives)] if len(archives) else []
            for lo, hi in zip(cuts, cuts[1:]):
                for part in range(lo, hi, 500):
                    end = min(part + 500, hi)
                    entries = fetch(files, folder, archives[part], offsets[part:end], lengths[part:end])
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*entries), types)], names=names)

    # the few bytes of index rows say nothing about the work, so the number of tasks is set here
    tasks = 1 + (selected.agg(F.sum("length")).first()[0] or 0) // task_bytes
    tasks = max(tasks, selected.sparkSession.sparkContext.defaultParallelism)
    dealt = selected.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return dealt.mapInArrow(run, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
