"""Report late feed records while the feed runs.

A record is late if its reading time is at or before the watermark of its file: the greatest reading time in all
earlier files minus a delay. A watermark inside a query drops such records without a trace, so this job keeps the
greatest time itself, in a ledger with one entry for each micro-batch. Late records are written with the file that
brings them, and no earlier file is read again, also after a restart. A micro-batch that was reported before the
job stopped is not reported twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlens.streaming.feed import read_feed
from stationlens.streaming.ledger import Ledger
from stationlens.streaming.scoring import parse_feed

LATE_SCHEMA = "batch_id int, ingest_seq long, station_id string, ts timestamp, watermark timestamp"
DELAY_SECONDS = 2 * 3600


def _watermarks(newest: list[tuple[int, int | None]], high: int | None, delay: int) -> tuple[list[tuple[int, int]], int | None]:
    """The watermark of each file, given its own newest time, and the newest time after all of them."""
    marks = []
    for number, top in sorted(newest, key=lambda f: f[0]):
        if high is not None:
            marks.append((number, high - delay))
        high = max((t for t in (high, top) if t is not None), default=None)
    return marks, high


def start_late_feed(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute", files_per_batch: int = 100, delay_seconds: int = DELAY_SECONDS
) -> StreamingQuery:
    """Watch the feed's landing folder and write late records below ``out_dir``, for ``late_records_of``.

    ``out_dir`` belongs to this query and its checkpoint. Files waiting together are taken together, each with
    its own watermark.
    """

    def report(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        ledger = Ledger(session, f"{out_dir}/log")
        last = ledger.last()
        if last is not None and last >= number:
            return
        batch = batch.select("batch_id", "ingest_seq", "station_id", "ts").persist()
        try:
            newest = [tuple(r) for r in batch.groupBy("batch_id").agg(F.max(F.unix_micros("ts"))).collect()]
            marks, high = _watermarks(newest, ledger.read(last)["newest"] if last is not None else None, delay_seconds * 1_000_000)
            part = uuid.uuid4().hex
            table = session.createDataFrame(marks, "batch_id int, _mark long")  # one row for each file of the micro-batch
            late = batch.join(F.broadcast(table), "batch_id").where(F.unix_micros("ts") <= F.col("_mark"))
            late.withColumn("watermark", F.timestamp_micros("_mark")).drop("_mark").write.parquet(f"{out_dir}/data/{part}")
        finally:
            batch.unpersist()
        ledger.add(number, {"newest": high, "part": part})

    writer = parse_feed(read_feed(spark, landing_dir, files_per_batch)).writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def late_records_of(spark: SparkSession, out_dir: str) -> DataFrame:
    """All late records reported so far, with their file's watermark."""
    parts = [f"{out_dir}/data/{entry['part']}" for entry in Ledger(spark, f"{out_dir}/log").values()]
    return spark.read.schema(LATE_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], LATE_SCHEMA)
