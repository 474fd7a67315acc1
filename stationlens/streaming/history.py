"""Keep a stored history of readings up to date from a folder of plain measurement CSV files.

The history holds the first record of every (station, reading time) pair, complete or not, since the first one
decides whether the pair has a reading at all. Records merge in file by file: only pairs that the history lacks
are added, however late they come. So merging a file again changes nothing, and a job that stopped after a merge
but before its checkpoint simply merges the same files again.

Every merge writes a new part and then a log entry that lists the parts in effect. A part without an entry, left
by a job that died while writing, is never read, and readers always see the state of one entry. Parts are
partitioned by month, so a merge reads only the keys of the months that its files touch. Small parts are joined from time to
time. One job at a time may write a history.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlens.functions import utc_date
from stationlens.operators.cleaning import DEDUPE_KEYS, dedupe_readings, drop_incomplete, fill_defaults, parts_for
from stationlens.schemas import CLEAN_COLUMNS, MEASUREMENT_FIELDS
from stationlens.sources.csv_folders import read_measurement_files
from stationlens.streaming.ledger import Ledger

HISTORY_COLUMNS = CLEAN_COLUMNS[1:]
_TYPES = dict(MEASUREMENT_FIELDS) | {"ts": T.TimestampType()}
_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in HISTORY_COLUMNS] + [T.StructField("part", T.StringType()), T.StructField("month", T.DateType())])

#: Small parts that are joined to one.
JOIN_AFTER = 50
FILES_PER_BATCH = 100


class ReadingHistory:
    """The history stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self.log = Ledger(spark, f"{self.folder}/log")

    def parts(self) -> list[str]:
        """Names of the parts in effect, oldest first."""
        last = self.log.last()
        return self.log.read(last) if last is not None else []

    def _log(self, parts: list[str]) -> None:
        last = self.log.last()
        self.log.add(0 if last is None else last + 1, parts)

    def _rows(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], _SCHEMA)
        folders = [f"{self.folder}/data/part={name}" for name in parts]
        return self.spark.read.schema(_SCHEMA).option("basePath", f"{self.folder}/data").parquet(*folders)

    def _write(self, rows: DataFrame, kind: str) -> list[str]:
        """Store rows as a new part; its name, or nothing if there are no rows."""
        name = f"{kind}-{uuid.uuid4().hex}"
        folder = f"{self.folder}/data/part={name}"
        # adaptive execution splits months that are too large for one task and puts small ones together
        rows.select(*HISTORY_COLUMNS, "month").hint("rebalance", "month").write.partitionBy("month").parquet(folder)
        filled = any("=" in f.getPath().getName() for f in self._files.listStatus(self._path(folder)))
        return [name] if filled else []

    def merge(self, readings: DataFrame, order_by: Sequence[str]) -> None:
        """Add the first reading, in the order of ``order_by``, of every pair that the history lacks."""
        keyed = readings.where(F.col("ts").isNotNull() & F.col("station_id").isNotNull())
        first = dedupe_readings(keyed, DEDUPE_KEYS, order_by, parts=parts_for(readings)).withColumn("month", F.trunc(utc_date("ts"), "month")).persist()
        try:
            parts = self.parts()
            months = [r[0] for r in first.select("month").distinct().collect()]
            known = self._rows(parts).where(F.col("month").isin(months)).select(*DEDUPE_KEYS)
            parts += self._write(first.join(known, list(DEDUPE_KEYS), "left_anti"), "new")
        finally:
            first.unpersist()
        small = [p for p in parts if p.startswith("new-")]
        if len(small) >= JOIN_AFTER:
            parts = [p for p in parts if p not in small] + self._write(self._rows(small), "joined")
        self._log(parts)

    def clean_readings(self) -> DataFrame:
        """The clean readings: one row per pair whose first record is complete, with missing values filled."""
        return fill_defaults(drop_incomplete(self._rows(self.parts()))).select(*HISTORY_COLUMNS)


def start_history_feed(
    spark: SparkSession, landing_dir: str, history_dir: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute", files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Watch a folder of measurement CSV files and merge each one into the history in ``history_dir``.

    Of several files in one micro-batch the one written first goes first, at equal times by name.
    """

    def merge(batch: DataFrame, _: int) -> None:
        ReadingHistory(batch.sparkSession, history_dir).merge(batch, ("file_time", "ingest_file"))

    readings = read_measurement_files(spark.readStream.option("maxFilesPerTrigger", files_per_batch), landing_dir)
    writer = readings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
