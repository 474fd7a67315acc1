"""Where jobs keep intermediate data: the cluster's shared checkpoint folder.

Iterative jobs cut lineage by writing their state below the folder named by
``spark.checkpoint.dir``, and file-based jobs (reports, stream landing, stream checkpoints) write
there too. Every folder that a job makes is removed when the session ends, or earlier with
``remove_work_dir`` once nothing reads it any more.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_made: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors must share.

    Only a session on one machine that has none gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured and sc.master.split("[")[0] == "local":
        configured = tempfile.mkdtemp(prefix="stationlens-checkpoint-")  # all executor threads share it
    if not configured:
        raise RuntimeError(f"{_CONF_KEY} is not set: point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of one job.

    The folder goes when the session ends, since lazy results may read it until then.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    fs, hadoop_path = _file_system(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _made.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``fresh_work_dir`` made in this process, once nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this process")
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path, True)
    _made.discard(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a folder this run owns) and read it back.

    Cuts the lineage like a reliable checkpoint, in one job, and the result carries exact size
    statistics for join planning.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_in_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Like ``materialize``, but what reads the rows knows that they lie in ``buckets`` by ``keys``.

    Steps that need rows with equal ``keys`` together then take them as they are stored. ``df`` must be
    dealt to as many partitions by ``keys`` already, or every task writes a file for each bucket.
    """
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name, format="parquet")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"drop table {name}")  # the catalogue's entry only


@contextmanager
def stored_in_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> Iterator[DataFrame]:
    """``df`` written to ``path`` in ``buckets`` by ``keys``, as a table that lasts as long as the context.

    Repeated joins on ``keys`` read the rows where they are and shuffle the other side only. The table's
    entry in the catalogue goes at the end; its files stay with the folder that this run owns.
    """
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    rows = df.repartition(buckets, *keys)  # one file a bucket
    rows.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name, format="parquet")
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"drop table {name}")
