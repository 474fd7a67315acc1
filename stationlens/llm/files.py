"""Binary files in the shared store, written and read inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that tasks reach the same store as Spark does."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
