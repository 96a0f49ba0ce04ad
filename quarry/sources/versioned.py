"""Tables replaced in full without overwriting a path that may be read.

A versioned table is a folder of immutable versions ``v<sortable id>``.  A
refresh writes a new version; Spark's job commit marks it complete with a
``_SUCCESS`` file, and readers take the greatest complete version.  A reader
holding the old version keeps reading it while the new one is written.  A
copy can also be written under a staging name ``s<id>``, checked, and then
published by renaming it to ``v<id>``, or discarded.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version, or None when there is none."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return f"{table_dir.rstrip('/')}/{max(names)}" if names else None


def _new_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_staged(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` under a staging name that readers ignore; return its path."""
    path = f"{table_dir.rstrip('/')}/s{_new_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, staged_path: str) -> str:
    """Make a staged copy the newest version (a rename; readers of older versions are unaffected)."""
    fs, src, jvm = _fs(spark, staged_path)
    target = jvm.org.apache.hadoop.fs.Path(src.getParent(), "v" + src.getName()[1:])
    if not fs.rename(src, target):
        raise OSError(f"could not publish {staged_path}")
    return target.toString()


def discard(spark: SparkSession, staged_path: str) -> None:
    """Delete a staged copy written by this run."""
    fs, src, _ = _fs(spark, staged_path)
    fs.delete(src, True)


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version and return its path."""
    path = f"{table_dir.rstrip('/')}/v{_new_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest complete version, or an empty table with ``schema``."""
    path = current_version(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
