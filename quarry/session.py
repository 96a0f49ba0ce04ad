"""Session settings shared by all jobs.

The caller owns the SparkSession; jobs only pin what their results depend on
(UTC session time zone) and locate the shared folder used for written tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> SparkSession:
    """Calendar parts (year, month, hour, date) are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh temporary folder; a cluster
    session must name a shared folder, since executors cannot see a
    machine-local one.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of a folder or file, wherever it is stored."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def remove_dirs(spark: SparkSession, *paths: str) -> None:
    """Remove folders that the running job made with ``fresh_dir``."""
    for path in paths:
        files, found = hadoop_path(spark, path)
        files.delete(found, True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, one per job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
