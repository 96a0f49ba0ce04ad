"""Relational tables over JDBC: parallel range reads and append writes.

Not exercised by the tests: they need a database reachable over JDBC.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range scans on ``partition_column``.

    The column's bounds come from one min/max query run by the database.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds.lo),
                           upperBound=int(bounds.hi) + 1, numPartitions=num_partitions, properties=props)


def append_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                 batch_size: int = 10000) -> None:
    """Append ``df`` to ``table``, creating it when absent; each task writes in batches."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=dict(properties or {}))


def round_trip(spark: SparkSession, tables: Mapping[str, DataFrame], url: str, keys: Mapping[str, str],
               num_partitions: int = 8, properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Write each table, then read it back through parallel range scans on its key."""
    out = {}
    for name, df in tables.items():
        append_table(df, url, name, properties)
        out[name] = read_table(spark, url, name, keys[name], num_partitions, properties)
    return out
