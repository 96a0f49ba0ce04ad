"""Streaming jobs equal their batch counterparts across micro-batches, replays and restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from quarry.plans import migration
from quarry.sources.tables import read_raw
from quarry.streaming import replication


def _write_chunks(df, order, folder, parts, start=0, unit=None):
    """Write ``df`` in ``parts`` files, one after another, in ``order``.

    Rows sharing the ``unit`` columns (a landing) stay in one file.
    """
    unit = unit or order
    units = df.select(*unit).distinct().withColumn("_chunk", F.ntile(parts).over(Window.orderBy(*order)))
    rows = df.join(units, unit)
    for i in range(1, parts + 1):
        rows.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{folder}/part-{start + i:04d}")


def test_replication_stream_equals_source_after_restart(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    log = read_raw(spark, folder, "order_log")
    src, state, ck = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ck")
    half = log.filter(F.col("lsn") < log.approxQuantile("lsn", [0.5], 0.0)[0])
    _write_chunks(half, ["lsn"], src, 3, unit=["lsn"])
    replication.run_replication(spark, f"{src}/*", state, ck, max_files_per_trigger=1)
    _write_chunks(log, ["lsn"], src, 3, start=10, unit=["lsn"])
    replication.run_replication(spark, f"{src}/*", state, ck, max_files_per_trigger=1)
    got = sorted(replication.target_rows(replication.read_state(spark, state)).collect())
    assert got == sorted(migration.source_orders(spark, folder).collect())
    versions = replication.committed_versions(spark, state)
    replayed = replication.apply_micro_batch(spark.read.parquet(f"{src}/part-0011"), versions[-1], state)
    assert sorted(replication.target_rows(replayed).collect()) == got


def test_lag_monitor_samples_each_batch(spark, sf0001):
    samples = replication.monitor_replication_lag(spark, sf0001).collect()
    assert samples and all(s.lag_class in (None, "zero", "under_1s", "over_1s") for s in samples)
    status = migration.order_sync_status(spark, sf0001).first()
    last = max(samples, key=lambda s: s.batch_id)
    assert (last.source_count, last.target_count) == (status.source_count, status.target_count)


def test_replication_rewrites_only_touched_buckets(spark, tmp_path):
    import datetime as dt
    import decimal

    base = dt.datetime(2025, 5, 20, tzinfo=dt.timezone.utc)
    created = dt.datetime(2025, 5, 1)

    def change(lsn, op, oid, name=None):
        # made-up change rows for the test
        amount = None if name is None else decimal.Decimal("1.00")
        return (lsn, base, op, oid, name, amount, created if name else None, base)

    state = str(tmp_path / "state")
    first = spark.createDataFrame([change(i, "insert", i, f"n{i}") for i in range(1, 201)], replication.LOG_SCHEMA)
    replication.apply_micro_batch(first, 0, state)
    second = spark.createDataFrame([change(300, "update", 5, "x"), change(301, "delete", 6)], replication.LOG_SCHEMA)
    replication.apply_micro_batch(second, 1, state)
    manifest = {r.bucket: r.version for r in spark.read.parquet(f"{state}/_manifest/v=1").collect()}
    assert sorted(v for v in manifest.values() if v == 1) == [1] * len(
        {r.b for r in spark.range(5, 7).select(replication.bucket_of(F.col("id")).alias("b")).collect()})
    rows = {r.order_id: r.customer_name for r in replication.target_rows(replication.read_state(spark, state)).collect()}
    assert len(rows) == 199 and rows[5] == "x" and 6 not in rows
    third = spark.createDataFrame([change(400, "truncate", None), change(401, "insert", 7, "again")], replication.LOG_SCHEMA)
    replication.apply_micro_batch(third, 2, state)
    rows = {r.order_id: r.customer_name for r in replication.target_rows(replication.read_state(spark, state)).collect()}
    assert rows == {7: "again"}
    replication.apply_micro_batch(second, 3, state)
    assert {r.order_id for r in replication.target_rows(replication.read_state(spark, state)).collect()} == {7}
