"""Continuous replication of the orders change log, with lag monitoring.

The replica is kept as bucketed, versioned state.  Rows are spread over
``BUCKETS`` buckets by a hash of order_id; each bucket holds the latest
change of every key since the last truncate (deletes kept as tombstones)
and that truncate.  A micro-batch rewrites only the buckets its changes
touch (all of them for a truncate) into ``v=<batch id>/bucket=<b>`` and then
commits a small manifest ``_manifest/v=<batch id>`` that names, for every
bucket, the version holding it, plus the last applied lsn.  A change at or
below the last applied lsn is ignored, so replays and restarts add nothing;
a replayed micro-batch whose manifest exists is skipped, and an unfinished
one is rebuilt from the previous manifest.  Committed versions are never
overwritten, so readers are never disturbed.  The target table is the
state's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import migration
from quarry.session import fresh_dir, pin_utc
from quarry.streaming.feeds import stream_source

BUCKETS = 64
LOG_SCHEMA = ("lsn bigint, committed_at timestamp, op string, order_id bigint, customer_name string, "
              "amount decimal(10,2), created_at timestamp_ntz, applied_at timestamp")
STATE_SCHEMA = ("order_id bigint, op string, customer_name string, amount decimal(10,2), created_at timestamp_ntz, "
                "lsn bigint, _b int")
STATE_COLUMNS = [c.split(" ")[0] for c in STATE_SCHEMA.split(", ")]
MANIFEST_SCHEMA = "bucket int, version bigint, applied_lsn bigint"
MONITOR_SCHEMA = ("batch_id bigint, source_count bigint, target_count bigint, count_diff bigint, "
                  "lag_seconds double, lag_class string")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, state_dir: str) -> list[int]:
    """Batch ids whose manifest is committed, ascending."""
    fs, root, jvm = _fs(spark, f"{state_dir}/_manifest")
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _manifest(spark: SparkSession, state_dir: str, before: int | None = None) -> list:
    versions = [v for v in committed_versions(spark, state_dir) if before is None or v < before]
    if not versions:
        return []
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{state_dir}/_manifest/v={versions[-1]}").collect()


def _read_buckets(spark: SparkSession, state_dir: str, entries) -> DataFrame:
    paths = [f"{state_dir}/v={e.version}/bucket={e.bucket}" for e in entries]
    if not paths:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*paths)


def read_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The committed state (as of the last manifest below ``before`` when given)."""
    return _read_buckets(spark, state_dir, _manifest(spark, state_dir, before))


def bucket_of(order_id) -> F.Column:
    return F.pmod(F.xxhash64(order_id), F.lit(BUCKETS)).cast("int")


def compact(state: DataFrame) -> DataFrame:
    """Per bucket: latest change per key after the bucket's last truncate, plus that truncate."""
    last_truncate = state.filter(F.col("op") == "truncate").groupBy("_b").agg(F.max("lsn").alias("_t"))
    rows = state.filter((F.col("op") != "truncate") & F.col("order_id").isNotNull()).join(
        F.broadcast(last_truncate), "_b", "left").filter(F.col("_t").isNull() | (F.col("lsn") > F.col("_t")))
    latest = rows.groupBy("_b", "order_id").agg(
        F.max_by(F.struct("op", "customer_name", "amount", "created_at", "lsn"), F.col("lsn")).alias("_c"))
    kept = latest.select("order_id", "_c.op", "_c.customer_name", "_c.amount", "_c.created_at", "_c.lsn", "_b")
    markers = last_truncate.select(
        F.lit(None).cast("bigint").alias("order_id"), F.lit("truncate").alias("op"),
        F.lit(None).cast("string").alias("customer_name"), F.lit(None).cast("decimal(10,2)").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.col("_t").alias("lsn"), "_b",
    )
    return kept.unionByName(markers)


def target_rows(state: DataFrame) -> DataFrame:
    """The replicated table held by a state."""
    return state.filter(F.col("op").isin(*migration.ROW_OPS)).select(*migration.ORDER_COLUMNS)


def apply_micro_batch(batch: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
    """Apply one micro-batch of changes and commit its manifest; returns the new state."""
    spark = batch.sparkSession
    pin_utc(spark)
    if batch_id in committed_versions(spark, state_dir):
        return read_state(spark, state_dir)
    previous = {e.bucket: e for e in _manifest(spark, state_dir, before=batch_id)}
    applied = max((e.applied_lsn for e in previous.values()), default=None)
    changes_path = fresh_dir(spark, f"changes-{batch_id}")
    changes = batch.dropDuplicates(["lsn"])
    if applied is not None:
        changes = changes.filter(F.col("lsn") > F.lit(applied))
    changes.select(*[c for c in STATE_COLUMNS if c != "_b"]).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    summary = changes.agg(
        F.max("lsn").alias("top"),
        F.max(F.col("op") == "truncate").alias("truncates"),
        F.collect_set(F.when(F.col("order_id").isNotNull() & (F.col("op") != "truncate"), bucket_of(F.col("order_id")))).alias("touched"),
    ).first()
    touched = set(range(BUCKETS)) if summary.truncates else set(summary.touched or [])
    if touched:
        targets = spark.createDataFrame([(b,) for b in sorted(touched)], "_b int")
        old = _read_buckets(spark, state_dir, [e for b, e in previous.items() if b in touched])
        rows = changes.filter((F.col("op") != "truncate") & F.col("order_id").isNotNull()).withColumn(
            "_b", bucket_of(F.col("order_id")))
        truncates = changes.filter(F.col("op") == "truncate").crossJoin(F.broadcast(targets))
        new_state = compact(old.unionByName(rows).unionByName(truncates.select(*STATE_COLUMNS)))
        new_state.withColumn("bucket", F.col("_b")).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{state_dir}/v={batch_id}")
    top = summary.top if summary.top is not None else applied
    entries = [(b, batch_id if b in touched else previous[b].version, top)
               for b in sorted(set(previous) | touched)]
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{state_dir}/_manifest/v={batch_id}")
    return read_state(spark, state_dir)


def run_replication(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, applied_only: bool = False,
                    monitor_dir: str | None = None, monitored_source: DataFrame | None = None) -> None:
    """Replicate the change log under ``source`` (a file or folder of Parquet).

    With ``monitor_dir`` each micro-batch also appends a sync-status sample of
    the replica against ``monitored_source``, which is summed up once, at the start.
    """
    pin_utc(spark)
    monitored = None
    if monitor_dir is not None and monitored_source is not None:
        totals = migration.extent(monitored_source)
        monitored = spark.createDataFrame([totals.first()], totals.schema)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(source)
    if applied_only:
        log = log.filter(F.col("applied_at").isNotNull())

    def handle(df: DataFrame, batch_id: int) -> None:
        state = apply_micro_batch(df, batch_id, state_dir)
        if monitored is not None:
            sample_lag(monitored, target_rows(state), batch_id, monitor_dir)

    query = log.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def sample_lag(source_extent: DataFrame, target: DataFrame, batch_id: int, monitor_dir: str) -> None:
    """Append one sync-status sample, lag classed zero, under_1s or over_1s."""
    status = migration.extent_difference(source_extent, migration.extent(target))
    lag = F.col("lag_seconds")
    cls = F.when(lag.isNull(), F.lit(None)).when(lag == 0, "zero").when(F.abs(lag) < 1, "under_1s").otherwise("over_1s")
    row = status.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "source_count", "target_count", "count_diff",
                        "lag_seconds", cls.alias("lag_class"))
    row.write.mode("overwrite").parquet(f"{monitor_dir}/batch-{batch_id:012d}")


def stream_replicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate the whole change log as a stream; the target equals the source table."""
    run = fresh_dir(spark, "replication")
    run_replication(spark, stream_source(folder, "order_log"), f"{run}/state", f"{run}/checkpoint")
    return target_rows(read_state(spark, f"{run}/state"))


def monitor_replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate the applied changes as a stream and sample the lag after each micro-batch."""
    run = fresh_dir(spark, "lag-monitor")
    source = migration.source_orders(spark, folder)
    run_replication(spark, stream_source(folder, "order_log"), f"{run}/state", f"{run}/checkpoint", applied_only=True,
                    monitor_dir=f"{run}/monitor", monitored_source=source)
    return read_monitor(spark, f"{run}/monitor")


def read_monitor(spark: SparkSession, monitor_dir: str) -> DataFrame:
    """All lag samples written so far."""
    return spark.read.schema(MONITOR_SCHEMA).option("recursiveFileLookup", "true").parquet(monitor_dir)
