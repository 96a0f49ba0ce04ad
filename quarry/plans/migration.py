"""Order-table migration: replay the change log, reconcile source and target.

The change log holds one row per committed change of the source ``orders``
table (rows with the same lsn are replays of one change).  The source table
is the log applied in full; the replica (target) is the log applied as far
as the replica has applied it (``applied_at`` set).  Applying a log is a
set operation: a key is present when its greatest-lsn change after the last
truncate is not a delete, with that change's values.  It is computed with a
``max_by`` aggregate per order_id (combined map-side) and one broadcast
one-row aggregate (the last truncate), so no task sees a whole key's history.

Reconciliation compares the two tables with order-independent summaries:
per-side statistics, a sum of per-row MD5 digests, the first rows by key, and
counts and data lag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import money, ratio
from quarry.operators.relational import top_k
from quarry.operators.sequence import previous_in_key, running_max_before
from quarry.session import fresh_dir, pin_utc
from quarry.sources.tables import load, read_or_empty, read_raw

ORDER_COLUMNS = ["order_id", "customer_name", "amount", "created_at"]
VALUE_COLUMNS = ["customer_name", "amount", "created_at"]
ROW_OPS = ["snapshot", "insert", "update"]


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The change log with replayed rows counted once."""
    pin_utc(spark)
    return load(spark, folder, "order_log")


def apply_changes(changes: DataFrame) -> DataFrame:
    """The table produced by applying ``changes`` (one row per lsn) in lsn order.

    A row change without an order_id names no row of the keyed table and is
    skipped.
    """
    last_truncate = changes.filter(F.col("op") == "truncate").agg(F.max("lsn").alias("_t"))
    after = changes.filter((F.col("op") != "truncate") & F.col("order_id").isNotNull()).join(F.broadcast(last_truncate), how="cross").filter(
        F.col("_t").isNull() | (F.col("lsn") > F.col("_t"))
    )
    latest = after.groupBy("order_id").agg(
        F.max_by(F.struct(F.col("op"), *[F.col(c) for c in VALUE_COLUMNS]), F.col("lsn")).alias("_c")
    )
    return latest.filter(F.col("_c.op") != "delete").select("order_id", *[F.col(f"_c.{c}").alias(c) for c in VALUE_COLUMNS])


def source_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Source orders: every change applied.

    Replayed rows need no removal here: the latest change is the same with them."""
    pin_utc(spark)
    return apply_changes(read_raw(spark, folder, "order_log"))


def target_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Replica orders: the changes the replica has applied."""
    pin_utc(spark)
    return apply_changes(read_raw(spark, folder, "order_log").filter(F.col("applied_at").isNotNull()))


def _write_table(spark: SparkSession, df: DataFrame, path: str | None, label: str) -> DataFrame:
    path = path or fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def current_orders(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Rebuild and store the source orders table from the whole change log."""
    return _write_table(spark, source_orders(spark, folder), out_path, "source-orders")


def replicate_orders(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Build and store the replica from the changes it has applied.

    Replayed rows (same lsn) collapse before the replay, so applying a batch
    twice gives the same table.
    """
    return _write_table(spark, target_orders(spark, folder), out_path, "target-orders")


CURRENT_ORDERS_SQL = """
WITH log AS (SELECT DISTINCT * FROM order_log),
t AS (SELECT max(lsn) AS t FROM log WHERE op = 'truncate'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) AS rn
                          FROM log WHERE op <> 'truncate' AND order_id IS NOT NULL AND lsn > coalesce((SELECT t FROM t), -1)) x WHERE rn = 1)
SELECT order_id, customer_name, amount, created_at FROM latest WHERE op <> 'delete'
"""
REPLICATE_ORDERS_SQL = CURRENT_ORDERS_SQL.replace(
    "SELECT DISTINCT * FROM order_log", "SELECT DISTINCT * FROM order_log WHERE applied_at IS NOT NULL"
)


def order_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order count, total and average amount on the source table."""
    orders = source_orders(spark, folder)
    return (
        orders.groupBy(F.to_date("created_at").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            money(F.sum("amount")).alias("total_amount"),
            ratio(F.sum("amount"), F.count("amount")).alias("avg_amount"),
        )
        .orderBy(F.col("order_date").desc_nulls_last())
    )


ORDER_DAILY_STATS_SQL = f"""
SELECT CAST(created_at AS DATE) AS order_date, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM ({CURRENT_ORDERS_SQL}) o GROUP BY 1 ORDER BY order_date DESC NULLS LAST
"""


def log_end_time(spark: SparkSession, folder: str) -> dt.datetime:
    """Wall-clock UTC time of the last commit in the log (a one-row aggregate)."""
    value = read_raw(spark, folder, "order_log").agg(F.max("committed_at").cast("timestamp_ntz").alias("t")).first().t
    return value or dt.datetime(1970, 1, 1)


def _log_end(spark: SparkSession, folder: str) -> Column:
    """Wall-clock UTC time of the last commit in the log, as a one-row frame column."""
    return read_raw(spark, folder, "order_log").agg(F.max("committed_at").cast("timestamp_ntz").alias("_as_of"))


def recent_orders(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                  span: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Source orders created strictly after as_of - span (default: one day
    before the last commit in the log)."""
    orders = source_orders(spark, folder)
    if as_of is None:
        bound = _log_end(spark, folder).select((F.col("_as_of") - F.lit(span)).alias("_lo"))
        return orders.join(F.broadcast(bound), F.col("created_at") > F.col("_lo")).select(*ORDER_COLUMNS)
    lo = F.lit(as_of - span).cast("timestamp_ntz")
    return orders.filter(F.col("created_at") > lo)


RECENT_ORDERS_SQL = f"""
SELECT o.* FROM ({CURRENT_ORDERS_SQL}) o
WHERE o.created_at > (SELECT CAST(timezone('UTC', max(committed_at)) AS TIMESTAMP) FROM order_log) - INTERVAL 1 DAY
"""

# ---------------------------------------------------------------- reconciliation

_TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _stats_row(df: DataFrame, side: str) -> DataFrame:
    zero = F.lit(0).cast("decimal(38,2)")
    agg = df.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.coalesce(money(F.sum("amount")), zero).alias("total_amount"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
        F.coalesce(F.max("amount").cast("decimal(38,2)"), zero).alias("max_amount"),
        F.coalesce(F.min("amount").cast("decimal(38,2)"), zero).alias("min_amount"),
        F.min("created_at").alias("oldest"),
        F.max("created_at").alias("newest"),
        F.countDistinct(F.to_date("created_at")).alias("days_with_orders"),
        F.countDistinct("customer_name").alias("customer_count"),
    )
    avg = F.when(
        F.col("_n") > 0, F.round(F.col("_sum").cast("decimal(38,18)") / F.col("_n").cast("decimal(38,0)"), 6)
    ).otherwise(F.lit(0))
    metrics = {
        "total_count": F.col("total_count").cast("string"),
        "total_amount": F.col("total_amount").cast("string"),
        "avg_amount": avg.cast("decimal(38,6)").cast("string"),
        "max_amount": F.col("max_amount").cast("string"),
        "min_amount": F.col("min_amount").cast("string"),
        "oldest": F.date_format("oldest", _TS_TEXT),
        "newest": F.date_format("newest", _TS_TEXT),
        "days_with_orders": F.col("days_with_orders").cast("string"),
        "customer_count": F.col("customer_count").cast("string"),
    }
    packed = F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value")) for k, v in metrics.items()])
    return agg.select(F.inline(packed)).withColumnRenamed("value", side)


def compare_stats(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per metric with both sides' values as text and a match flag."""
    s = _stats_row(source, "source")
    t = _stats_row(target, "target")
    return s.join(t, "metric").select("metric", "source", "target", F.col("source").eqNullSafe(F.col("target")).alias("match"))


def compare_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of source and target orders, one metric per row."""
    return compare_stats(*_stored_sides(spark, folder))


def row_digest(df: DataFrame) -> Column:
    """First 15 hex digits of the MD5 of the row text, as an integer.

    Row text: order_id | customer_name | amount (2 decimals) | created_at
    (microseconds), each NULL written as \\N.
    """
    parts = [
        F.col("order_id").cast("string"),
        F.col("customer_name"),
        F.col("amount").cast("decimal(38,2)").cast("string"),
        F.date_format("created_at", _TS_TEXT),
    ]
    text = F.concat_ws("|", *[F.coalesce(p, F.lit("\\N")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(38,0)")


def checksum(df: DataFrame) -> DataFrame:
    """Row count and digest sum of one side; independent of order and partitioning."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_digest(df)), F.lit(0)).cast("decimal(38,0)").alias("digest"))


def compare_checksums(source: DataFrame, target: DataFrame) -> DataFrame:
    s = checksum(source).select(F.col("rows").alias("source_rows"), F.col("digest").alias("source_digest"))
    t = checksum(target).select(F.col("rows").alias("target_rows"), F.col("digest").alias("target_digest"))
    both = s.crossJoin(t)
    match = (F.col("source_rows") == F.col("target_rows")) & (F.col("source_digest") == F.col("target_digest"))
    return both.select("source_rows", "target_rows", "source_digest", "target_digest", match.alias("match"))


def compare_order_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Digest comparison of every source and target row."""
    return compare_checksums(*_stored_sides(spark, folder))


_DIGEST_SQL = """
CAST(('0x' || substr(md5(concat_ws('|', coalesce(CAST(order_id AS VARCHAR), '\\N'), coalesce(customer_name, '\\N'),
     coalesce(CAST(CAST(amount AS DECIMAL(38,2)) AS VARCHAR), '\\N'),
     coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '\\N'))), 1, 15)) AS BIGINT)
"""

COMPARE_ORDER_CHECKSUMS_SQL = f"""
WITH s AS ({CURRENT_ORDERS_SQL}), t AS ({REPLICATE_ORDERS_SQL}),
ss AS (SELECT count(*) AS n, CAST(coalesce(sum({_DIGEST_SQL}), 0) AS DECIMAL(38,0)) AS d FROM s),
ts AS (SELECT count(*) AS n, CAST(coalesce(sum({_DIGEST_SQL}), 0) AS DECIMAL(38,0)) AS d FROM t)
SELECT ss.n AS source_rows, ts.n AS target_rows, ss.d AS source_digest, ts.d AS target_digest,
       (ss.n = ts.n AND ss.d = ts.d) AS match
FROM ss, ts
"""


def compare_rows(source: DataFrame, target: DataFrame, limit: int | None = 100) -> DataFrame:
    """The first ``limit`` rows by order_id of each side, compared by key."""
    s = top_k(source, [F.col("order_id").asc()], limit).select(
        "order_id", *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("in_source")
    )
    t = top_k(target, [F.col("order_id").asc()], limit).select(
        "order_id", *[F.col(c).alias(f"t_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("in_target")
    )
    joined = s.join(t, "order_id", "full")
    same = F.col("in_source").isNotNull() & F.col("in_target").isNotNull()
    for c in VALUE_COLUMNS:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    return joined.select(
        "order_id",
        F.coalesce(F.col("in_source"), F.lit(False)).alias("in_source"),
        F.coalesce(F.col("in_target"), F.lit(False)).alias("in_target"),
        same.alias("same"),
    )


def compare_order_rows(spark: SparkSession, folder: str, limit: int | None = 100) -> DataFrame:
    """First rows by key on both sides, compared column by column."""
    return compare_rows(*_stored_sides(spark, folder), limit)


COMPARE_ORDER_ROWS_SQL = f"""
WITH s AS (SELECT * FROM ({CURRENT_ORDERS_SQL}) x ORDER BY order_id LIMIT 100),
t AS (SELECT * FROM ({REPLICATE_ORDERS_SQL}) y ORDER BY order_id LIMIT 100)
SELECT coalesce(s.order_id, t.order_id) AS order_id, s.order_id IS NOT NULL AS in_source, t.order_id IS NOT NULL AS in_target,
       (s.order_id IS NOT NULL AND t.order_id IS NOT NULL
        AND s.customer_name IS NOT DISTINCT FROM t.customer_name AND s.amount IS NOT DISTINCT FROM t.amount
        AND s.created_at IS NOT DISTINCT FROM t.created_at) AS same
FROM s FULL OUTER JOIN t ON s.order_id = t.order_id
"""


def extent(orders: DataFrame) -> DataFrame:
    """One row: how many orders there are, and the newest created_at."""
    return orders.agg(F.count(F.lit(1)).alias("orders"), F.max("created_at").alias("newest"))


def sync_status(source: DataFrame, target: DataFrame) -> DataFrame:
    """Counts, their difference and lag of the newest created_at, in seconds."""
    return extent_difference(extent(source), extent(target))


def extent_difference(source: DataFrame, target: DataFrame) -> DataFrame:
    """The same from the extents of both sides."""
    s = source.select(F.col("orders").alias("source_count"), F.col("newest").alias("_sn"))
    t = target.select(F.col("orders").alias("target_count"), F.col("newest").alias("_tn"))
    micros = F.unix_micros(F.col("_sn").cast("timestamp")) - F.unix_micros(F.col("_tn").cast("timestamp"))
    return s.crossJoin(t).select(
        "source_count", "target_count",
        (F.col("source_count") - F.col("target_count")).alias("count_diff"),
        (micros.cast("double") / 1e6).alias("lag_seconds"),
    )


def order_sync_status(spark: SparkSession, folder: str) -> DataFrame:
    """Replication status of the replica against the source."""
    return sync_status(*_stored_sides(spark, folder))


ORDER_SYNC_STATUS_SQL = f"""
WITH s AS ({CURRENT_ORDERS_SQL}), t AS ({REPLICATE_ORDERS_SQL}),
a AS (SELECT count(*) AS n, max(created_at) AS m FROM s), b AS (SELECT count(*) AS n, max(created_at) AS m FROM t)
SELECT a.n AS source_count, b.n AS target_count, a.n - b.n AS count_diff,
       CAST(epoch_us(a.m) - epoch_us(b.m) AS DOUBLE) / 1e6 AS lag_seconds
FROM a, b
"""


def run_checks(source: DataFrame, target: DataFrame, row_limit: int | None = 100) -> DataFrame:
    """check, passed, detail rows for stats, checksum and rows."""
    stats = compare_stats(source, target).agg(
        F.bool_and("match").alias("passed"),
        F.concat(F.count_if(~F.col("match")).cast("string"), F.lit(" metric(s) differ")).alias("detail"),
    ).select(F.lit("stats").alias("check"), "passed", "detail")
    sums = compare_checksums(source, target).select(
        F.lit("checksum").alias("check"), F.col("match").alias("passed"),
        F.concat_ws(" ", F.lit("source"), F.col("source_rows").cast("string"), F.col("source_digest").cast("string"),
                    F.lit("target"), F.col("target_rows").cast("string"), F.col("target_digest").cast("string")).alias("detail"),
    )
    rows = compare_rows(source, target, row_limit).agg(
        F.coalesce(F.bool_and("same"), F.lit(True)).alias("passed"),
        F.concat(F.count_if(~F.col("same")).cast("string"), F.lit(" row(s) differ")).alias("detail"),
    ).select(F.lit("rows").alias("check"), "passed", "detail")
    return stats.unionByName(sums).unionByName(rows)


def validate(source: DataFrame, target: DataFrame, row_limit: int | None = 100) -> DataFrame:
    """The rows of ``run_checks``, then lag and overall."""
    parts = run_checks(source, target, row_limit)
    lag = sync_status(source, target).select(
        F.lit("lag").alias("check"), F.lit(None).cast("boolean").alias("passed"),
        F.col("lag_seconds").cast("string").alias("detail"),
    )
    overall = parts.agg(F.bool_and("passed").alias("passed")).select(
        F.lit("overall").alias("check"), "passed",
        F.when(F.col("passed"), F.lit("migration valid")).otherwise(F.lit("migration invalid")).alias("detail"),
    )
    return parts.unionByName(lag).unionByName(overall)


def both_sides(changes: DataFrame) -> DataFrame:
    """Source and replica rows of every key from one pass over the change log.

    order_id, then ``s`` and ``t``: the latest change for the source (all
    changes after the last truncate) and for the replica (applied changes
    after the last applied truncate), from one aggregate.
    """
    truncates = changes.filter(F.col("op") == "truncate").agg(
        F.max("lsn").alias("_ts"), F.max(F.when(F.col("applied_at").isNotNull(), F.col("lsn"))).alias("_tt"))
    rows = changes.filter((F.col("op") != "truncate") & F.col("order_id").isNotNull()).join(
        F.broadcast(truncates), how="cross")
    packed = F.struct(F.col("op"), *[F.col(c) for c in VALUE_COLUMNS])
    in_source = F.col("_ts").isNull() | (F.col("lsn") > F.col("_ts"))
    in_target = F.col("applied_at").isNotNull() & (F.col("_tt").isNull() | (F.col("lsn") > F.col("_tt")))
    return rows.groupBy("order_id").agg(
        F.max_by(packed, F.when(in_source, F.col("lsn"))).alias("s"),
        F.max_by(packed, F.when(in_target, F.col("lsn"))).alias("t"),
    )


def side_rows(both: DataFrame, side: str) -> DataFrame:
    """The orders of one side (``s`` or ``t``) of ``both_sides``."""
    present = F.col(f"{side}.op").isNotNull() & (F.col(f"{side}.op") != "delete")
    return both.filter(present).select("order_id", *[F.col(f"{side}.{c}").alias(c) for c in VALUE_COLUMNS])


def _stored_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Source and target built in one pass, stored once, read by several checks."""
    path = fresh_dir(spark, "sides")
    pin_utc(spark)
    both_sides(read_raw(spark, folder, "order_log")).write.parquet(path)
    both = spark.read.parquet(path)
    return side_rows(both, "s"), side_rows(both, "t")


def _stored_validation(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """The five validation rows, computed once however often they are read."""
    path = fresh_dir(spark, "validation")
    validate(source, target).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def validate_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail the migration from the stats, checksum and row checks."""
    return validate(*_stored_sides(spark, folder))


def passed(validation: DataFrame) -> bool:
    """True when the overall check of a validation passed (one-row lookup)."""
    row = validation.filter(F.col("check") == "overall").select("passed").first()
    return bool(row and row.passed)


def record_cutover(spark: SparkSession, folder: str, now: dt.datetime | None = None, user: str = "migration",
                   force: bool = False, marker_path: str | None = None) -> DataFrame:
    """Append a cutover marker when validation passes (or is forced); return
    the newest marker of the marker table.  ``now`` defaults to the time of
    the last commit in the log."""
    source, target = _stored_sides(spark, folder)
    now = now or log_end_time(spark, folder)
    return _record(spark, source, target, _stored_validation(spark, source, target), now, user, force, marker_path)


MARKER_SCHEMA = "cutover_time timestamp_ntz, source_row_count bigint, target_row_count bigint, executed_by string"


def _record(spark, source, target, validation, now, user, force, marker_path) -> DataFrame:
    marker_path = marker_path or fresh_dir(spark, "cutover-marker")
    if force or passed(validation):
        counts = sync_status(source, target).select(
            F.lit(now).cast("timestamp_ntz").alias("cutover_time"),
            F.col("source_count").alias("source_row_count"),
            F.col("target_count").alias("target_row_count"),
            F.lit(user).alias("executed_by"),
        )
        counts.write.mode("append").parquet(marker_path)
    markers = read_or_empty(spark, marker_path, MARKER_SCHEMA)
    return top_k(markers, [F.col("cutover_time").desc()], 1)


class MigrationFailed(RuntimeError):
    """Raised by ``run_migration(..., raise_on_failure=True)`` when validation fails."""


def run_migration(spark: SparkSession, folder: str, now: dt.datetime | None = None, user: str = "migration",
                  force: bool = False, work_dir: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Build and store both tables, validate, and record the cutover if it passes.

    Returns the validation rows.  With ``raise_on_failure`` an unforced
    failing run raises ``MigrationFailed`` (the command-line entry turns that
    into a non-zero exit status).
    """
    work_dir = work_dir or fresh_dir(spark, "migration")
    now = now or log_end_time(spark, folder)
    target = replicate_orders(spark, folder, f"{work_dir}/target_orders")
    source = current_orders(spark, folder, f"{work_dir}/source_orders")
    validation = _stored_validation(spark, source, target)
    _record(spark, source, target, validation, now, user, force, f"{work_dir}/cutover_marker")
    if raise_on_failure and not force and not passed(validation):
        raise MigrationFailed("migration validation failed")
    return validation


# ---------------------------------------------------------------- audit


def _image(prefix: str = "", key: str | None = None) -> Column:
    """A row as a JSON object with all four columns, NULLs kept; created_at as ISO text."""
    created = F.regexp_replace(F.col(f"{prefix}created_at").cast("string"), " ", "T")
    return F.to_json(
        F.struct(
            F.col(key or f"{prefix}order_id").alias("order_id"),
            F.col(f"{prefix}customer_name").alias("customer_name"),
            F.col(f"{prefix}amount").alias("amount"),
            created.alias("created_at"),
        ),
        {"ignoreNullFields": "false"},
    )


def audit_order_changes(spark: SparkSession, folder: str, user: str = "replicator", audit_path: str | None = None) -> DataFrame:
    """One audit row per insert, update and delete event of the change log.

    old_data is the key's row just before the event: the key's previous
    change, when it put a row and no truncate came between.  Previous
    changes come from a distributed ordered scan over (order_id, lsn); the
    last truncate before each event from a distributed running max.
    """
    log = change_log(spark, folder)
    marked = log.withColumn("_trunc", F.when(F.col("op") == "truncate", F.col("lsn")))
    with_trunc = running_max_before(marked, "lsn", "_trunc", "last_truncate")
    rows = with_trunc.filter(F.col("op") != "truncate")
    prev = previous_in_key(rows, ["order_id"], ["lsn"], ["lsn", "op", *VALUE_COLUMNS])
    events = prev.filter(F.col("op").isin("insert", "update", "delete"))
    had_row = (
        F.col("order_id").isNotNull()  # an event without a key has no row before it
        & F.col("prev_found")
        & F.col("prev_op").isin(*ROW_OPS)
        & (F.col("last_truncate").isNull() | (F.col("last_truncate") < F.col("prev_lsn")))
    )
    old = F.when(had_row & (F.col("op") != "insert"), _image("prev_", key="order_id"))
    new = F.when(F.col("op") != "delete", _image())
    audit = events.select(
        F.col("lsn").alias("audit_id"), "order_id",
        F.upper("op").alias("operation_type"),
        F.col("committed_at").alias("changed_at"),
        F.lit(user).alias("changed_by"),
        old.alias("old_data"), new.alias("new_data"),
    )
    audit_path = audit_path or fresh_dir(spark, "order-audit")
    audit.write.mode("append").parquet(audit_path)
    return spark.read.parquet(audit_path)


def diff_snapshots(before: DataFrame, after: DataFrame, now: dt.datetime, user: str) -> DataFrame:
    """Net change rows that turn ``before`` into ``after`` (keyed by order_id)."""
    b = before.select("order_id", *[F.col(c).alias(f"b_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_b"))
    a = after.select("order_id", *[F.col(c).alias(f"a_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_a"))
    j = b.join(a, "order_id", "full")
    changed = F.lit(False)
    for c in VALUE_COLUMNS:
        changed = changed | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    op = (
        F.when(F.col("_b").isNull(), "INSERT")
        .when(F.col("_a").isNull(), "DELETE")
        .when(changed, "UPDATE")
    )

    def image(side: str, present: str) -> Column:
        return F.when(F.col(present).isNotNull(), F.to_json(F.struct(
            F.col("order_id").alias("order_id"),
            F.col(f"{side}_customer_name").alias("customer_name"),
            F.col(f"{side}_amount").alias("amount"),
            F.regexp_replace(F.col(f"{side}_created_at").cast("string"), " ", "T").alias("created_at"),
        ), {"ignoreNullFields": "false"}))

    return (
        j.withColumn("operation_type", op)
        .filter(F.col("operation_type").isNotNull())
        .select(
            "order_id", "operation_type",
            F.lit(now).cast("timestamp").alias("changed_at"),
            F.lit(user).alias("changed_by"),
            image("b", "_b").alias("old_data"),
            image("a", "_a").alias("new_data"),
        )
    )


def audit_snapshot_diff(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                        user: str = "replicator") -> DataFrame:
    """Net changes from the replica (before) to the source (after); ``now``
    defaults to the time of the last commit in the log."""
    now = now or log_end_time(spark, folder).replace(tzinfo=dt.timezone.utc)
    return diff_snapshots(target_orders(spark, folder), source_orders(spark, folder), now, user)


def apply_diff(before: DataFrame, diff: DataFrame) -> DataFrame:
    """Apply net change rows to ``before`` (the inverse of ``diff_snapshots``)."""
    schema = "order_id bigint, customer_name string, amount decimal(10,2), created_at string"
    new_rows = (
        diff.filter(F.col("operation_type") != "DELETE")
        .select(F.from_json("new_data", schema).alias("r"))
        .select(
            "r.order_id", "r.customer_name", "r.amount",
            F.to_timestamp_ntz(F.regexp_replace("r.created_at", "T", " ")).alias("created_at"),
        )
    )
    kept = before.join(diff.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(new_rows)
