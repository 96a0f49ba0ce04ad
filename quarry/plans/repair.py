"""Finding where a replica of the orders differs from its source, and repairing it.

Digests by range of order ids lead from wide ranges to the few narrow ones that
differ, so that only those need reading again.  A repair writes the differing
orders alone: a repaired table is its ``base`` plus ``fixes``, merged on reading.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.migration import VALUE_COLUMNS, both_sides, row_digest, run_checks, side_rows
from quarry.session import fresh_dir, pin_utc
from quarry.sources.tables import read_raw

WIDTHS = [1_000_000, 10_000, 100]  # ids per range; each width is a multiple of the next
SUM_TYPES = {"source_rows": "bigint", "target_rows": "bigint", "source_digest": "decimal(38,0)", "target_digest": "decimal(38,0)"}


def _sums() -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in SUM_TYPES.items()]


def _first_id(column: str, width: int) -> Column:
    """The lowest id of the range that holds an id, also for ids below 0."""
    return F.col(column) - F.pmod(F.col(column), F.lit(width))


def digest_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """The digest of every order of both sides, each in its side's columns."""
    sides = [rows.select("order_id", F.lit(1).alias(f"{name}_rows"), row_digest(rows).alias(f"{name}_digest"))
             for name, rows in (("source", source), ("target", target))]
    return sides[0].unionByName(sides[1], allowMissingColumns=True)


def range_digests(source: DataFrame, target: DataFrame, widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Rows and digest sums of both sides per range of ids, for each width.

    Orders are summed once, into the narrowest ranges; wider ones add those up."""
    narrow = digest_rows(source, target).groupBy(_first_id("order_id", widths[-1]).alias("id")).agg(*_sums())
    ranges = F.explode(F.array(*[F.struct(F.lit(w).cast("long").alias("width"), _first_id("id", w).alias("first_id")) for w in widths]))
    return narrow.select(ranges.alias("r"), *SUM_TYPES).groupBy("r.width", "r.first_id").agg(*_sums())


def recheck_range(source: DataFrame, target: DataFrame, first_id: int, width: int) -> DataFrame:
    """The present rows and digest sums of one range.

    The bounds reach the scans; of tables sorted by order_id, only the range is read."""
    inside = F.col("order_id").between(first_id, first_id + width - 1)
    return digest_rows(source.filter(inside), target.filter(inside)).agg(*_sums())


def locate_order_differences(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ranges of order ids in which the replica differs from the source, from wide to narrow.

    Both sides are stored sorted by order_id under ``out_dir``/sides, for rechecks of
    single ranges, and the digests of all ranges under ``out_dir``/ranges."""
    pin_utc(spark)
    out_dir = out_dir or fresh_dir(spark, "order-ranges")
    both_sides(read_raw(spark, folder, "order_log")).repartitionByRange("order_id").sortWithinPartitions("order_id").write.mode(
        "overwrite").parquet(f"{out_dir}/sides")
    source, target = stored_orders(spark, out_dir)
    range_digests(source, target).write.mode("overwrite").parquet(f"{out_dir}/ranges")
    same = (F.col("source_rows") == F.col("target_rows")) & (F.col("source_digest") == F.col("target_digest"))
    return spark.read.parquet(f"{out_dir}/ranges").filter(~same).select("width", "first_id", *SUM_TYPES)


def stored_orders(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Source and replica as ``locate_order_differences`` stored them."""
    both = spark.read.parquet(f"{out_dir}/sides")
    return side_rows(both, "s"), side_rows(both, "t")


LOCATE_ORDER_DIFFERENCES_SQL = """
WITH log AS (SELECT DISTINCT * FROM order_log),
sides AS (SELECT 'source' AS side, * FROM log UNION ALL SELECT 'target', * FROM log WHERE applied_at IS NOT NULL),
cut AS (SELECT side, max(lsn) AS t FROM sides WHERE op = 'truncate' GROUP BY side),
latest AS (SELECT s.* FROM sides s LEFT JOIN cut USING (side)
           WHERE op <> 'truncate' AND order_id IS NOT NULL AND (t IS NULL OR lsn > t)
           QUALIFY row_number() OVER (PARTITION BY side, order_id ORDER BY lsn DESC) = 1),
digests AS (SELECT side, order_id,
                   CAST(('0x' || substr(md5(concat_ws('|', CAST(order_id AS VARCHAR), coalesce(customer_name, '\\N'),
                        coalesce(CAST(CAST(amount AS DECIMAL(38,2)) AS VARCHAR), '\\N'),
                        coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '\\N'))), 1, 15)) AS BIGINT) AS d
            FROM latest WHERE op <> 'delete')
SELECT width, order_id - ((order_id % width) + width) % width AS first_id,
       count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'target') AS target_rows,
       CAST(coalesce(sum(d) FILTER (side = 'source'), 0) AS DECIMAL(38,0)) AS source_digest,
       CAST(coalesce(sum(d) FILTER (side = 'target'), 0) AS DECIMAL(38,0)) AS target_digest
FROM digests, (SELECT CAST(unnest([1000000, 10000, 100]) AS BIGINT) AS width)
GROUP BY ALL HAVING source_rows <> target_rows OR source_digest <> target_digest
"""

# ---------------------------------------------------------------- repair


def differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every order that differs: order_id, the source's values, and ``kind``: missing
    from the target, extra in it, or changed (NULL equals NULL)."""
    s, t = (side.select("order_id", F.struct(*VALUE_COLUMNS).alias(name)) for side, name in ((source, "s"), (target, "t")))
    kind = F.when(F.col("t").isNull(), "missing").when(F.col("s").isNull(), "extra").when(
        ~F.col("s").eqNullSafe(F.col("t")), "changed")
    return s.join(t, "order_id", "full").withColumn("kind", kind).filter("kind IS NOT NULL").select("order_id", "s.*", "kind")


def read_repaired(spark: SparkSession, table_dir: str) -> DataFrame:
    """A repaired table: the orders of its base that need no fix, and the fixed ones."""
    fixes = spark.read.parquet(f"{table_dir}/fixes")
    kept = spark.read.parquet(f"{table_dir}/base").join(fixes.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(fixes.filter("kind != 'extra'").drop("kind"))


def rehearse_repair(spark: SparkSession, source: DataFrame, targets: Mapping[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Check, repair and check again each of the named replicas of ``source``.

    Returns per replica how many orders were missing, extra and changed, which of the
    migration's checks passed before the repair, and whether it left nothing to find.
    The repaired tables stay under ``out_dir``, each by its name."""
    out_dir = out_dir or fresh_dir(spark, "repairs")
    source.write.mode("overwrite").parquet(f"{out_dir}/source")
    source = spark.read.parquet(f"{out_dir}/source")
    for name, target in targets.items():
        table = f"{out_dir}/tables/{name}"
        target.write.mode("overwrite").parquet(f"{table}/base")
        base = spark.read.parquet(f"{table}/base")
        differences(source, base).write.mode("overwrite").parquet(f"{table}/fixes")
        kinds = spark.read.parquet(f"{table}/fixes").agg(
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("missing", "extra", "changed")])
        before = run_checks(source, base).agg(
            *[F.bool_or(F.when(F.col("check") == check, F.col("passed"))).alias(f"{check}_ok") for check in ("stats", "checksum", "rows")])
        repaired = read_repaired(spark, table)
        after = run_checks(source, repaired).agg(F.bool_and("passed").alias("passed"))
        left = differences(source, repaired).agg(F.count(F.lit(1)).alias("left"))
        kinds.crossJoin(before).crossJoin(after).crossJoin(left).select(
            F.lit(name).alias("damage"), *kinds.columns, *before.columns,
            (F.col("passed") & (F.col("left") == 0)).alias("repaired"),
        ).write.mode("overwrite").parquet(f"{out_dir}/report/{name}")
    return spark.read.parquet(*[f"{out_dir}/report/{name}" for name in targets])
