"""Ordered scans that stay distributed.

``previous_in_key`` gives every row the previous row of its key, and
``running_max_before`` gives every row the greatest value of a column over all
earlier rows.  Both range-partition the input on the ordering, pin the
partition assignment with a reliable checkpoint, solve each partition in its
own task, and patch partition boundaries with one summary row per partition
(at most ``spark.sql.shuffle.partitions`` rows, broadcast).  A key holding a
large share of the rows is therefore split across several tasks instead of
landing in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir


def _ranged(df: DataFrame, order: Sequence[str]) -> DataFrame:
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_p", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def previous_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                    prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for c in cols: the values of the previous row of the
    same key in ``order`` (NULL for a key's first row) and ``prefix + 'found'``."""
    sort_cols = [*keys, *order]
    ranged = _ranged(df, sort_cols)
    w = Window.partitionBy("_p").orderBy(*sort_cols)
    packed = F.struct(*[F.col(c).alias(c) for c in [*keys, *cols]])
    inner = ranged.withColumn("_rn", F.row_number().over(w)).withColumn("_lag", F.lag(packed).over(w))
    last = ranged.groupBy("_p").agg(F.max_by(packed, F.struct(*sort_cols)).alias("_last"))
    carry = last.withColumn(
        "_carry", F.last("_last", ignorenulls=True).over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_p", "_carry")
    joined = inner.join(F.broadcast(carry), "_p", "left")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & prev[k].eqNullSafe(F.col(k))
    found = prev.isNotNull() & same_key
    out = joined.withColumn(f"{prefix}found", found)
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(found, prev[c]))
    return out.drop("_p", "_rn", "_lag", "_carry")


def running_max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: max of ``value`` over rows strictly earlier in ``order``."""
    ranged = _ranged(df, [order])
    w = Window.partitionBy("_p").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumn("_m", F.max(value).over(w))
    per_part = ranged.groupBy("_p").agg(F.max(value).alias("_pm"))
    carry = per_part.withColumn(
        "_carry", F.max("_pm").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_p", "_carry")
    joined = inner.join(F.broadcast(carry), "_p", "left")
    return joined.withColumn(out, F.greatest(F.col("_m"), F.col("_carry"))).drop("_p", "_m", "_carry")


def serial_ids(df: DataFrame, order: Sequence[str], start: int = 1, id_col: str = "id") -> DataFrame:
    """Number rows start, start + 1, ... in ``order`` (a unique ordering).

    Each range partition numbers its own rows; the offset of a partition is
    the row count of the partitions before it (one summary row each).
    """
    ranged = _ranged(df, list(order))
    w = Window.partitionBy("_p").orderBy(*order)
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_p", "_off")
    numbered = ranged.join(F.broadcast(offsets), "_p").withColumn(
        id_col, (F.lit(start) + F.col("_off") + F.row_number().over(w) - 1).cast("long")
    )
    return numbered.drop("_p", "_off")


def running_sum(df: DataFrame, keys: Sequence[str], time: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and including this row of its key.

    Rows are unique by key and ``time``, a timestamp.  Each key's days are summed
    first; a day then starts from the sum of the days before it.  So a busy key
    is spread over tasks by day, and the only rows gathered by key are its days.
    """
    dated = df.withColumn("_day", F.to_date(time))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(*keys, "_day").agg(F.sum(value).alias("_sum")).select(
        *keys, "_day", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(*keys, "_day").orderBy(time)
    return dated.join(days, [*keys, "_day"]).withColumn(out, F.col("_carried") + F.sum(value).over(within)).drop(
        "_day", "_carried")
