"""Ranking, top-k, keyed selection and grouping helpers.

Design rules followed here:

* Aggregate before joining: a per-key partial aggregate is combined map-side,
  so a key holding a large share of the rows costs one row per task in the
  shuffle rather than all its rows.
* Global ranks never sort the whole input in one task.  ``rank_by_counts``
  ranks the distinct values of the ordering column (a histogram) and joins the
  ranks back; ``top_k`` uses Spark's distributed take-ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first k rows in ``order`` (all rows when k is None).

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own k best rows and only those reach the final merge.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def rank_by_value(df: DataFrame, value: str, descending: bool = True,
                  rank_col: str = "rank", dense_col: str | None = None,
                  percent_col: str | None = None, value_is_count: bool = False) -> DataFrame:
    """Global rank, dense rank and percent rank of every row by ``value``.

    rank = 1 + rows with a strictly better value; dense rank = 1 + distinct
    better values; percent rank = (rank - 1) / (rows - 1), 0 for a single row.
    The ranks are computed on the histogram of distinct values and joined
    back, so no task sees all rows.  NULL values rank last, after every
    non-NULL value.  ``value_is_count`` declares the value a count, which
    bounds the histogram and lets it be broadcast.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    sort = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.orderBy(sort)
    ranked = (
        hist.withColumn("_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn(rank_col, (F.col("_before") + 1).cast("int"))
        .withColumn("_dense", F.row_number().over(w).cast("int"))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    )
    cols = [value, rank_col]
    if dense_col:
        ranked = ranked.withColumn(dense_col, F.col("_dense"))
        cols.append(dense_col)
    if percent_col:
        ranked = ranked.withColumn(
            percent_col,
            F.when(F.col("_total") > 1, (F.col(rank_col) - 1).cast("double") / (F.col("_total") - 1)).otherwise(F.lit(0.0)),
        )
        cols.append(percent_col)
    ranks = ranked.select(*cols)
    if value_is_count:
        # d distinct non-negative counts sum to at least d(d-1)/2, so a count
        # column over N units has at most sqrt(2N) + 1 distinct values: the
        # histogram stays small and is broadcast, which also keeps a value
        # shared by many rows from becoming one join task.
        ranks = F.broadcast(ranks)
    return df.join(ranks, on=df[value].eqNullSafe(ranks[value]), how="inner").drop(ranks[value])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row that is smallest in ``order``.

    ``min_by`` over a struct of the order columns is a declarative aggregate:
    it combines map-side, so a hot key does not gather its rows in one task.
    """
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    rank = F.struct(*[F.col(o) for o in order])
    return df.groupBy(*keys).agg(F.min_by(packed, rank).alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row that is greatest in ``order``."""
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    rank = F.struct(*order)
    return df.groupBy(*keys).agg(F.max_by(packed, rank).alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def with_serial_ids(df: DataFrame, order: Sequence[Column], start: Column | int, id_col: str = "id") -> DataFrame:
    """Number rows start, start + 1, ... in ``order``.

    A row_number over a single window; used only for outputs whose row count
    is bounded by a small dimension (categories) or that are already ordered
    one-row-per-key summaries.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    w = Window.orderBy(*order)
    return df.withColumn(id_col, (start_col + F.row_number().over(w) - 1).cast("long"))


def partition_profile(df: DataFrame, partitions: int) -> DataFrame:
    """Rows per partition after a round-robin repartition into ``partitions``."""
    return (
        df.repartition(partitions)
        .groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
