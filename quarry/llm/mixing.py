"""Mixing sources of documents to target weights.

Each source gets a share of the whole mix by its weight, but no more than a given
number of passes (epochs) over its documents; what a source cannot take is shared
among the others, again by weight.  A source's target is met by complete passes
first.  The rest is drawn by weighted sampling without replacement: every document
gets an exponential key, divided by its quality, and the documents are taken in the
order of their keys until their sizes add up to the rest.  The document at the edge
is taken in part, so that the target is met.

The running sums come from a sort over all sources.  Sorted rows are dealt over
tasks by range, so a source that holds most documents is spread over many of them,
and each task needs only what the tasks before it hold of its first source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

ORDER = ["_source", "_key", "_row"]


def source_targets(sources: DataFrame, epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``weight`` and ``source_size``.

    The targets add up to all sizes.  ``target`` is level x weight, at most
    ``epochs`` x source_size, where the level is raised until everything is given
    out; each step settles the sources that have reached their most.  Sources of
    weight or size zero get nothing, unless no other can take it."""
    most = F.lit(float(epochs)) * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, settled = 0.0, -1
    while True:
        full = most <= F.lit(level) * F.col("weight")
        now = sources.agg(
            F.count_if(full).alias("n"), F.sum(F.when(full, most).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if now.n == settled or not now.weight:
            break
        settled, level = now.n, max(0.0, total - now.given) / now.weight
    return sources.withColumn("target", F.least(most, F.lit(level) * F.col("weight")))


def mix(docs: DataFrame, weights: DataFrame, epochs: float = 3.0, source: str = "source", size: str = "size",
        quality: str = "quality", seed: int = 0) -> DataFrame:
    """Add ``source_size`` and ``target`` of each row's source, and ``taken``: how
    much of the row the mix holds, repeats counted.

    ``weights`` holds one row per source with its ``weight``; documents of other
    sources are not taken (target 0).  A null source is a source of its own.  A null
    or negative size counts as 0, and a quality that is null or not above 0 as the
    lowest, so that such documents come last.  Keys depend on the rows' values and
    the seed alone, and equal rows are interchangeable: reruns agree.  Columns named
    like those added are replaced; all others are carried along, so leave texts out
    and join them back.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *kept), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    worth = F.when(F.col(quality) > 0, F.col(quality).cast("double")).otherwise(F.lit(1e-9))
    keyed = stored(docs.select(
        F.struct(*kept).alias("_row"), F.struct(F.col(source).isNull(), F.col(source)).alias("_source"),
        F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("_size"),
        (-F.log(uniform) / worth).alias("_key")), "mix-keys")

    sizes = keyed.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    named = weights.select(F.struct(F.col(source).isNull(), F.col(source)).alias("_source"), F.col("weight").cast("double"))
    targets = stored(source_targets(sizes.join(named, "_source", "left").fillna(0.0, ["weight"]), epochs), "mix-targets")

    before = _running_size(keyed)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    part = F.least(F.greatest(rest - F.col("_before"), F.lit(0)), F.col("_size"))
    return before.join(targets, "_source").select(
        "_row.*", "source_size", "target", (passes * F.col("_size") + part).cast("long").alias("taken"))


def _running_size(keyed: DataFrame) -> DataFrame:
    """Add ``_before``: the sizes of the same source's rows with smaller keys."""
    ranged = stored(keyed.repartitionByRange(*ORDER).withColumn("_part", F.spark_partition_id()), "mix-order")
    ends = ranged.groupBy("_part").agg(F.min("_source").alias("_first"), F.max("_source").alias("_last"))
    held = ranged.groupBy("_part", F.col("_source").alias("_last")).agg(F.sum("_size").alias("_n"))
    carried, source, total = [], None, 0  # from part to part, what came before of the source at the edge
    for row in ends.join(held, ["_part", "_last"]).orderBy("_part").toLocalIterator():  # one row a part
        carried.append((row["_part"], row["_first"], total if row["_first"] == source else 0))
        total = row["_n"] + (total if row["_last"] == source else 0)
        source = row["_last"]
    kind = keyed.schema["_source"].dataType.simpleString()
    carry = keyed.sparkSession.createDataFrame(carried, f"_part int, _first {kind}, _carry long")
    inside = Window.partitionBy("_part", "_source").orderBy("_key", "_row").rowsBetween(Window.unboundedPreceding, -1)
    edge = F.when(F.col("_source") == F.col("_first"), F.col("_carry")).otherwise(0)
    summed = ranged.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    return summed.join(F.broadcast(carry), "_part").withColumn("_before", F.col("_inside") + edge)
