"""Counts of numbers from a known range, over a whole table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def occurrences(table: DataFrame, ids: str, size: int, times: str | None = None) -> np.ndarray:
    """How often each number below ``size`` occurs in the array column ``ids``,
    each as many times as the array beside it in ``times`` says (else once).

    Every task sums up its own rows first, so it sends one row for a number at
    most, and the driver receives ``size`` rows at most.  Null arrays count nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            found, *weights = (column.flatten().to_numpy(zero_copy_only=False) for column in batch.columns)
            total += np.bincount(found, *weights, minlength=size).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    columns = [F.col(ids)] + ([F.col(times)] if times else [])
    partial = table.filter(F.size(ids) > 0).select(*columns).mapInArrow(count, "id long, n long")
    sums = partial.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(size, np.int64)
    result[sums["id"].to_numpy()] = sums["n"].to_numpy()
    return result
