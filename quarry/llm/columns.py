"""Reading text columns inside Arrow functions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 8_000_000


def bound_batches(frame: DataFrame) -> None:
    """Let texts reach Python workers a few megabytes at a time, however long
    they are (a setting of the session, which holds when the result is read)."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def strings(texts: pa.Array) -> list[str]:
    """Each text as a string; null counts as empty."""
    return [text or "" for text in texts.to_pylist()]
