"""Landing files as feeds write them, and loads that stop half-way."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from quarry.sources.tables import read_or_empty

AT = dt.datetime(2025, 3, 6, 15, 0)


def bar(ticker, minute, volume="5"):
    """A made-up bar record."""
    return (f'{{"timestamp": "2025-03-06 09:{minute:02}:00-05:00", "ticker": "{ticker}", "close": 1.5, "high": NaN, '
            f'"low": 1.0, "open": 1.25, "volume": {volume}}}')


def landings(spark, bodies):
    rows = [(f"f{i}", AT + dt.timedelta(minutes=i), "1min", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, feed string, body string")


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text(json.dumps("no table"))
    with pytest.raises(Exception, match="(?i)parquet|footer|magic"):
        read_or_empty(spark, str(tmp_path / "bad"), "a int").count()
