"""Locating and repairing the orders in which two tables differ."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from quarry.plans import repair
from tests.oracle import assert_same_rows

SCHEMA = "order_id long, customer_name string, amount decimal(10,2), created_at timestamp_ntz"


def order(i, name="n", amount="1.00"):
    """A made-up order."""
    return i, name, None if amount is None else Decimal(amount), dt.datetime(2025, 5, 1)


SOURCE = [order(i) for i in (-250, -1, 0, 99, 100, 20_000, 3_000_000)] + [order(7, None, None)]
TARGET = [order(i) for i in (-1, 0, 99, 100, 20_000, 5)] + [order(3_000_000, "N"), order(7, None, None)]


@pytest.fixture
def sides(spark):
    return tuple(spark.createDataFrame(rows, SCHEMA) for rows in (SOURCE, TARGET))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_differing_ranges_match_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(repair.locate_order_differences(spark, folder), repair.LOCATE_ORDER_DIFFERENCES_SQL, folder)


def test_ranges_of_changed_orders_differ(sides):
    source, target = sides
    rows = repair.range_digests(source, target).collect()
    differing = {(r.width, r.first_id) for r in rows if (r.source_rows, r.source_digest) != (r.target_rows, r.target_digest)}
    assert differing == {(w, i // w * w) for w in repair.WIDTHS for i in (-250, 5, 3_000_000)}
    for r in rows:
        checked = repair.recheck_range(source, target, r.first_id, r.width).first()
        assert checked == r[2:]


def test_rehearsal_finds_and_repairs_every_difference(spark, sides, tmp_path):
    source, target = sides
    report = {r.damage: r[1:] for r in repair.rehearse_repair(spark, source, {"same": source, "other": target}, str(tmp_path)).collect()}
    assert report == {"same": (0, 0, 0, True, True, True, True), "other": (1, 1, 1, False, False, False, True)}
    assert sorted(repair.read_repaired(spark, f"{tmp_path}/tables/other").collect(), key=str) == sorted(source.collect(), key=str)
    assert spark.read.parquet(f"{tmp_path}/tables/other/fixes").count() == 3
