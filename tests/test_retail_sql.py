"""Retail, people and staff reports against their SQL statements in DuckDB."""

from __future__ import annotations

import os

import pytest

from quarry.plans import retail as T
from tests.oracle import assert_same_rows

CASES = [
    (T.sales_by_category, T.SALES_BY_CATEGORY_SQL),
    (T.top_products, T.TOP_PRODUCTS_SQL),
    (T.top_buyers, T.TOP_BUYERS_SQL),
    (T.monthly_sales, T.MONTHLY_SALES_SQL),
    (T.seasonal_sales, T.SEASONAL_SALES_SQL),
    (T.sales_kpis, T.SALES_KPIS_SQL),
    (T.city_profile, T.CITY_PROFILE_SQL),
    (T.people_by_city, T.PEOPLE_BY_CITY_SQL),
    (T.age_bands_by_city, T.AGE_BANDS_BY_CITY_SQL),
    (T.employee_stats, T.EMPLOYEE_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, fn, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(fn(spark, folder), sql, folder)


def test_export_round_trip(spark, sf0001, tmp_path):
    out = T.export_retail_csv(spark, sf0001, out_dir=str(tmp_path / "exports"))
    counts = dict(out.collect())
    assert counts["sales_by_category"] == T.sales_by_category(spark, sf0001).count()
    assert counts["top_buyers"] == 10
    again = dict(T.export_retail_csv(spark, sf0001, out_dir=str(tmp_path / "exports")).collect())
    assert again == counts
    back = spark.read.option("header", True).option("inferSchema", True).csv(str(tmp_path / "exports" / "top_buyers"))
    expected = {r.c_custkey: r.spend for r in T.top_buyers(spark, sf0001, k=10).collect()}
    for r in back.collect():
        assert abs(r.spend - expected[r.c_custkey]) <= 1e-6 * abs(expected[r.c_custkey])


def test_random_values_are_seeded(spark, sf0001):
    a = sorted(T.random_value_summary(spark, sf0001).collect())
    b = sorted(T.random_value_summary(spark, sf0001).collect())
    assert a == b
    total = sum(r["count"] for r in a)
    assert total == spark.read.parquet(os.path.join(sf0001, "lineitem.parquet")).count()
    for r in a:
        assert 0 <= r["min"] <= r["mean"] <= r["max"] < 100
        assert r["mean_square"] <= 99 * 99 and r["mean_cube"] <= 99 ** 3
