"""Plan properties of the reports: no Python UDFs, no cartesian products over
large inputs, filters reaching the scans, partial aggregation before shuffles."""

from __future__ import annotations

import os

import pytest

from quarry.plans import migration, rental_lookups, rental_reports, retail

REPORTS = [
    rental_reports.sales_by_film_category, rental_reports.film_revenue, rental_reports.top_spenders,
    rental_reports.actor_info, rental_reports.film_list, rental_reports.rank_films_by_rentals,
    rental_reports.most_rented_films, rental_reports.city_spending, rental_reports.rental_duration,
    rental_lookups.get_customer_balance, rental_lookups.inventory_held_by_customer, rental_lookups.rewards_report,
    retail.top_buyers, retail.sales_kpis, retail.city_profile, retail.sales_by_category,
    migration.compare_order_checksums, migration.order_sync_status, migration.order_daily_stats,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_no_python_udfs_and_no_large_cartesian(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "CartesianProduct" in line:
            pytest.fail(f"cartesian product: {line.strip()}")
        if "BroadcastNestedLoopJoin" in line:
            rest = lines[i + 1:]
            start = next(j for j, x in enumerate(rest) if "BroadcastExchange" in x)
            build = next(x for x in rest[start:] if "HashAggregate(" in x)
            assert "keys=[]" in build, f"nested-loop join over more than one row: {line.strip()}"


def test_payment_window_filter_reaches_scan(spark, sf001):
    plan = _plan(rental_lookups.rewards_report(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "payment_date" in line]
    assert scan and "payment_date" in scan[0].split("DataFilters:")[1].split("]")[0]


def test_aggregates_combine_before_exchange(spark, sf001):
    plan = _plan(rental_reports.sales_by_film_category(spark, sf001))
    assert "partial_sum" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(rental_reports.rentals_by_hour(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "rental_date" in scan and "customer_id" not in scan and "return_date" not in scan


def test_top_k_is_take_ordered(spark, sf001):
    plan = _plan(rental_reports.top_spenders(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_per_category_top_n_limits_before_shuffle(spark, sf001):
    plan = _plan(rental_reports.top_films_per_category(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_partition_profile_counts_every_row(spark, sf001):
    profile = rental_reports.rental_partition_profile(spark, sf001, partitions=4).collect()
    total = spark.read.parquet(os.path.join(sf001, "rental.parquet")).count()
    assert sum(r.row_count for r in profile) == total and len(profile) == 4
    assert max(r.row_count for r in profile) - min(r.row_count for r in profile) <= 1


def test_views_answer_sql(spark, sf0001):
    from quarry.sources.tables import register_views

    register_views(spark, sf0001, ["payment"])
    n = spark.sql("SELECT count(*) AS n FROM payment").first().n
    assert n == spark.read.parquet(os.path.join(sf0001, "payment.parquet")).dropDuplicates(["payment_id"]).count()
