"""Stockouts, month-end balances and film suggestions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import rental_planning as P
from quarry.plans.rental_lookups import get_customer_balance
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", ["film_stockouts", "month_end_receivables"])
def test_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same_rows(getattr(P, name)(spark, folder), getattr(P, f"{name.upper()}_SQL"), folder)


def at(minute):
    return dt.datetime(2025, 5, 1, 23, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_stockouts_equal_a_count_minute_by_minute(spark, tmp_path):
    # made-up rentals: overlaps, touching and empty ones, open ones, an unknown copy, past midnight
    rentals = [(1, 0, 30), (1, 20, 50), (2, 10, 40), (2, 40, 60), (1, 60, 90), (2, 60, 70), (3, 5, 5), (3, 80, None),
               (4, 0, 20), (4, 20, 40), (9, 0, 50), (1, 95, 130), (2, 100, None), (5, 130, None)]
    copies = {1: (1, 1), 2: (1, 1), 3: (1, 2), 4: (2, 1), 5: (3, 1)}
    spark.createDataFrame([(c, at(s), None if e is None else at(e)) for c, s, e in rentals],
                          "inventory_id long, rental_date timestamp, return_date timestamp").write.parquet(str(tmp_path / "rental.parquet"))
    spark.createDataFrame([(c, *t) for c, t in copies.items()], "inventory_id long, film_id long, store_id long").write.parquet(
        str(tmp_path / "inventory.parquet"))
    until, expected = 120, {}
    for title in set(copies.values()):
        mine = [c for c, t in copies.items() if t == title]
        out = [sum(any(x == c and s <= m < (until if e is None else e) for x, s, e in rentals) for c in mine) for m in range(until)]
        full = [n == len(mine) for n in out]
        expected[title] = len(mine), max(out), sum(b and not a for a, b in zip([False, *full], full)), round(sum(full) / 60, 9)
    got = {(r.film_id, r.store_id): (r.copies, r.most_out, r.stockouts, round(r.hours_out, 9))
           for r in P.film_stockouts(spark, str(tmp_path), at(until)).collect()}
    assert got == expected


def test_month_end_balances_are_those_of_the_renters(spark, sf0001):
    renters = spark.read.parquet(os.path.join(sf0001, "renter.parquet")).select("customer_id", "store_id")
    months = P.month_end_receivables(spark, sf0001).collect()
    for end in sorted({r.month_end for r in months})[::5]:
        last = dt.datetime.combine(end, dt.time(23, 59, 59, 999999), dt.timezone.utc)
        sums = get_customer_balance(spark, sf0001, last).join(renters, "customer_id").groupBy("store_id").agg(F.sum("balance").alias("b"))
        owed = {r.store_id: r.b for r in sums.collect()}
        assert all(r.balance == owed[r.store_id] for r in months if r.month_end == end)


def test_suggestions_are_new_complete_and_good(spark, sf001, tmp_path):
    rows = P.recommend_films(spark, sf001, out_dir=str(tmp_path)).collect()
    read = {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("renter", "rental", "inventory")}
    past = read["rental"].filter(F.col("rental_date") < F.lit(P.DEFAULT_CUTOFF)).join(read["inventory"], "inventory_id")
    seen = {(r.customer_id, r.film_id) for r in past.select("customer_id", "film_id").collect()}
    films, mine = {film for _, film in seen}, {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r["rank"])):
        mine.setdefault(r.customer_id, []).append(r)
    assert mine.keys() == {r.customer_id for r in read["renter"].select("customer_id").collect()}
    counts = Counter(customer for customer, _ in seen)
    for customer, own in mine.items():
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and len({r.film_id for r in own}) == len(own)
        assert all(r.film_id in films and (customer, r.film_id) not in seen for r in own)
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))
        assert len(own) == min(10, len(films) - counts[customer])
    share = {r.suggestions: r.share for r in spark.read.parquet(str(tmp_path / "quality")).collect()}
    assert share["store taste"] >= 0.8 * share["most rented"] > 0, share
