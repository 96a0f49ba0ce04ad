"""Stored summaries, logs, constraint checks and key changes of the rental tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
import regex

from quarry.plans import maintenance as M
from quarry.plans import rental_reports as R
from tests.oracle import assert_same_rows

SQL_CASES = [
    (M.check_film_constraints, M.CHECK_FILM_CONSTRAINTS_SQL),
    (M.check_foreign_keys, M.CHECK_FOREIGN_KEYS_SQL),
    (M.duplicate_keys, M.DUPLICATE_KEYS_SQL),
    (M.monthly_payment_partitions, M.MONTHLY_PAYMENT_PARTITIONS_SQL),
    (M.film_search_terms, M.FILM_SEARCH_TERMS_SQL),
    (M.coerce_film_columns, M.COERCE_FILM_COLUMNS_SQL),
    (M.describe_film_columns, M.DESCRIBE_FILM_COLUMNS_SQL),
    (M.log_database_stats, M.LOG_DATABASE_STATS_SQL),
    (M.process_category_summary, M.PROCESS_CATEGORY_SUMMARY_SQL),
    (M.process_customer_metrics, M.PROCESS_CUSTOMER_METRICS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_root, scale, fn, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(fn(spark, folder), sql, folder)


def test_search_terms_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    stop = set(M.STOP_WORDS)
    expected = {}
    for r in spark.read.parquet(os.path.join(folder, "film.parquet")).collect():
        words = regex.findall(r"[\p{L}\p{N}]+", f"{r.title} {r.description or ''}")
        for pos, w in enumerate(words, start=1):
            t = w.lower()
            if t not in stop:
                expected.setdefault((r.film_id, t), []).append(pos)
    got = {(r.film_id, r.term): list(r.positions) for r in M.film_search_terms(spark, folder).collect()}
    assert got == expected


def test_refresh_keeps_old_copy_on_duplicate_title(spark, sf0001, tmp_path, monkeypatch):
    views = str(tmp_path / "views")
    assert M.stored_view(spark, views, "film_revenue").count() == 0
    counts = dict(M.refresh_reporting_views(spark, sf0001, views).collect())
    assert counts["film_revenue"] == R.film_revenue(spark, sf0001).count()
    stored = sorted(M.stored_view(spark, views, "monthly_revenue").collect())
    assert stored == sorted(R.monthly_revenue(spark, sf0001).collect())

    def doubled(spark, folder):
        df = R.film_revenue(spark, folder)
        return df.unionByName(df)

    monkeypatch.setitem(M.REPORTING_VIEWS, "film_revenue", (doubled, M.REPORTING_VIEWS["film_revenue"][1]))
    with pytest.raises(M.DuplicateKeyError):
        M.refresh_reporting_views(spark, sf0001, views)
    assert M.stored_view(spark, views, "film_revenue").count() == counts["film_revenue"]


def test_log_and_summary_continue_their_serial(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    first = M.log_database_stats(spark, sf0001, log_path=log).collect()
    second = M.log_database_stats(spark, sf0001, now=dt.datetime(2026, 2, 1), log_path=log).collect()
    assert [r.id for r in first] == [1] and [r.id for r in second] == [2]
    summary = str(tmp_path / "summary")
    a = M.process_category_summary(spark, sf0001, table_path=summary).collect()
    b = M.process_category_summary(spark, sf0001, table_path=summary).collect()
    assert sorted(r.id for r in b) == [len(a) + i + 1 for i in range(len(a))]
    names = [r.category_name for r in sorted(b, key=lambda r: r.id)]
    assert names == sorted(names)


def test_update_renter_by_email(spark, sf0001, tmp_path):
    renters = spark.read.parquet(os.path.join(sf0001, "renter.parquet"))
    target = renters.filter("email IS NOT NULL").orderBy("customer_id").first()
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    out = M.update_renter_by_email(spark, sf0001, target.email, now=now, out_path=str(tmp_path / "r"),
                                   first_name="NEW", active=0)
    rows = {r.customer_id: r for r in out.collect()}
    assert len(rows) == renters.count()
    changed = [r for r in rows.values() if r.first_name == "NEW"]
    assert {r.customer_id for r in changed} == {
        r.customer_id for r in renters.filter(renters.email == target.email).collect()}
    assert all(r.active == 0 and r.last_update == now.replace(tzinfo=None) for r in changed)
    none = M.update_renter_by_email(spark, sf0001, "no such address", out_path=str(tmp_path / "n"), first_name="X")
    assert none.filter("first_name = 'X'").count() == 0
    with pytest.raises(ValueError):
        M.update_renter_by_email(spark, sf0001, target.email, out_path=str(tmp_path / "z"), store_id=3)


def test_the_matched_email_itself_can_change(spark, sf0001, tmp_path):
    before = spark.read.parquet(os.path.join(sf0001, "renter.parquet")).filter("email IS NOT NULL")
    email = before.orderBy("customer_id").first().email
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = M.update_renter_by_email(spark, sf0001, email, now=now, out_path=str(tmp_path / "r"),
                                    email="new@example.org", last_name="NEW").collect()
    changed = [r for r in rows if r.email == "new@example.org"]
    assert len(changed) == before.filter(before.email == email).count()
    assert all(r.last_name == "NEW" and r.last_update == now.replace(tzinfo=None) for r in changed)
    assert not any(r.email == email for r in rows)


def test_apply_film_key_changes(spark, sf0001, tmp_path):
    film = spark.read.parquet(os.path.join(sf0001, "film.parquet"))
    inv = spark.read.parquet(os.path.join(sf0001, "inventory.parquet"))
    refs = {r.film_id for r in inv.select("film_id").collect()}
    for t in ["film_actor", "film_category"]:
        refs |= {r.film_id for r in spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).select("film_id").collect()}
    ids = sorted(r.film_id for r in film.select("film_id").collect())
    free = [i for i in ids if i not in refs]
    used = [i for i in ids if i in refs]
    new_id = max(ids) + 1000
    reqs = [(used[0], None), (used[1], new_id), (used[2], ids[0]), (max(ids) + 5, None)]
    if free:
        reqs.append((free[0], None))
    requests = spark.createDataFrame(reqs, "film_id long, new_film_id long")
    out = str(tmp_path / "keys")
    got = {r.film_id: r.outcome for r in M.apply_film_key_changes(spark, sf0001, requests, out).collect()}
    assert got[used[0]] == "refused" and got[used[1]] == "rekeyed" and got[used[2]] == "refused"
    assert got[max(ids) + 5] == "absent"
    if free:
        assert got[free[0]] == "deleted"
    new_film = {r.film_id for r in spark.read.parquet(f"{out}/film").collect()}
    assert new_id in new_film and used[1] not in new_film and used[0] in new_film
    new_inv = spark.read.parquet(f"{out}/inventory")
    assert new_inv.filter(new_inv.film_id == used[1]).count() == 0
    assert new_inv.count() == inv.count()
    assert new_inv.filter(new_inv.film_id == new_id).count() == inv.filter(inv.film_id == used[1]).count()


def test_month_reads_prune_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "pay")
    M.monthly_payment_partitions(spark, sf001, out_path=path)
    df = M.read_payment_months(spark, path, dt.date(2024, 3, 10), dt.date(2024, 4, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert df.select("month").distinct().count() == 1
