"""Change-log replay, reconciliation and audit of the order migration."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import pytest

from quarry.plans import migration as M
from tests.oracle import assert_same_rows

SQL_CASES = [
    (M.current_orders, M.CURRENT_ORDERS_SQL),
    (M.replicate_orders, M.REPLICATE_ORDERS_SQL),
    (M.order_daily_stats, M.ORDER_DAILY_STATS_SQL),
    (M.recent_orders, M.RECENT_ORDERS_SQL),
    (M.compare_order_checksums, M.COMPARE_ORDER_CHECKSUMS_SQL),
    (M.compare_order_rows, M.COMPARE_ORDER_ROWS_SQL),
    (M.order_sync_status, M.ORDER_SYNC_STATUS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_root, scale, fn, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(fn(spark, folder), sql, folder)


def _log_rows(rows):
    # Made-up change log for the test: (lsn, op, order_id, name, amount, created_at, applied)
    base = dt.datetime(2025, 5, 20, 9, 0, tzinfo=dt.timezone.utc)
    out = []
    for lsn, op, oid, name, amount, created, applied in rows:
        out.append((lsn, base + dt.timedelta(seconds=lsn), op, oid, name,
                    None if amount is None else decimal.Decimal(amount), created,
                    base + dt.timedelta(seconds=lsn + 1) if applied else None))
    return out


LOG_SCHEMA = ("lsn long, committed_at timestamp, op string, order_id long, customer_name string, "
              "amount decimal(10,2), created_at timestamp_ntz, applied_at timestamp")


@pytest.fixture()
def small_log(spark, tmp_path):
    c = dt.datetime(2025, 5, 1, 12, 0)
    rows = _log_rows([
        (1, "snapshot", 1, "Ann", "10.00", c, True),
        (2, "snapshot", 2, "Bob", "20.00", c, True),
        (3, "truncate", None, None, None, None, True),
        (4, "snapshot", 1, "Ann", "11.00", c, True),
        (5, "snapshot", 2, None, None, None, True),
        (6, "insert", 3, "Cy", "30.00", c, True),
        (6, "insert", 3, "Cy", "30.00", c, True),
        (7, "update", 3, "Cy", "30.00", c, True),
        (8, "update", 1, "ANN ", "12.50", c, True),
        (9, "delete", 2, None, None, None, True),
        (10, "insert", 2, "", "5.00", c, False),
        (11, "delete", 3, None, None, None, False),
    ])
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(str(folder / "order_log.parquet"))
    return str(folder)


def test_replay_small_log(spark, small_log):
    src = {r.order_id: (r.customer_name, r.amount) for r in M.current_orders(spark, small_log).collect()}
    tgt = {r.order_id: (r.customer_name, r.amount) for r in M.replicate_orders(spark, small_log).collect()}
    assert src == {1: ("ANN ", decimal.Decimal("12.50")), 2: ("", decimal.Decimal("5.00"))}
    assert tgt == {1: ("ANN ", decimal.Decimal("12.50")), 3: ("Cy", decimal.Decimal("30.00"))}


def test_audit_events_match_step_by_step_replay(spark, small_log):
    audit = {r.audit_id: r for r in M.audit_order_changes(spark, small_log, user="tester").collect()}
    assert sorted(audit) == [6, 7, 8, 9, 10, 11]
    assert audit[6].old_data is None and json.loads(audit[6].new_data)["customer_name"] == "Cy"
    assert json.loads(audit[7].old_data) == json.loads(audit[7].new_data)
    old8 = json.loads(audit[8].old_data)
    assert old8["amount"] == 11.0 and old8["created_at"] == "2025-05-01T12:00:00"
    assert json.loads(audit[9].old_data)["customer_name"] is None and audit[9].new_data is None
    assert audit[10].old_data is None and audit[10].operation_type == "INSERT"
    assert audit[11].operation_type == "DELETE" and json.loads(audit[11].old_data)["order_id"] == 3
    assert {r.changed_by for r in audit.values()} == {"tester"}


def test_audit_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    log = sorted({(r.lsn, r.op, r.order_id, r.customer_name, r.amount, r.created_at)
                  for r in spark.read.parquet(os.path.join(folder, "order_log.parquet")).collect()})
    table, expected = {}, {}
    for lsn, op, oid, name, amount, created in log:
        if oid is None and op != "truncate":  # names no row: logged, but nothing changes
            if op in ("insert", "update", "delete"):
                expected[lsn] = (op.upper(), None)
            continue
        if op == "truncate":
            table = {}
            continue
        if op in ("insert", "update", "delete"):
            expected[lsn] = (op.upper(), table.get(oid))
        if op == "delete":
            table.pop(oid, None)
        else:
            table[oid] = (name, amount, created)
    got = {r.audit_id: r for r in M.audit_order_changes(spark, folder).collect()}
    assert sorted(got) == sorted(expected)
    for lsn, (op, before) in expected.items():
        assert got[lsn].operation_type == op
        if before is None:
            assert got[lsn].old_data is None
        else:
            old = json.loads(got[lsn].old_data)
            assert old["customer_name"] == before[0]
            assert (old["amount"] is None) == (before[1] is None)


def test_snapshot_diff_law(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    before, after = M.target_orders(spark, folder), M.source_orders(spark, folder)
    diff = M.audit_snapshot_diff(spark, folder)
    rebuilt = sorted(M.apply_diff(before, diff).collect(), key=lambda r: r.order_id)
    assert rebuilt == sorted(after.collect(), key=lambda r: r.order_id)
    assert diff.count() > 0


def test_stats_and_validation(spark, small_log, tmp_path):
    stats = {r.metric: r for r in M.compare_order_stats(spark, small_log).collect()}
    assert stats["total_count"].source == "2" and stats["total_count"].target == "2"
    assert stats["total_amount"].source == "17.50" and stats["total_amount"].target == "42.50"
    assert stats["avg_amount"].source == "8.750000"
    assert stats["customer_count"].source == "2"
    assert stats["oldest"].target == "2025-05-01 12:00:00.000000"
    checks = {r.check: r for r in M.validate_migration(spark, small_log).collect()}
    assert checks["overall"].passed is False and checks["lag"].passed is None
    marker = M.record_cutover(spark, small_log, now=dt.datetime(2025, 5, 21), user="ops",
                              marker_path=str(tmp_path / "marker"))
    assert marker.count() == 0
    forced = M.record_cutover(spark, small_log, now=dt.datetime(2025, 5, 21), user="ops", force=True,
                              marker_path=str(tmp_path / "marker")).collect()
    assert [(r.source_row_count, r.target_row_count, r.executed_by) for r in forced] == [(2, 2, "ops")]
    with pytest.raises(M.MigrationFailed):
        M.run_migration(spark, small_log, work_dir=str(tmp_path / "run"), raise_on_failure=True)


def test_validation_passes_on_identical_sides(spark, small_log):
    src = M.source_orders(spark, small_log)
    checks = {r.check: r.passed for r in M.validate(src, src).collect()}
    assert checks == {"stats": True, "checksum": True, "rows": True, "lag": None, "overall": True}
    empty = src.limit(0)
    both_empty = M.compare_checksums(empty, empty).first()
    assert both_empty.source_rows == 0 and both_empty.source_digest == 0 and both_empty.match


def test_command_line_exit_status(spark, small_log, tmp_path):
    from quarry.__main__ import main

    assert main(["run-migration", "--tables", small_log, "--work", str(tmp_path / "w1")]) == 1
    assert main(["run-migration", "--tables", small_log, "--work", str(tmp_path / "w2"), "--force"]) == 0
    markers = spark.read.parquet(str(tmp_path / "w2" / "cutover_marker")).collect()
    assert len(markers) == 1 and markers[0].executed_by == "migration"


@pytest.mark.parametrize("seed", range(5))
def test_replay_matches_step_by_step_on_random_logs(spark, tmp_path, seed):
    import random

    rng = random.Random(seed)
    base = dt.datetime(2025, 5, 20, tzinfo=dt.timezone.utc)
    rows, table = [], {}
    for lsn in range(1, 300):
        op = rng.choices(["insert", "update", "delete", "truncate", "snapshot"], [5, 5, 2, 0.2, 1])[0]
        oid = None if op == "truncate" else rng.randint(1, 25)
        name = None if op in ("delete", "truncate") or rng.random() < 0.1 else rng.choice(["a", "B ", "", "ccc"])
        amount = None if op in ("delete", "truncate") else decimal.Decimal(rng.randint(0, 9999)) / 100
        rows.append((lsn, base, op, oid, name, amount, None, base))
        if rng.random() < 0.1:
            rows.append(rows[-1])  # a replayed change row
        if op == "truncate":
            table = {}
        elif op == "delete":
            table.pop(oid, None)
        else:
            table[oid] = (name, amount)
    folder = tmp_path / "t"
    rng.shuffle(rows)
    spark.createDataFrame(rows, LOG_SCHEMA).repartition(4).write.parquet(str(folder / "order_log.parquet"))
    got = {r.order_id: (r.customer_name, r.amount) for r in M.source_orders(spark, str(folder)).collect()}
    assert got == table


def _stats_by_hand(rows):
    amounts = [r.amount for r in rows if r.amount is not None]
    created = [r.created_at for r in rows if r.created_at is not None]
    cents = decimal.Decimal("0.01")

    def ts(v):
        return None if v is None else v.strftime("%Y-%m-%d %H:%M:%S.%f")

    total = sum(amounts, decimal.Decimal(0))
    avg = (total / len(amounts)).quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP) if amounts else decimal.Decimal(0)
    return {
        "total_count": str(len(rows)),
        "total_amount": str(total.quantize(cents)),
        "avg_amount": f"{avg:.6f}",
        "max_amount": str(max(amounts).quantize(cents)) if amounts else "0.00",
        "min_amount": str(min(amounts).quantize(cents)) if amounts else "0.00",
        "oldest": ts(min(created)) if created else None,
        "newest": ts(max(created)) if created else None,
        "days_with_orders": str(len({c.date() for c in created})),
        "customer_count": str(len({r.customer_name for r in rows if r.customer_name is not None})),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_stats_by_hand(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    source = _stats_by_hand(M.source_orders(spark, folder).collect())
    target = _stats_by_hand(M.target_orders(spark, folder).collect())
    got = {r.metric: r for r in M.compare_order_stats(spark, folder).collect()}
    assert set(got) == set(source)
    for metric in source:
        assert got[metric].source == source[metric], metric
        assert got[metric].target == target[metric], metric
        assert got[metric].match == (source[metric] == target[metric])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_pass_sides_equal_separate_replays(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    source, target = M._stored_sides(spark, folder)
    assert sorted(source.collect()) == sorted(M.source_orders(spark, folder).collect())
    assert sorted(target.collect()) == sorted(M.target_orders(spark, folder).collect())
