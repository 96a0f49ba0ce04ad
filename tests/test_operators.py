"""Distributed ordered operators against brute-force Python on small built rows,
including ties, NULLs and one key holding most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.relational import first_per_key, last_per_key, rank_by_value, top_k
from quarry.operators.sequence import previous_in_key, running_max_before, serial_ids


def _rows(seed, n=400):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = 0 if rng.random() < 0.4 else rng.randint(1, 30)  # key 0 holds a large share
        value = None if rng.random() < 0.05 else rng.randint(0, 12)
        out.append((i, key, value))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_by_value_matches_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id long, key long, value long")
    got = {r.id: (r.rank, r.dense, r.pct) for r in rank_by_value(df, "value", rank_col="rank", dense_col="dense",
                                                                 percent_col="pct").collect()}
    def sort_key(v):
        return (1, 0) if v is None else (0, -v)
    values = sorted({r[2] for r in rows}, key=sort_key)
    n = len(rows)
    for i, _, v in rows:
        better = sum(1 for r in rows if sort_key(r[2]) < sort_key(v))
        rank = better + 1
        dense = values.index(v) + 1
        pct = (rank - 1) / (n - 1)
        assert got[i][0] == rank and got[i][1] == dense and abs(got[i][2] - pct) < 1e-12


def test_rank_single_row(spark):
    df = spark.createDataFrame([(1, 5)], "id long, value long")
    r = rank_by_value(df, "value", rank_col="rank", percent_col="pct", value_is_count=True).first()
    assert r.rank == 1 and r.pct == 0.0


@pytest.mark.parametrize("seed", [4, 5])
def test_first_and_last_per_key(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id long, key long, value long")
    first = {r.key: r.id for r in first_per_key(df, ["key"], ["value", "id"], ["id"]).collect()}
    last = {r.key: r.id for r in last_per_key(df, ["key"], [F.col("value"), F.col("id")], ["id"]).collect()}
    for key in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == key]
        # min_by/max_by order NULL values first in ascending struct order
        order = sorted(mine, key=lambda r: ((0,) if r[2] is None else (1, r[2]), r[0]))
        assert first[key] == order[0][0] and last[key] == order[-1][0]


@pytest.mark.parametrize("seed", [6, 7])
def test_previous_in_key(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id long, key long, value long").repartition(7)
    got = {r.id: (r.prev_found, r.prev_id, r.prev_value) for r in previous_in_key(df, ["key"], ["id"], ["id", "value"]).collect()}
    for i, key, _ in rows:
        earlier = [r for r in rows if r[1] == key and r[0] < i]
        if earlier:
            p = max(earlier)
            assert got[i] == (True, p[0], p[2])
        else:
            assert got[i] == (False, None, None)


def test_running_max_before(spark):
    rows = [(i, (i * 7919) % 101 if i % 5 == 0 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, t long")
    got = {r.id: r.m for r in running_max_before(df, "id", "t", "m").collect()}
    best = None
    for i, t in rows:
        assert got[i] == best
        if t is not None:
            best = t if best is None else max(best, t)


def test_serial_ids_are_dense_and_ordered(spark):
    rows = [(k,) for k in random.Random(9).sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "k long").repartition(5)
    got = sorted((r.k, r.id) for r in serial_ids(df, ["k"], start=10).collect())
    assert [i for _, i in got] == list(range(10, 510))


def test_top_k_tie_break(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "id long, v long")
    got = [r.id for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 5).collect()]
    assert got == [2, 5, 8, 11, 14]
