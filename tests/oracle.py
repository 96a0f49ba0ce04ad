"""Comparing a Spark result with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return v


def _key(row):
    return tuple(("0",) if x is None else ("1", repr(x)) for x in row)


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
