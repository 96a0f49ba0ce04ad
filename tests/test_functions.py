"""Column helpers on small built rows, including NULLs and edge values."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from quarry.functions import array_pick, bucketize, capitalize, full_name, ratio, round_half_up_div, sorted_join


def test_capitalize_is_not_per_word(spark):
    df = spark.createDataFrame([("mARY ann",), (" bob",), ("",), (None,)], "s string")
    got = [r.c for r in df.select(capitalize(F.col("s")).alias("c")).collect()]
    assert got == ["Mary ann", " bob", "", None]


def test_full_name_propagates_null(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == ["A B", None]


def test_bucketize_first_bound_wins(spark):
    df = spark.createDataFrame([(59,), (60,), (119,), (120,), (None,)], "x int")
    band = bucketize(F.col("x"), [(60, "Short"), (120, "Medium")], "Long", null_label="Unknown")
    assert [r.b for r in df.select(band.alias("b")).collect()] == ["Short", "Medium", "Medium", "Long", "Unknown"]


def test_sorted_join_and_array_pick(spark):
    df = spark.createDataFrame([(["b", "a", "c"],)], "a array<string>")
    row = df.select(sorted_join(F.col("a")).alias("j"), array_pick(F.col("a"), 1).alias("p1"),
                    array_pick(F.col("a"), 9).alias("p9")).first()
    assert (row.j, row.p1, row.p9) == ("a, b, c", "b", None)


def test_ratio_and_half_up_rounding(spark):
    df = spark.createDataFrame([(decimal.Decimal("1.25"), 2), (decimal.Decimal("-1.25"), 2), (decimal.Decimal("1.00"), 0)],
                               "s decimal(10,2), n long")
    rows = df.select(ratio(F.col("s"), F.col("n")).alias("r"), round_half_up_div(F.col("s"), F.col("n"), 2).alias("h")).collect()
    assert rows[0].r == 0.625 and rows[0].h == decimal.Decimal("0.63")
    assert rows[1].h == decimal.Decimal("-0.63")
    assert rows[2].r is None
