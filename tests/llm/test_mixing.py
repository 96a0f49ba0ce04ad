from collections import defaultdict

import pytest

from quarry.llm import mixing, reports

SCHEMA = "doc_id long, source string, size long, quality double, target string"


def brute_targets(sizes, weights, epochs):
    """Raise the common level a little at a time until everything is given out."""
    total, low, high = sum(sizes.values()), 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        given = sum(min(epochs * sizes[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if given < total else (low, level)
    return {s: min(epochs * sizes[s], high * weights[s]) for s in sizes}


def test_sources_meet_their_targets(spark):
    rows = [(i, "big", i % 90, 0.5, "x") for i in range(4000)]
    rows += [(i, "small", 10, 1.0, "x") for i in range(30)] + [(i, None, 7, None, "x") for i in range(300)]
    rows += [(1, "one", 5000, 1.0, "x"), (2, "blank", 0, 1.0, "x"), (3, "unsized", None, 1.0, "x"), (4, "unsized", -5, 0.0, "x")]
    rows += [(7, "copies", 20, 1.0, "x")] * 500
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    weights = {"big": 1, "small": 3, None: 2, "one": 1, "blank": 5, "unsized": 1, "copies": 2}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = mixing.mix(docs, table).collect()

    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in found:
        size = max(row["size"] or 0, 0)
        sizes[row["source"]] += size
        taken[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 3 * size
    targets = brute_targets(sizes, weights, 3.0)
    for row in found:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]], abs=1e-3)
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=1)
        passes = target // sizes[source] if sizes[source] else 0
        partial = [r for r in found if r["source"] == source and r["size"] and r["taken"] % r["size"]]
        assert len(partial) <= 1  # whole documents but for the one at the edge
        assert all(r["taken"] >= passes * max(r["size"] or 0, 0) for r in found if r["source"] == source)
    again = mixing.mix(docs.repartition(3), table).collect()
    assert sorted(again, key=str) == sorted(found, key=str)


def test_better_documents_are_drawn_more_often(spark):
    rows = [(i, "a", 10, 4.0 if i % 2 else 1.0, "") for i in range(4000)] + [(i, "b", 10, 1.0, "") for i in range(1000)]
    table = spark.createDataFrame([("a", 1), ("b", 2)], "source string, weight int")
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA), table).filter("source = 'a' and taken > 0").collect()
    good = sum(r["doc_id"] % 2 for r in found)
    assert 0.6 < good / len(found) < 0.85


def test_no_documents_and_no_weights(spark):
    table = spark.createDataFrame([], "source string, weight int")
    assert mixing.mix(spark.createDataFrame([], SCHEMA), table).count() == 0
    rows = mixing.mix(spark.createDataFrame([(1, "a", 10, 1.0, "")], SCHEMA), table).collect()
    assert [(r["target"], r["taken"]) for r in rows] == [(0.0, 0)]


def test_empty_texts_count_no_words(spark, tmp_path):
    texts = [(1, "", "a"), (2, None, "a"), (3, "one two three", "a"), (4, " \n", None), (5, "", "blank")]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["size"], r["taken"]) for r in reports.source_mix(spark, str(tmp_path)).collect()}
    assert found == {1: (0, 0), 2: (0, 0), 3: (3, 3), 4: (0, 0), 5: (0, 0)}
