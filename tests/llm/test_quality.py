import numpy as np

from quarry.llm import quality


def brute(text):
    """The first five statistics by their definitions."""
    words = [w.decode() for w in (text or "").encode().split()]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    duplicates = sum(1 for i, line in enumerate(lines) if line.encode().strip() and line in lines[:i])
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), duplicates, len(repeated)


def test_statistics_follow_their_definitions(spark):
    texts = [
        None, "", " \n ", "one", "a b c a b c", "a a a a a", "x y z\nx y z\n\n\nx y z ", "é\u00a0ü\x85 ø|#<", "<" * 4000,
        "a b c d e " * 200,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.with_counts(docs).orderBy("doc_id").select("counts.*").collect()
    assert [tuple(row)[:5] for row in rows] == [brute(t) for t in texts]


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(5)
    x = rng.random((4000, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(4000) < 0.05)).astype(float)
    trees = quality.fit_trees(x, y, [-1, 0])
    held_out = rng.random((2000, 2))
    assert ((trees.scores(held_out) >= 0) == (held_out[:, 0] < 0.5)).mean() > 0.95
    line = np.column_stack([np.linspace(0, 1, 500), np.full(500, 0.3)])
    assert (np.diff(trees.scores(line)) <= 1e-12).all()


def test_junk_goes_and_prose_stays(spark):
    rng = np.random.default_rng(1)
    vocabulary = np.array([f"word{i}" for i in range(900)])
    prose = [" ".join(rng.choice(vocabulary, 80)) for _ in range(120)]
    junk = [" ".join(w + "$$$" for w in rng.choice(vocabulary, 80)) for _ in range(120)]
    texts = [*prose, *junk, None, "short", "a b c " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(i < 120)) for i in range(0, 240, 2)] + [(None, 1), (3, None), (9999, 0)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.judge(docs, quality.fit(docs, labels)).filter("kept").collect()}
    assert kept == set(range(120))


def test_without_labels_only_the_base_rules_judge(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60))), 5), (2, None, 5)], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.judge(docs, quality.fit(docs, labels)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["kept"]) for r in rows] == [(60, True), (0, False)]
    assert quality.judge(docs.limit(0), quality.fit(docs, labels)).count() == 0


def test_conflicting_labels_are_left_out_in_any_order(spark):
    texts = [" ".join(f"{'$$$' * (i % 2)}w{i * j}" for j in range(60)) for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, "again")] * 50, "doc_id long, text string")
    agreed = [(i, 1 - i % 2) for i in range(40)]
    conflicting = [(7, 1), (8, 0)]
    fitted = [
        quality.fit(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        for rows in (agreed + conflicting, conflicting[::-1] + agreed[::-1], [x for x in agreed if x[0] not in (7, 8)])
    ]
    for trees in fitted[1:]:
        assert trees.base == fitted[0].base and (trees.value == fitted[0].value).all()
