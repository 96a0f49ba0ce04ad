import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import language_model

rng = random.Random(2)
WORDS = [f"W{i}" for i in range(40)]


def brute(train, text):
    """Base and model score by the textbook formulas, over word tuples."""
    def tokens(t):
        return [w.decode() for w in (t or "").encode().lower().split()] + ["</s>"]

    pairs = Counter(p for t in train for p in zip(["<s>", *tokens(t)], tokens(t), strict=False))
    counts = Counter(w for t in train for w in tokens(t))
    before, after = Counter(b for _, b in pairs), defaultdict(Counter)
    for (a, b), c in pairs.items():
        after[a][b] = c

    def off(values):
        return language_model.discounts([sum(v == k for v in values) for k in (1, 2, 3, 4)])

    d2, d1, n, v = off(pairs.values()), off(before.values()), sum(counts.values()), len(counts)

    def low(w):
        rest = sum(d1[min(c, 3)] for c in before.values()) / len(pairs)
        return max(0, before[w] - d1[min(before[w], 3)]) / len(pairs) + rest / (v + 1)

    def high(a, w):
        total = sum(after[a].values())
        if not total:
            return low(w)
        rest = sum(d2[min(c, 3)] for c in after[a].values()) / total
        return max(0, pairs[a, w] - d2[min(pairs[a, w], 3)]) / total + rest * low(w)

    for context in ("<s>", "w1", "never seen"):
        assert math.isclose(sum(high(context, w) for w in [*counts, "unknown"]), 1)
    found = tokens(text)
    return (
        len(found), sum(counts[w] > 0 for w in found), sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in found),
        sum(math.log10(high(a, w)) for a, w in zip(["<s>", *found], found, strict=False)))


@pytest.mark.parametrize("shard_bytes", [8_000_000, 300])
def test_scores_equal_the_formulas(spark, shard_bytes):
    train = [" ".join(rng.choices(WORDS, range(1, 41), k=rng.randrange(60))) for _ in range(50)] + [None, "", "w1 w1 " * 500]
    texts = [*train[:5], None, "", "never seen w1", "W3 w3\tÉ é", "w1 " * 3000]
    model = language_model.train(spark.createDataFrame([(t,) for t in train], "text string"), shard_bytes=shard_bytes)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    for row, text in zip(language_model.score(docs, model).orderBy("doc_id").collect(), texts, strict=True):
        found = row["n_tokens"], row["n_known"], row["base_score"], row["score"]
        assert found == pytest.approx(brute(train, text), rel=1e-9)


def brute_score(train, text, order):
    """Model score by the recursive formula, over word tuples."""
    def grams(t, n):
        words = ["<s>"] * (order - 1) + [w.decode() for w in (t or "").encode().lower().split()] + ["</s>"]
        return [tuple(words[i - n + 1 : i + 1]) for i in range(order - 1, len(words))]

    levels = {order: Counter(g for t in train for g in grams(t, order))}
    for n in range(order - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    off = {n: language_model.discounts([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)]) for n, c in levels.items()}
    after = defaultdict(list)
    for n, counted in levels.items():
        for g, c in counted.items():
            after[n, g[:-1]].append(c)

    def chance(g):
        if not g:
            return 1 / (len(levels[1]) + 1)
        n, counts = len(g), after[len(g), g[:-1]]
        if not counts:
            return chance(g[1:])
        c, rest = levels[n][g], sum(off[n][min(c, 3)] for c in counts)
        return (c - off[n][min(c, 3)] + rest * chance(g[1:])) / sum(counts)

    return sum(math.log10(chance(g)) for g in grams(text, order))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_longer_contexts_count(spark, order):
    train = [" ".join(rng.choices(WORDS[:9], range(1, 10), k=rng.randrange(60))).lower() for _ in range(50)] + [None, "", "w1 w1 " * 50]
    texts = [*train[:5], None, "", "never seen w1 w2", "w3 w4 w5 w6"]
    model = language_model.train(spark.createDataFrame([(t,) for t in train], "text string"), shard_bytes=2000, order=order)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [row["score"] for row in language_model.score(docs, model).orderBy("doc_id").collect()]
    assert found == pytest.approx([brute_score(train, text, order) for text in texts], rel=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = language_model.train(docs.limit(0))
    assert [r["n_known"] for r in language_model.score(docs, model).collect()] == [0]
    assert language_model.score(docs.limit(0), model).count() == 0


def test_tables_give_back_every_row():
    rng = np.random.default_rng(4)
    for size in (1, 15, 5000, 60_000):
        hashes = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        rows = rng.zipf(1.3, (len(hashes), 2)).clip(0, 10**6)  # over 255 kinds in the large ones
        _, starts, keys, table, *coded = language_model.unpack(
            language_model._pack_short(hashes, rows), np.uint64, np.uint32, np.uint32, np.uint32, np.uint8, np.uint32)
        at, known = language_model._find_short(starts, keys, hashes)
        assert known.all() and (language_model._decoded(table.reshape(-1, 2), *coded, at) == rows).all()
        assert not language_model._find_short(starts, keys, rng.integers(0, 2**63, 1000, dtype=np.uint64))[1].any()
