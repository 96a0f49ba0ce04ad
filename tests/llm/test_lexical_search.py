import math
import random
import re
from collections import Counter

from quarry.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NULL_LAST = 2**63


def count(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def brute_search(docs, items, k):
    counted = [(NULL_LAST if i is None else i, count(t)) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    held = Counter(term for _, c, _ in counted for term in c)
    found = []
    for item, text in items:
        scores = []
        for i, c, n in counted:
            length = 25 + 75 * n * n_docs // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t, times in count(text).items() if t in c)
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, None if i == NULL_LAST else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def check(spark, docs, items, k=10):
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    found = lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_search(docs, items, k)


def test_ranks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Éa", "éA", "漢字", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(0, 80)))) for i in range(600)]
    docs += [(900 + i, docs[5][1]) for i in range(40)] + [(None, docs[5][1]), (7, docs[6][1]), (1, None), (2, "..."), (3, "W1-w2_" * 4000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(70)]
    items += [(5, docs[5][1]), (None, "W1, w2; w1"), (80, None), (81, " !"), (82, "unknown")]
    check(spark, docs, items)
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 3000)  # several blocks of items
    check(spark, docs, items, k=3)


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 5)
    text = "One two-three " * 9 + "averyverylongterm"
    assert [t.decode() for piece in lexical_search.terms(text.encode()) for t in piece] == TERM.findall(text.lower())


def test_nothing_to_find(spark):
    check(spark, [], [(1, "a")])
    check(spark, [(1, "a")], [])
    check(spark, [(1, None)], [(1, "a")])
