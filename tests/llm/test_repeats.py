import random

import pytest

from quarry.llm import repeats

rng = random.Random(9)


def prose(n):
    return "".join(rng.choices("abcdeé \n", k=n))


def brute(texts, length):
    """Kept bytes, removed count and spans of each text by the definition."""
    seen = {}
    texts = [(t or "").encode() for t in texts]
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    rows = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((bytes(b for b, g in zip(text, gone, strict=True) if not g), sum(gone), spans))
    return rows


def corpus():
    shared = [prose(n) for n in (150, 199, 200, 230, 600, 1500)]
    texts = [None, "", "x", "a" * 199, "b" * 200, "c" * 201, "periodic text " * 90, prose(3000)]
    texts += [texts[-1], texts[-1][:1500] + "!" + texts[-1][1500:]]
    for _ in range(60):
        text = prose(rng.choice([0, 50, 700]))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            low = rng.randrange(0, 30)
            text += passage[low : len(passage) - rng.randrange(0, 30)] + prose(rng.choice([0, 1, 90]))
        texts.append(text)
    return texts


@pytest.mark.parametrize("most_segments", [3000, 3])
def test_exactly_the_repeated_bytes_go(spark, monkeypatch, most_segments):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    find = repeats.find_repeats
    monkeypatch.setattr(repeats, "find_repeats", lambda *a: find(*a, most_segments=most_segments))
    rows = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    found = [(bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in rows]
    assert found == brute(texts, 200)


def test_null_and_repeated_ids_keep_their_own_spans(spark):
    shared = prose(400)
    texts = [prose(900) + shared, shared + "short", prose(700), "x", None, prose(50) + shared + prose(300)]
    texts += [texts[0]] * 2
    for ids in ([None] * len(texts), [7] * len(texts)):
        docs = spark.createDataFrame(list(zip(ids, texts, range(len(texts)), strict=True)), "doc_id long, text string, place int")
        rows = repeats.remove_repeats(docs).orderBy("place").collect()
        assert [(bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in rows] == brute(texts, 200)


def test_matching_statistics_of_small_segments():
    for _ in range(200):
        segments = ["".join(rng.choices("ab\0", k=rng.randrange(4, 30))).encode() for _ in range(rng.randrange(1, 7))]
        found = repeats.matching_statistics(segments, 4).tolist()
        starts = [(s, i) for s, text in enumerate(segments) for i in range(len(text))]
        for (s, i), length in zip(starts, found, strict=True):
            others = [segments[t][j:] for t, j in starts if (t, j) != (s, i)]
            own = segments[s][i:]
            best = max((k for k in range(len(own) + 1) if any(o.startswith(own[:k]) for o in others)), default=0)
            assert (length if length >= 4 else 0) == (best if best >= 4 else 0)


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
