import random

from quarry.llm import decontamination

rng = random.Random(3)
LETTERS = "abcdefghijklmnop"


def prose(n):
    """Made-up words, a third of them very common."""
    return [rng.choice(["the", "of", "and"]) if rng.random() < 0.33 else "".join(rng.choices(LETTERS, k=5)) for _ in range(n)]


def test_changed_passages_are_found_and_clean_texts_left_alone(spark):
    items = [prose(n) for n in (15, 20, 30, 40, 60)] + [["only", "five", "short", "words", "here"], []]
    docs, planted = [], {}
    for i in range(60):
        text, item = prose(rng.choice([0, 30, 400])), rng.randrange(6)
        if i % 3:
            passage = list(items[item])
            if i % 3 == 2 and len(passage) > 20:
                for place in rng.sample(range(len(passage)), len(passage) // 12):
                    passage[place] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() + "," if i % 2 else w for w in passage]
            planted[i] = item, at
        docs.append((i, " ".join(text), "x"))
    docs += [(100, None, "x"), (101, "", "x"), (102, "the of and " * 3000, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(50, None)], "item_id long, text string")
    for block_bytes in (16_000_000, 300):
        rows = decontamination.find_overlaps(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r["doc_id"]: r["item_id"] for r in rows} == {doc: item for doc, (item, _) in planted.items()}
        for r in rows:
            assert abs(r["first_word"] - planted[r["doc_id"]][1]) <= 3
        clean = decontamination.drop_overlapping(docs, benchmark, block_bytes=block_bytes)
        assert clean.columns == docs.columns
        assert sorted(r["doc_id"] for r in clean.collect()) == sorted({*range(60), 100, 101, 102} - set(planted))


def test_items_that_share_an_id_or_have_none(spark):
    first, second, third = (" ".join(prose(20)) for _ in range(3))
    docs = spark.createDataFrame([(1, first), (None, second), (None, third), (1, " ".join(prose(90)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, first), (7, second), (7, second), (None, third)], "item_id long, text string")
    rows = decontamination.find_overlaps(docs, benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(str, map(tuple, rows))) == ["(1, 7)", "(None, 7)", "(None, None)"]
    assert decontamination.drop_overlapping(docs, benchmark).count() == 1


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_overlaps(docs.limit(0), benchmark).count() == 0


def test_items_of_a_few_words_are_skipped_and_reported(spark):
    docs = spark.createDataFrame([(1, "Yes, that is a clean text."), (2, "so what is the answer then")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "What is the answer?"), (3, None)], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.drop_overlapping(docs, benchmark).collect()] == [1]
    assert {r["item_id"] for r in decontamination.skipped_items(benchmark).collect()} == {1, 3}
