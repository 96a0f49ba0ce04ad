import random

import corpus_pipeline

rng = random.Random(5)


def prose(n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def test_stages_keep_rows_with_null_or_repeated_ids(spark):
    texts = [prose(80) for _ in range(6)]
    shared = prose(60)
    rows = [(None, texts[0]), (None, texts[1]), (None, None), (4, texts[2]), (4, texts[3]), (4, texts[3]), (5, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as source", "length(text) as n_chars")
    kept = corpus_pipeline.simhash_near_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(None, texts[0]), (None, texts[1]), (None, None), (4, texts[2]), (4, texts[3])], key=str)

    rows = [(None, texts[0] + shared), (None, shared + texts[1]), (None, None), (4, texts[2]), (4, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "cast(length(text) as long) as n_chars")
    cleaned = corpus_pipeline.suffix_array_dedup(spark, docs, "")
    assert cleaned.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in cleaned.collect()), key=str)
    assert found == sorted([(None, texts[0]), (None, texts[1]), (None, None), (4, texts[2])], key=str)
