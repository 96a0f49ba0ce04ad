import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from quarry.llm import cross_tokenizer
from quarry.llm.reports import tokenizer_file
from quarry.llm.storage import stored

TEXTS = [
    None, "", " ", "   ", "a", "  two  blanks ", "tab\tand\nlines\n\n  end", "▁mark ▁", "<s> not <|endoftext|> special </s>",
    "naïve Ünïcode 漢字 🙂 \x00 null", "it's we'll don't 123 4567 ...!!", "x" * 5000, "a" + " " * 100_000 + "b",
    "word " * 3000, "word " * 3000,
]
FILES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pair():
    return cross_tokenizer.TokenizerPair(*map(tokenizer_file, FILES))


def brute_groups(first, second, pieces, tokens, text):
    """The groups from the end offsets that both sides have."""
    a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
    if b"".join(tokens[i] for i in a) != (" " + text).encode() or b"".join(pieces[i] for i in b) != (" " + text).encode():
        return []
    ends_a = {end: i for i, end in enumerate(np.cumsum([len(tokens[i]) for i in a]).tolist(), 1)}
    ends_b = {end: i for i, end in enumerate(np.cumsum([len(pieces[i]) for i in b]).tolist(), 1)}
    cuts = [(ends_a[end], ends_b[end]) for end in sorted(ends_a.keys() & ends_b.keys())]
    return [(a[i:x], b[j:y]) for (i, j), (x, y) in zip([(0, 0), *cuts], cuts, strict=False)]


def test_groups_and_link_counts_equal_brute_force(spark, pair):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_best int")
    aligned = stored(pair.align(docs).select("doc_id", "n_best", "aligned.*"), "aligned")
    rows = pair.score_links(aligned).orderBy("doc_id").collect()

    first = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    tokens = sorted(pair.ranks, key=pair.ranks.get)
    pieces = cross_tokenizer.piece_tokens(second)
    groups = [brute_groups(first, second, pieces, tokens, t or "") for t in TEXTS]
    counts = Counter((a[-1], b[-1]) for text in groups for a, b in text)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for row, expected in zip(rows, groups, strict=True):
        links = [(a[-1], b[-1]) for a, b in expected]
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in expected)
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in expected), sum(len(b) for _, b in expected))
        assert (row["n_groups"], row["n_links"]) == (len(links), len(links))
        assert row["n_best"] == sum(counts[link] == highest[link[1]] for link in links)
        assert row["count_sum"] == sum(counts[link] for link in links)


def test_stretches_of_any_length_between_irregular_groups():
    rng = random.Random(1)
    for _ in range(300):
        common = np.cumsum([rng.randint(2, 5) for _ in range(rng.choice([1, 7, 8, 9, 40]))])
        a, b = (sorted({*common.tolist(), *(int(c) - 1 for c in common if rng.random() < 0.1)}) for _ in range(2))
        inner_a, inner_b = cross_tokenizer.inner_tokens(np.array(a, np.int64), np.array(b, np.int64))
        both = set(a) & set(b)
        assert inner_a == [i for i, end in enumerate(a) if end not in both]
        assert inner_b == [i for i, end in enumerate(b) if end not in both]


def test_empty_table(spark, pair):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pair.score_links(pair.align(docs).select("doc_id", "aligned.*")).count() == 0
