
import numpy as np
import pytest
import sentencepiece
import tiktoken

from quarry.llm import byte_bpe, token_counts
from quarry.llm.reports import tokenizer_file

TEXTS = [
    None, "", " ", "   ", "a", "  two  blanks ", "tab\tand\nlines\n\n  end", "▁mark ▁", "<s> not special </s>",
    "naïve Ünïcode 漢字 🙂 \x00 null", "it's we'll don't 123 4567 ...!!", "x" * 5000, "word " * 3000, "word " * 3000,
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")


def test_counts_equal_the_library_for_whole_texts(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for entries in (200_000, 20):
        found = token_counts.count_tokens(docs, path, cache_entries=entries).orderBy("doc_id").collect()
        assert [row["n_tokens"] for row in found] == [len(library.encode(t or "")) for t in TEXTS]


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, path), path).orderBy("doc_id").collect()
    for row, text in zip(found, TEXTS, strict=True):
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_a_vocabulary_must_be_complete():
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.build_model({b"a": 0})
