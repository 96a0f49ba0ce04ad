import pytest
from pyspark.sql import functions as F

from quarry.llm import reply_trees
from quarry.llm.reports import conversation_digests

MESSAGES = "tree long, node long, parent long, role string, text string, score double"


def read(formatted):
    rows = formatted.withColumn("turns", reply_trees.read_turns(F.col("formatted"))).withColumn(
        "loss", reply_trees.masked_text(F.col("formatted"), F.col("loss_mask"))).collect()
    return {(r["tree"], r["rank"]): ([tuple(t) for t in r["turns"]], r["loss"]) for r in rows}


def test_the_best_branches_of_a_tree(spark):
    # made-up replies: 2 and 3 answer 1, 4 answers 2; node 9 has lost its parent
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 0.2),
        (1, 4, 2, "user", "more", 5.0), (1, 4, 2, "user", "more", 5.0), (2, 9, 8, "assistant", None, None),
        (None, 1, None, None, "x", 1.0),
    ]
    found = read(reply_trees.format_conversations(spark.createDataFrame(rows, MESSAGES), per_tree=2))
    assert found == {
        (1, 1): ([("user", "q"), ("assistant", "a"), ("user", "more")], "a"),
        (1, 2): ([("user", "q"), ("assistant", "b")], "b"),
        (2, 1): ([("assistant", "")], ""),
        (None, 1): ([("", "x")], ""),
    }


def test_texts_with_marks_and_escapes_come_back(spark):
    # made-up texts that imitate the template's own marks
    texts = ["<|end|>", "\\", "<\\|x|\\>", "<|>", "|>", "<", "|", "\\\\<|assistant|>\\", "\\### Assistant: </turn> ok", "é🙂\n"]
    turns = [(i, t, role, text) for i, text in enumerate(texts) for t, role in enumerate(("user", "assistant", "a|>\\<|"))]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = read(reply_trees.format_conversations(reply_trees.from_turns(turns)))
    for i, text in enumerate(texts):
        assert found[i, 1] == ([("user", text), ("assistant", text), ("a|>\\<|", text)], text)


def test_a_long_chain_and_a_circle(spark):
    chain = [(1, n, n - 1 or None, "assistant", str(n), 0.0) for n in range(1, 100)]
    turns, loss = read(reply_trees.format_conversations(spark.createDataFrame(chain, MESSAGES)))[1, 1]
    assert [t for _, t in turns] == [str(n) for n in range(1, 100)] and loss == "".join(t for _, t in turns)
    circle = [(1, 1, 2, "user", "", 0.0), (1, 2, 1, "user", "", 0.0), (1, 3, 1, "user", "", 0.0)]
    with pytest.raises(ValueError, match="circle"):
        reply_trees.format_conversations(spark.createDataFrame(circle, MESSAGES)).collect()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(empty).count() == 0
