"""Quality rules: boosted trees over statistics of each document.

The statistics are taken in one pass over each whole text.  The trees are
fitted on the driver from a bounded sample of labelled documents, with
chosen features held monotonic (more repeated lines never raise a score), and
flattened into node arrays, so that a task scores a whole batch with a few
array look-ups per tree level.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import bound_batches, utf8

SYMBOLS = b"#*$%&|<>"
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_digits", "n_stops", "n_distinct_words",
]
NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
NOT_CAPITALS = bytes(set(range(256)) - set(range(65, 91)))
NOT_DIGITS = bytes(set(range(256)) - set(range(48, 58)))
NOT_STOPS = bytes(set(range(256)) - set(b".!?"))
IN_CHARACTER = bytes(range(0x80, 0xC0))  # bytes after the first of a character

# Each feature and its direction: -1 if more of it may only lower a score.
FEATURES = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "duplicate_lines": -1, "repeated_words": -1,
    "words_per_line": 0, "capitals": -1, "digits": 0, "stops_per_word": 0, "distinct_words": 0,
}


def text_counts(text: bytes) -> tuple[int, ...]:
    """The COUNTS of one text; words are cut at ASCII white space.

    Repeated words lie in a window of three words that the text holds twice
    or more, the first included; a duplicate line has a word and equals an
    earlier line."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        twice = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift : shift + len(windows)] |= twice
        repeated = int(covered.sum())
    return (
        len(words),
        len(b"".join(words).translate(None, IN_CHARACTER)),
        len(text.translate(None, NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(text.translate(None, NOT_CAPITALS)),
        len(text.translate(None, NOT_DIGITS)),
        len(text.translate(None, NOT_STOPS)),
        len(set(words)),
    )


def with_counts(docs: DataFrame, text: str = "text", output: str = "counts") -> DataFrame:
    """Add ``output``, a struct of the COUNTS of each whole text (null: empty)."""
    bound_batches(docs)

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        table = np.array([text_counts(x) for x in utf8(texts)], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T], names=COUNTS)

    return docs.withColumn(output, counts(text))


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES as columns, from COUNTS as columns."""
    words, chars, symbols, duplicates, repeated, lines, capitals, digits, stops, distinct = counts.astype(float).T
    some_words, some_chars, some_lines = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.column_stack([
        np.log1p(words), chars / some_words, symbols / some_words, duplicates / some_lines, repeated / some_words,
        words / some_lines, capitals / some_chars, digits / some_chars, stops / some_words, distinct / some_words,
    ])


@dataclass
class Trees:
    """Complete binary trees as arrays: row t, column i is node i of tree t,
    whose children are nodes 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each row of features."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    directions: list[int],
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
) -> Trees:
    """Boosted trees for the log-odds of ``y``, monotonic as ``directions`` say.

    A split on a monotonic feature must order its children's values, and
    what lies below each child stays on its side of their middle.  Labels of
    one kind only, or none, give a model without splits."""
    inner = 2**depth - 1
    rate_of_good = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.999
    base = float(np.log(rate_of_good / (1 - rate_of_good)))
    feature, threshold = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, inner + 1))
    trees = Trees(feature, threshold, value, base)
    if len(np.unique(y)) < 2:
        return trees
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = [np.searchsorted(edge, column, side="left") for edge, column in zip(edges, x.T, strict=True)]
    score = np.full(len(y), base)
    for t in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = y - chance, chance * (1 - chance)
        nodes = {0: (np.arange(len(y)), -np.inf, np.inf)}
        for i in range(inner):
            rows, low, high = nodes[i]
            best = (1e-6, None, None, 0.0)
            total = slope[rows].sum() ** 2 / (curve[rows].sum() + penalty)
            for f, edge in enumerate(edges):
                if not len(edge) or not len(rows):
                    continue
                g = np.bincount(binned[f][rows], slope[rows], len(edge) + 1).cumsum()
                h = np.bincount(binned[f][rows], curve[rows], len(edge) + 1).cumsum()
                left, right = g[:-1] / (h[:-1] + penalty), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + penalty)
                gain = left * g[:-1] + right * (g[-1] - g[:-1]) - total
                gain[(h[:-1] < 1) | (h[-1] - h[:-1] < 1) | (directions[f] * (right - left) < 0)] = -np.inf
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], f, k, (np.clip(left[k], low, high) + np.clip(right[k], low, high)) / 2)
            _, f, k, middle = best
            if f is None:  # all rows go left, and keep the node's bounds
                nodes[2 * i + 1], nodes[2 * i + 2] = (rows, low, high), (rows[:0], low, high)
                continue
            feature[t, i], threshold[t, i] = f, edges[f][k]
            goes_right = binned[f][rows] > k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high),) * 2}
            for side, (a, b) in enumerate(bounds[directions[f]]):
                nodes[2 * i + 1 + side] = (rows[goes_right == side], a, b)
        for leaf in range(inner + 1):
            rows, low, high = nodes[inner + leaf]
            value[t, leaf] = rate * np.clip(slope[rows].sum() / (curve[rows].sum() + penalty), low, high)
            score[rows] += value[t, leaf]
    return trees


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample_rows: int = 20_000) -> Trees:
    """Fit the trees on at most ``sample_rows`` labelled documents, those whose
    keys hash lowest; rows without a label or a document are left out, and so are
    keys with labels of both kinds.  Of documents that share a key, that with the
    lowest counts stands for all."""
    agreed = labels.filter(F.col("quality").isin(0, 1)).dropna(subset=[key]).groupBy(key).agg(
        F.min("quality").alias("_quality"), F.max("quality").alias("_highest"))
    sample = agreed.filter("_quality = _highest").drop("_highest").orderBy(F.xxhash64(key), key).limit(sample_rows)
    joined = with_counts(docs.select(key, "text").join(F.broadcast(sample), key))
    rows = joined.groupBy(key, "_quality").agg(F.min("counts").alias("counts")).select("_quality", "counts.*").toPandas()
    rows = rows.sort_values(list(rows.columns), kind="stable")
    x = features(rows[COUNTS].to_numpy(np.int64).reshape(-1, len(COUNTS)))
    return fit_trees(x, rows["_quality"].to_numpy(float), list(FEATURES.values()))


def judge(docs: DataFrame, trees: Trees, text: str = "text", least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Add the COUNTS, ``base_failed`` (too short, or mostly repeated) and
    ``kept``: not failed, and the trees give good quality at least even odds.

    Null and empty texts have no words and fail.  Existing columns of these
    names are replaced; repeated rows are judged alike."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("boolean")
    def good(*counts: pa.Array) -> pa.Array:
        table = np.column_stack([column.to_numpy(zero_copy_only=False) for column in counts])
        return pa.array(shared.value.scores(features(table)) >= 0)

    counted = with_counts(docs, text, "_counts")
    named = counted.withColumns({name: F.col(f"_counts.{name}") for name in COUNTS}).drop("_counts")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return named.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good(*COUNTS))
