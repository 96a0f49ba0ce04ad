"""Ranked lexical search: the best documents for every item of a query set.

A score sums, over an item's terms, the term's weight times the document's
saturated term frequency.  Items and documents are both arranged in a hierarchy.
A node holds, for each term, the most that any member has; the product of an item
node and a document node therefore bounds the score of every pair below them.  A
pair of nodes is opened only if its bound reaches the weakest k-th score among the
node's items, so whole batches are passed over and the result stays exact.  At the
bottom a node is one item or document, and the bound is the score.

Documents are reduced to the terms that occur in the items before they are
compared.  Items are taken in blocks of bounded size, one pass over the documents
each, and every task returns k documents per item at most.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import bound_batches, utf8
from quarry.llm.counting import occurrences
from quarry.llm.storage import stored

FAN = 8  # members of a node
LEVELS = 3
BLOCK_CELLS = 4_000_000  # items times distinct terms of a block
PIECE_BYTES = 1 << 20  # of a text that is cut into terms at once
SALTS = 64
NO_ID = 2**63 - 1  # a null doc_id comes last among equal scores

# ASCII letters (in lower case), digits and everything beyond ASCII make terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a bounded piece at a time."""
    spaced, at = text.translate(TERM_BYTES), 0
    while at < len(spaced):
        end = spaced.find(b" ", at + PIECE_BYTES)
        end = len(spaced) if end < 0 else end
        yield spaced[at:end].split()
        at = end


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """doc_id, ``n`` terms of each whole text, and its ``terms`` of the vocabulary with their ``times``."""
    bound_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kinds = {"n": pa.int64(), "terms": pa.list_(pa.int32()), "times": pa.list_(pa.int32())}

    def vector(raw: bytes) -> dict:
        n, found = 0, [np.empty(0, np.int32)]
        for piece in terms(raw):
            n += len(piece)
            found.append(np.array([i for i in map(shared.value.get, piece) if i is not None], np.int32))
        ids, times = np.unique(np.concatenate(found), return_counts=True)
        return {"n": n, "terms": ids, "times": times}

    @F.arrow_udf("n long, terms array<int>, times array<int>")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array(map(vector, utf8(texts)), pa.struct(kinds.items()))

    counted = docs.select(F.col(doc_id).cast("long").alias("doc_id"), vectors.asNondeterministic()(text).alias("v"))
    return counted.select("doc_id", "v.*")


def node_maxima(node: np.ndarray, term: np.ndarray, value: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The greatest value of each node and term, by node."""
    key = node * size + term
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    best = np.maximum.reduceat(value[order], first) if len(key) else value
    return key[first] // size, key[first] % size, best


class Items:
    """The weighted terms of a block of items, as a hierarchy of coordinate maxima."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray):
        weighted = counts * weights
        # items whose most common terms agree stand together, such as those of one language
        common = np.where(counts > 0, weights, weights.max(initial=0) + 1).argsort(axis=1, kind="stable")[:, :3]
        self.order = np.lexsort(common.T[::-1])
        self.levels = [weighted[self.order]]
        for _ in range(1, LEVELS):
            starts = np.arange(0, len(self.levels[-1]), FAN)
            self.levels.append(np.maximum.reduceat(self.levels[-1], starts, axis=0))


class Search:
    """The best k documents of each item among those seen so far."""

    def __init__(self, items: Items, k: int):
        self.items, self.k = items, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in items.order]
        self.weakest = [np.ones(len(level), np.int64) for level in items.levels]  # scores start at 1

    def add(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Compare documents (``row`` numbers them from 0) with all items."""
        size = self.items.levels[0].shape[1]
        strongest = np.zeros(len(ids), np.int64)
        by_value = np.argsort(value, kind="stable")
        strongest[row[by_value]] = term[by_value]  # documents with the same leading term stand together
        order = np.argsort(strongest, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.nodes = ids[order], []
        node = place[row]
        for _ in range(LEVELS):
            node, term, value = node_maxima(node, term, value, size)
            starts = np.searchsorted(node, np.arange((node[-1] if len(node) else -1) + 2))
            self.nodes.append((starts, term, value))
            node = node // FAN
        top = LEVELS - 1
        for doc_node in range(len(self.nodes[top][0]) - 1):
            self.visit(top, doc_node, np.arange(len(self.items.levels[top])))
            for level in range(1, LEVELS):
                self.weakest[level] = np.minimum.reduceat(self.weakest[level - 1], np.arange(0, len(self.weakest[level - 1]), FAN))

    def visit(self, level: int, doc_node: int, item_nodes: np.ndarray) -> None:
        """Open the pairs of a document node and item nodes whose bound is high enough."""
        starts, term, value = self.nodes[level]
        if doc_node + 1 >= len(starts):
            return
        own = slice(starts[doc_node], starts[doc_node + 1])
        bounds = self.items.levels[level][np.ix_(item_nodes, term[own])] @ value[own]
        open_ = bounds >= self.weakest[level][item_nodes]
        item_nodes = item_nodes[open_]
        if not len(item_nodes):
            return
        if level == 0:
            for item, score in zip(item_nodes.tolist(), bounds[open_].tolist(), strict=True):
                self.offer(item, score, int(self.ids[doc_node]))
            return
        members = (item_nodes[:, None] * FAN + np.arange(FAN)).ravel()
        members = members[members < len(self.items.levels[level - 1])]
        for child in range(doc_node * FAN, doc_node * FAN + FAN):
            self.visit(level - 1, child, members)

    def offer(self, item: int, score: int, doc_id: int) -> None:
        best = self.best[item]
        if len(best) < self.k:
            heapq.heappush(best, (score, -doc_id))
        else:
            heapq.heappushpop(best, (score, -doc_id))
        if len(best) == self.k:
            self.weakest[0][item] = best[0][0]

    def found(self) -> pa.RecordBatch:
        rows = [(int(self.items.order[i]), -doc_id, score) for i, best in enumerate(self.best) for score, doc_id in best]
        item, doc_id, score = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays(list(map(pa.array, (item, doc_id, score))), names=["item", "doc_id", "score"])


def _search_block(docs: DataFrame, texts: list[dict[bytes, int]], k: int, doc_id: str, text: str) -> DataFrame:
    """item (its number in the block), doc_id and score of the best k documents of each item."""
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for item in texts for term in item))}
    vectors = stored(count_terms(docs, vocabulary, doc_id, text), "term-counts")
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = occurrences(vectors, "terms", len(vocabulary))
    weights = np.floor(1000 * np.log((2 * total.docs + 2) / (2 * held + 1))).astype(np.int64)
    counts = np.zeros((len(texts), len(vocabulary)), np.int64)
    for row, item in zip(counts, texts, strict=True):
        row[[vocabulary[term] for term in item]] = list(item.values())
    shared = docs.sparkSession.sparkContext.broadcast(Items(counts, weights))
    n_docs, n_terms = total.docs, max(total.terms, 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(shared.value, k)
        for batch in batches:
            ids, n, found, times = batch.columns
            row = np.repeat(np.arange(len(n)), found.value_lengths().to_numpy())
            term, tf = (column.flatten().to_numpy().astype(np.int64) for column in (found, times))
            length = 25 + 75 * n.to_numpy() * n_docs // n_terms
            value = 1_000_000_000 * tf // (1000 * tf + 8 * length[row])
            state.add(ids.fill_null(NO_ID).to_numpy(), row, term, value)
        yield state.found()

    matches = vectors.filter(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")
    salted = matches.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    for keys in (["item", "_salt"], ["item"]):  # the second step sees a bounded number of rows per item
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        salted = salted.withColumn("rank", place).filter(F.col("rank") <= k)
    return salted.select("item", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[dict[bytes, int]]]]:
    """Ids and term counts of the items that have terms, in blocks of bounded size."""
    ids, texts, known = [], [], set()
    for row in items.select(F.col(item_id), F.col(text)).toLocalIterator():
        counts: dict[bytes, int] = {}
        for piece in terms((row[1] or "").encode()):
            for term in piece:
                counts[term] = counts.get(term, 0) + 1
        if not counts:
            continue
        if texts and (len(texts) + 1) * len(known | counts.keys()) > BLOCK_CELLS:
            yield ids, texts
            ids, texts, known = [], [], set()
        ids.append(row[0])
        texts.append(counts)
        known |= counts.keys()
    if texts:
        yield ids, texts


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id",
           text: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents of each item.

    Scores are whole numbers above 0; equal ones go by doc_id, null last.  Each row
    of ``items`` is an item of its own, also where ids repeat, and each row of
    ``docs`` a document.  Rows whose text is null or has no terms match nothing.
    """
    spark, parts = docs.sparkSession, []
    kind = items.schema[item_id].dataType.simpleString()
    for ids, texts in _blocks(items, item_id, text):
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {kind}")
        parts.append(_search_block(docs, texts, k, doc_id, text).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    nothing = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, parts) if parts else nothing
