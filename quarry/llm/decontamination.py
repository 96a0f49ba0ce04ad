"""Documents that hold passages of a benchmark, found by spaced seeds.

A seed is a fixed mask over neighbouring words: only the words at its marked
places are hashed, so a passage still hits when a word between them was
changed.  Seeds of the benchmark are looked up in every document; around
each hit the two texts are compared word by word, and an overlap counts if it
is long enough and few of its words differ.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import bound_batches, strings
from quarry.llm.storage import stored

# Marked places within 12 words; any two changed words leave one mask unharmed
# at some position of a passage of 20 words.
MASKS = ("111010010111", "110110101011", "101101110101", "111001101101")
WORD = re.compile(r"\w+")
WORDS_AT_ONCE = 200_000
BLOCK_BYTES = 4_000_000  # benchmark text whose seeds a worker holds at a time
SHORTEST_ITEM = 4  # words; fewer are found in clean texts by chance


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


class Seeds:
    """The benchmark's words, numbered, and its seeds by mask: sorted hashes,
    and for each the item and the word that it starts at."""

    def __init__(self, items: list[tuple[int | None, str]], masks: tuple[str, ...]):
        self.ids = [item for item, _ in items]
        split = [words(text) for _, text in items]
        vocabulary = sorted(set(chain.from_iterable(split)))
        self.numbers = {word: number for number, word in enumerate(vocabulary, 1)}
        self.items = [np.fromiter(map(self.numbers.get, found), np.int32) for found in split]
        found = defaultdict(list)
        for item, numbers in enumerate(self.items):
            fitting = [m for m in masks if len(m) <= len(numbers)] or ["1" * len(numbers)] * bool(len(numbers))
            for mask in dict.fromkeys(fitting):
                marked = tuple(i for i, bit in enumerate(mask) if bit == "1")
                at, hashes = seed_hashes(numbers, marked)
                found[marked].append((hashes, np.full(len(at), item, np.int32), at.astype(np.int32)))
        self.seeds = {}
        for marked, parts in found.items():
            hashes, which, starts = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.seeds[marked] = hashes[order], which[order], starts[order]


def seed_hashes(numbers: np.ndarray, marked: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Where all marked words are known (not 0), and their hashes there."""
    n = len(numbers) - marked[-1]
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(numbers[:n])
    for place in marked[1:]:
        at = at[numbers[at + place] != 0]
    total = np.zeros(len(at), np.uint64)
    for place in marked:
        total = (total ^ numbers[at + place].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return at, total


def best_overlap(a: np.ndarray, b: np.ndarray, penalty: float) -> tuple[int, int, int]:
    """Start, length and equal words of the stretch in which equal words
    outweigh different ones most; a different word costs ``penalty``."""
    total = np.concatenate([[0.0], np.where(a == b, 1.0, -penalty).cumsum()])
    lowest = np.minimum.accumulate(total)
    end = int((total - lowest).argmax())
    start = int(np.flatnonzero(total[: end + 1] == lowest[end])[-1])
    return start, end - start, int((a[start:end] == b[start:end]).sum())


def overlaps(texts: list[str], seeds: Seeds, least_words: int, penalty: float) -> list[list[dict]]:
    """For each text, its longest verified overlap with each benchmark item."""
    number = seeds.numbers.get
    split = [np.fromiter((number(w, 0) for w in words(text)), np.int32) for text in texts]
    ends = np.cumsum([len(x) for x in split])
    numbers = np.concatenate(split)
    tried, best = set(), [{} for _ in texts]
    for marked, (keys, which, starts) in seeds.seeds.items():
        at, hashes = seed_hashes(numbers, marked)
        low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
        hit = low < high
        for position, first, last in zip(at[hit].tolist(), low[hit].tolist(), high[hit].tolist(), strict=True):
            doc = int(np.searchsorted(ends, position, side="right"))
            for item, start in zip(which[first:last].tolist(), starts[first:last].tolist(), strict=True):
                shift = position - int(ends[doc] - len(split[doc])) - start  # where the item would begin in the text
                if (doc, item, shift) in tried:
                    continue
                tried.add((doc, item, shift))
                other, text = seeds.items[item], split[doc]
                low, high = max(0, -shift), min(len(other), len(text) - shift)
                begin, length, equal = best_overlap(other[low:high], text[low + shift : high + shift], penalty)
                if equal >= min(least_words, len(other)) and equal > best[doc].get(item, (0,))[0]:
                    best[doc][item] = equal, low + shift + begin, length
    return [
        [{"item_id": seeds.ids[item], "first_word": first, "n_words": length, "n_equal": equal}
         for item, (equal, first, length) in sorted(found.items())]
        for found in best
    ]


def item_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"(?U)\w+")), F.lit(0))


def skipped_items(benchmark: DataFrame) -> DataFrame:
    """The benchmark items that are too short to be looked for."""
    return benchmark.filter(item_words() < SHORTEST_ITEM)


def benchmark_blocks(benchmark: DataFrame, masks: tuple[str, ...], block_bytes: int) -> Iterator[Broadcast]:
    """The seeds of the benchmark, sent to the tasks about ``block_bytes`` of text
    at a time.  Items of fewer than ``SHORTEST_ITEM`` words are left out."""
    benchmark = benchmark.select("item_id", "text").filter(item_words() >= SHORTEST_ITEM)
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, ceil(total / block_bytes))
    for block in range(n_blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).distinct().collect()
        items = sorted(((row["item_id"], row["text"]) for row in rows), key=lambda item: (item[0] is None, *item))
        yield benchmark.sparkSession.sparkContext.broadcast(Seeds(items, masks))


def overlaps_column(text: Column, shared: Broadcast, least_words: int, penalty: float) -> Column:
    """The overlaps of each text with one block of the benchmark."""

    @F.arrow_udf("array<struct<item_id long, first_word long, n_words long, n_equal long>>")
    def found(texts: pa.Array) -> pa.Array:
        result, group, size = [], [], 0
        for one in strings(texts):
            group.append(one)
            size += len(one) // 5
            if size > WORDS_AT_ONCE:
                result += overlaps(group, shared.value, least_words, penalty)
                group, size = [], 0
        result += overlaps(group, shared.value, least_words, penalty) if group else []
        fields = [(name, pa.int64()) for name in ("item_id", "first_word", "n_words", "n_equal")]
        return pa.array(result, pa.list_(pa.struct(fields)))

    return found(text)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least_words: int = 12,
    penalty: float = 2.0,
    masks: tuple[str, ...] = MASKS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Rows (key, item_id, first_word, n_words, n_equal): each document's
    longest overlap with each benchmark item that it holds a passage of.

    Words are compared in lower case, punctuation aside.  An overlap needs
    ``least_words`` equal words (a shorter item: all of its words), and each
    differing word costs ``penalty`` equal ones.  Items that ``skipped_items``
    names are not looked for.  Null and empty texts hold nothing; repeated rows are each reported, and so are different texts that
    share an item_id.  Every block of the benchmark meets all documents."""
    bound_batches(docs)
    blocks = benchmark_blocks(benchmark, masks, block_bytes)
    found = (overlaps_column(F.col(text), shared, least_words, penalty) for shared in blocks)
    return reduce(DataFrame.union, (docs.select(key, F.explode(column).alias("o")).select(key, "o.*") for column in found))


def drop_overlapping(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    least_words: int = 12,
    penalty: float = 2.0,
    masks: tuple[str, ...] = MASKS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents in which ``find_overlaps`` finds nothing, all columns and
    repeated rows included.  Each is judged by its own text, so keys may be
    null or repeated.  What one block of the benchmark leaves is stored before
    the next, so that a worker holds the seeds of one block only."""
    bound_batches(docs)
    for number, shared in enumerate(benchmark_blocks(benchmark, masks, block_bytes)):
        docs = stored(docs, "without-overlaps") if number else docs
        docs = docs.filter(F.size(overlaps_column(F.col(text), shared, least_words, penalty)) == 0)
    return docs
