"""Scores of texts under an interpolated modified Kneser-Ney n-gram model.

Words are 64-bit hashes.  Tasks count the n-grams of their texts and send them,
packed, to the shard of their context (the top bits of its hash).  There they are
merged, and tell how many words were seen before each shorter n-gram; these are
dealt out in turn, down to word pairs.  Each shard is stored as files of sorted
hash arrays, for n-grams, contexts and words.  Scoring tasks map these files into
memory, so that all workers of a machine share one copy and read only the
pages they need.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import bound_batches, utf8
from quarry.llm.storage import CLEANUP
from quarry.session import fresh_dir, remove_dirs

BEGIN, END = (xxhash.xxh3_64_intdigest(mark) for mark in (b" ", b"\n"))  # no word holds white space
TOKENS_AT_ONCE = 2_000_000
PREFIX = np.uint64(0xFFFF << 48)  # a pair's hash begins as its first word's
MIX = np.uint64(0x9E3779B97F4A7C15)
# What is kept of a word: its count, the words seen before it, its count as a first
# word, and how many words followed it once, twice, 3 times, 4 times and more.
WORD_COUNTS = 8
# Of a longer context: its count, and how many words followed it once, twice and more.
CONTEXT_COUNTS = 4


def token_hashes(text: bytes) -> np.ndarray:
    """The words of a text, A-Z lower-cased, and one end."""
    words = text.lower().split()
    return np.fromiter(chain(map(xxhash.xxh3_64_intdigest, words), [END]), np.uint64, len(words) + 1)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(3) ^ second) * MIX
    mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
    return (first & PREFIX) | (mixed >> np.uint64(16))


def context_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each column of words; that of a single word is the word."""
    mixed = words[0]
    for word in words[1:]:
        mixed = (mixed * np.uint64(3) ^ word) * MIX
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of 8- and 4-byte numbers, their sizes first."""
    sizes = np.array([len(arrays), *(a.nbytes for a in arrays)], np.int64)
    return b"".join([sizes.tobytes(), *(a.tobytes() + bytes(-a.nbytes % 8) for a in arrays)])


def unpack(content, *kinds: type) -> list[np.ndarray]:
    sizes, at, arrays = np.frombuffer(content, np.int64, len(kinds) + 1)[1:].tolist(), 8 * (len(kinds) + 1), []
    for size, kind in zip(sizes, kinds, strict=True):
        arrays.append(np.frombuffer(content, kind, size // np.dtype(kind).itemsize, at))
        at += size + -size % 8
    return arrays


def _by_shard(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The slice of sorted hashes that belongs to each shard."""
    edges = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    for shard, (low, high) in enumerate(zip([0, *edges], [*edges, len(hashes)], strict=True)):
        if low < high:
            yield shard, slice(low, high)


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, a place of each, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    return keys[order][first], order[first], np.add.reduceat(values[order], first, axis=0)


def _planes(numbers: np.ndarray) -> np.ndarray:
    """The lowest bytes of all numbers, then the next ones: small numbers compress well so."""
    return numbers.astype(np.uint32).ravel().view(np.uint8).reshape(-1, 4).T.ravel()


def _from_planes(planes: np.ndarray) -> np.ndarray:
    return planes.reshape(4, -1).T.ravel().view(np.uint32).astype(np.int64)


def _pack_grams(words: np.ndarray, grams: np.ndarray, seen: np.ndarray, times: np.ndarray, ends: list[int]) -> bytes:
    """N-grams (a row for each place, a column for each n-gram, as places in ``words``)
    in parts that end at ``ends``.  The parts share one vocabulary, as its hashes take most
    of the room: frequent words first, and as steps between the sorted hashes of words about
    as frequent.  Each part is sorted, with steps for the first words."""
    uses = np.bincount(grams.ravel(), minlength=len(words))
    used = np.flatnonzero(uses)
    common = used[np.lexsort((words[used], -np.frexp(uses[used])[1]))]
    rank = np.zeros(len(words), np.int64)
    rank[common] = np.arange(len(common))
    grams, parts = rank[grams], []
    for low, high in zip([0, *ends], ends, strict=False):
        order = low + np.argsort(grams[0, low:high] * len(words) + grams[1, low:high])
        first, *others = grams[:, order]
        arrays = (np.diff(first, prepend=0), *others, seen[order], (times - seen)[order])
        parts.append(np.frombuffer(zstandard.compress(pack(*map(_planes, arrays)), 3), np.uint8))
    steps = np.diff(words[common], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.ravel()
    return pack(np.frombuffer(zstandard.compress(steps.tobytes(), 3), np.uint8), *parts)


def _unpack_part(blob: bytes, n: int, part: int, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    steps, *packed = unpack(blob, *[np.uint8] * (parts + 1))
    steps = np.frombuffer(zstandard.decompress(steps), np.uint8).reshape(8, -1)
    words = np.cumsum(steps.T.copy().view(np.uint64).ravel(), dtype=np.uint64)
    first, *others, seen, more = map(_from_planes, unpack(zstandard.decompress(packed[part]), *[np.uint8] * (n + 2)))
    return words, np.stack([np.cumsum(first), *others]), seen, seen + more


def _coded(rows: np.ndarray, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in a byte each: the 255 most frequent ones and then all others, a code for each
    row (255: one of the others), and where these others are."""
    places = np.zeros(len(rows), np.int64)
    for column in rows.T:  # ranks of the columns so far, which are fewer than the rows
        _, one, places, uses = np.unique(
            places * (column.max() + 1) + column, return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(-uses)[:255]
    codes = np.full(len(one), 255, np.uint8)
    codes[common] = np.arange(len(common))
    codes = codes[places]
    others = np.flatnonzero(codes == 255)
    return np.concatenate([rows[one[common]], rows[others]]).astype(kind).ravel(), codes, others.astype(np.uint32)


def _decoded(rows: np.ndarray, codes: np.ndarray, others: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The rows at some places."""
    place = codes[at].astype(np.int64)
    rare = place == 255
    place[rare] += np.searchsorted(others, at[rare])
    return rows[place]


def _short_keys(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A bucket of ``bits`` bits and 32 bits more, from the 48 lowest of each hash."""
    return hashes << np.uint64(16) >> np.uint64(32 - bits)


def _pack_short(hashes: np.ndarray, rows: np.ndarray) -> bytes:
    """A table of n-grams with half of the bytes for its keys: where each bucket of hashes
    starts, and 32 sorted bits of each hash.  About 16 share a bucket, so that an unknown
    n-gram is taken for a known one in about one of 10 ** 8 look-ups."""
    bits = min(16, (len(hashes) // 16).bit_length())
    keys = _short_keys(hashes, bits)
    order = np.argsort(keys)
    starts = np.searchsorted(keys[order], np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
    return pack(hashes[:1], starts.astype(np.uint32), keys[order].astype(np.uint32), *_coded(rows[order], np.uint32))


def _find_short(starts: np.ndarray, keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each hash in such a table, and whether it is there."""
    wanted = _short_keys(hashes, (len(starts) - 1).bit_length() - 1)
    bucket, wanted = (wanted >> np.uint64(32)).astype(np.int64), wanted.astype(np.uint32)
    low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    high = end
    for _ in range(int((high - low).max()).bit_length()):
        middle = (low + high) // 2
        below = (low < high) & (keys[np.minimum(middle, len(keys) - 1)] < wanted)
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    at = np.minimum(low, len(keys) - 1)
    return at, (low < end) & (keys[at] == wanted)


def _deal_grams(words: np.ndarray, grams: np.ndarray, seen: np.ndarray, times: np.ndarray, bits: int) -> pa.RecordBatch:
    """N-grams packed by the shard of their context, those of neighbouring shards in one row."""
    shard = (context_hashes(words[grams[:-1]]) >> np.uint64(64 - bits)).astype(np.uint16)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange((1 << bits) + 1)).tolist()
    groups, blobs = [], []
    for group in range(0, 1 << bits, together(bits)):
        low, *ends = edges[group : group + together(bits) + 1]
        if low < ends[-1]:
            part = order[low : ends[-1]]
            groups.append(group)
            blobs.append(_pack_grams(words, grams[:, part], seen[part], times[part], [end - low for end in ends]))
    return pa.RecordBatch.from_pydict({"shard": pa.array(groups, pa.int32()), "packed": pa.array(blobs, pa.binary())})


def together(bits: int) -> int:
    """How many of 2 ** ``bits`` shards travel in one row."""
    return 1 << min(bits, 2)


def _windows(tokens: np.ndarray, begin: int, n: int) -> np.ndarray:
    """The n-gram that ends at each token, one a column; texts begin with n - 1 marks."""
    inside = np.flatnonzero(tokens[n - 1 :] != begin)
    return np.stack([tokens[inside + i] for i in range(n)])


def _joined(texts: list[np.ndarray], n: int) -> np.ndarray:
    marks = np.full(n - 1, BEGIN, np.uint64)
    return np.concatenate([part for text in texts for part in (marks, text)])


def _count_grams(n: int, bits: int):
    """Each task's n-grams, counted and packed by shard."""

    def packed(texts: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(_joined(texts, n), return_inverse=True)
        grams = _windows(tokens.astype(np.int32), int(np.searchsorted(words, np.uint64(BEGIN))), n)
        _, one, counts = np.unique(context_hashes(words[grams]), return_index=True, return_counts=True)
        return _deal_grams(words, grams[:, one], counts, counts, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0
        for batch in batches:
            for text in utf8(batch.column(0)):
                texts.append(token_hashes(text))
                size += len(texts[-1])
                if size >= TOKENS_AT_ONCE:
                    yield packed(texts)
                    texts, size = [], 0
        if texts:
            yield packed(texts)

    return count


def _rows_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    rows = ((shard.as_py(), blob.as_py()) for batch in batches for shard, blob in zip(*batch.columns, strict=True))
    for _, group in groupby(rows, key=lambda row: row[0]):
        yield [blob for _, blob in group]


def _grams_by_shard(blobs: list[bytes], n: int, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The n-grams of each of some neighbouring shards as columns of words, with their counts."""
    for part in range(parts):
        grams, seen, times = [], [], []
        for blob in blobs:
            words, places, *counts = _unpack_part(blob, n, part, parts)
            grams.append(words[places])
            seen.append(counts[0])
            times.append(counts[1])
        if any(map(len, seen)):
            yield np.concatenate(grams, axis=1), np.concatenate(seen), np.concatenate(times)


def _files_batch(files: dict[str, bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"value": pa.array(files.values(), pa.binary()), "kind": list(files)})


def _merge_grams(n: int, bits: int):
    """For each shard the files of its n-grams and their contexts, and how many n-grams have
    counts 1 to 4; for neighbouring shards together, the shorter n-grams with the number of
    words seen before them."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blobs in _rows_by_shard(batches):
            shorter, told_of = [], []
            for grams, seen, times in _grams_by_shard(blobs, n, together(bits)):
                context = context_hashes(grams[:-1])
                keys, one, counts = _sum_by(pair_hashes(context, grams[-1]), np.column_stack([seen, times]))
                context, grams, seen = context[one], grams[:, one], counts[:, 0]
                follows = np.zeros((len(keys), CONTEXT_COUNTS), np.int64)
                follows[:, 0] = seen
                follows[np.arange(len(keys)), np.minimum(seen, 3)] = 1
                contexts, _, told = _sum_by(context, follows)
                yield _files_batch({
                    f"grams{n}": _pack_short(keys, seen[:, None]),
                    f"contexts{n}": _pack_short(contexts, told),
                    f"sums{n}": np.bincount(np.minimum(seen, 5), minlength=6)[1:5].astype(np.int64).tobytes(),
                })
                _, one, lower = _sum_by(context_hashes(grams[1:]), np.column_stack([np.ones_like(seen), counts[:, 1]]))
                shorter.append(grams[1:, one])
                told_of.append(lower)
            grams = np.concatenate(shorter, axis=1)
            _, one, lower = _sum_by(context_hashes(grams), np.concatenate(told_of))
            words, places = np.unique(grams[:, one], return_inverse=True)
            packed = _pack_grams(words, places.reshape(n - 1, -1), lower[:, 0], lower[:, 1], [len(one)])
            yield _files_batch({f"lower{n}": packed})

    return merge


def _deal_lower(n: int, bits: int):
    """The n-grams that one shard of longer ones told of, dealt out to their own shards."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield _deal_grams(*_unpack_part(content.as_py(), n, 0, 1), bits)

    return deal


def _merge_pairs(bits: int):
    """For each shard its pairs file, and what its pairs tell of all words."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (shard for blobs in _rows_by_shard(batches) for shard in _grams_by_shard(blobs, 2, together(bits)))
        for (first, second), seen, times in shards:
            pairs, one, sums = _sum_by(pair_hashes(first, second), np.column_stack([seen, times]))
            first, second, counts, times = first[one], second[one], sums[:, 0], sums[:, 1]
            follows = np.zeros((len(pairs), WORD_COUNTS), np.int64)
            follows[:, 2] = counts
            follows[np.arange(len(pairs)), 2 + np.minimum(counts, 5)] = 1
            words, _, told = _sum_by(first, follows)
            seconds, _, before = _sum_by(second, np.column_stack([times, np.ones_like(times)]))
            told = np.concatenate([told, np.pad(before, ((0, 0), (0, WORD_COUNTS - 2)))])
            words, _, told = _sum_by(np.concatenate([words, seconds]), told)
            yield _files_batch({
                "pairs": _pack_short(pairs, counts[:, None]),
                "told": zstandard.compress(pack(words, told.astype(np.uint32)), 1),
            })

    return merge


def _deal_told(bits: int):
    """What one shard told of all words, dealt out to the shards of these words."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                words, told = unpack(zstandard.decompress(content.as_py()[:-1]), np.uint64, np.uint32)
                told, shards, blobs = told.reshape(-1, WORD_COUNTS), [], []
                for shard, part in _by_shard(words, bits):
                    shards.append(shard)
                    blobs.append(zstandard.compress(pack(words[part], told[part]), 1))
                yield pa.RecordBatch.from_pydict({"shard": pa.array(shards, pa.int32()), "packed": pa.array(blobs, pa.binary())})

    return deal


def _merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for blobs in _rows_by_shard(batches):
        parts = [unpack(zstandard.decompress(blob), np.uint64, np.uint32) for blob in blobs]
        told = np.concatenate([told.reshape(-1, WORD_COUNTS) for _, told in parts]).astype(np.int64)
        words, _, told = _sum_by(np.concatenate([words for words, _ in parts]), told)
        file = pack(words, *_coded(told, np.int64))
        yield pa.RecordBatch.from_pydict({"value": pa.array([file], pa.binary())})


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a shard's words: tokens, distinct words, pairs, and how many
    pairs and words (by words seen before them) have counts 1 to 4."""
    for batch in batches:
        for content in batch["content"]:
            words, told, *coded = unpack(content.as_py(), np.uint64, np.int64, np.uint8, np.uint32)
            told = _decoded(told.reshape(-1, WORD_COUNTS), *coded, np.arange(len(words)))
            before = np.bincount(np.minimum(told[:, 1], 5), minlength=6)[1:5]
            row = [told[:, 0].sum(), (told[:, 0] > 0).sum(), told[:, 1].sum(), *told[:, 3:7].sum(axis=0), *before]
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in row], names=[f"t{i}" for i in range(11)])


def discounts(counts: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many
    things were counted once, twice, 3 and 4 times; 0.5, 1 and 1.5 where these are
    too few to tell."""
    once, twice, thrice, four = counts
    plain = np.array([0, 0.5, 1.0, 1.5])
    if not all(counts):
        return plain
    y = once / (once + 2 * twice)
    found = np.array([0, 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice])
    return np.where((found[1:] > 0).all() & (found <= [0, 1, 2, 3]).all(), found, plain)


@dataclass
class Model:
    """Where a model's files are, and the sums over all of them."""

    folder: str
    bits: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float  # the share of the word probabilities that goes to all words alike
    longer_discounts: tuple[np.ndarray, ...] = ()  # of n-grams of 3 words, 4 words and so on

    @property
    def order(self) -> int:
        return 2 + len(self.longer_discounts)

    def local(self, kind: str) -> str:
        if self.folder.startswith("file:"):
            return "/" + self.folder[5:].lstrip("/") + "/" + kind
        if "://" not in self.folder:
            return f"{self.folder}/{kind}"
        return SparkFiles.get(f"{os.path.basename(self.folder)}/{kind}")


class Files:
    """The sorted arrays of a model, mapped into memory."""

    def __init__(self, model: Model):
        self.model = model
        short = np.uint32, np.uint32, np.uint32, np.uint8, np.uint32
        self.pairs = self._open(model.local("kind=pairs"), *short) if model.folder else {}
        self.words = self._open(model.local("words"), np.int64, np.uint8, np.uint32) if model.folder else {}
        self.longer = [
            [self._open(model.local(f"kind={kind}{n}"), *short) for kind in ("grams", "contexts")] for n in range(3, model.order + 1)
        ]

    def _open(self, folder: str, *kinds: type) -> dict[int, list[np.ndarray]]:
        names = [name for name in os.listdir(folder) if name.startswith("part-")]
        files = [np.memmap(f"{folder}/{name}", np.uint8, "r") for name in names if os.path.getsize(f"{folder}/{name}")]
        arrays = [unpack(file, np.uint64, *kinds) for file in files]
        return {int(a[0][0]) >> (64 - self.model.bits): a for a in arrays}

    def look_up(self, files: dict, queries: np.ndarray, width: int) -> np.ndarray:
        """The stored row of each query; zeros for unknown ones."""
        wanted, places = np.unique(queries, return_inverse=True)
        found = np.zeros((len(wanted), width), np.int64)
        for shard, part in _by_shard(wanted, self.model.bits):
            if shard in files:
                *starts, keys, rows, codes, others = files[shard]
                if starts:
                    at, known = _find_short(starts[1], keys, wanted[part])
                else:
                    at = np.minimum(np.searchsorted(keys, wanted[part]), len(keys) - 1)
                    known = keys[at] == wanted[part]
                found[part][known] = _decoded(rows.reshape(-1, width), codes, others, at[known])
        return found[places]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Columns: tokens, known tokens, base score and model score of each text."""
        model, sizes = self.model, np.array([len(text) for text in texts])
        grams, starts = _windows(_joined(texts, model.order), BEGIN, model.order), np.cumsum(sizes) - sizes
        before, tokens = grams[-2:]
        told = self.look_up(self.words, np.concatenate([tokens, before]), WORD_COUNTS)
        own, first = told[: len(tokens)], told[len(tokens) :]
        pairs = self.look_up(self.pairs, pair_hashes(before, tokens), 1)[:, 0]
        seen = own[:, 1]
        chance = (seen - model.word_discounts[np.minimum(seen, 3)]) / max(1, model.pairs) + model.word_rest / (model.words + 1)
        total = np.maximum(first[:, 2], 1)
        d = model.pair_discounts
        rest = np.where(first[:, 2] > 0, (first[:, 3] * d[1] + first[:, 4] * d[2] + first[:, 5:].sum(axis=1) * d[3]) / total, 1)
        both = (pairs - d[np.minimum(pairs, 3)]) / total + rest * chance
        for n, (files, d) in enumerate(zip(self.longer, model.longer_discounts, strict=True), 3):
            context = context_hashes(grams[-n:-1])
            counts = self.look_up(files[0], pair_hashes(context, tokens), 1)[:, 0]
            first = self.look_up(files[1], context, CONTEXT_COUNTS)
            total = np.maximum(first[:, 0], 1)
            rest = np.where(first[:, 0] > 0, first[:, 1:] @ d[1:] / total, 1)
            both = (counts - d[np.minimum(counts, 3)]) / total + rest * both
        base = (own[:, 0] + 1) / (model.tokens + model.words + 1)
        columns = [own[:, 0] > 0, np.log10(base), np.log10(both)]
        return np.column_stack([sizes, *(np.add.reduceat(c.astype(float), starts) for c in columns)])


@lru_cache(maxsize=1)
def _files(folder: str, shared) -> Files:
    return Files(shared.value)


def train(docs: DataFrame, text: str = "text", shard_bytes: int = 8_000_000, order: int = 2) -> Model:
    """Count a model from all ``docs`` (null texts: empty) into files in the
    cluster's shared folder, one shard for about ``shard_bytes`` of text.
    ``order`` is the number of words of its longest n-grams, 2 at least.

    Tasks map the files straight from that folder if it is mounted; from
    other storage, each machine first gets a copy."""
    if order < 2:
        raise ValueError("order must be at least 2")
    bound_batches(docs)
    spark = docs.sparkSession
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    if not rows:
        return Model("", 1, 0, 0, 0, discounts([0] * 4), discounts([0] * 4), 1.0)
    bits = min(16, max(1, ceil(log2(max(1, size / shard_bytes)))))
    folder = fresh_dir(spark, "language-model")
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")  # shuffled pairs go as soon as they are merged
    try:
        counted, longer = docs.select(text).mapInArrow(_count_grams(order, bits), "shard int, packed binary"), []
        for n in range(order, 2, -1):
            merged = counted.repartition(1 << bits, "shard").sortWithinPartitions("shard").mapInArrow(
                _merge_grams(n, bits), "value binary, kind string")
            merged.select(F.col("value").cast("string"), "kind").write.option("maxRecordsPerFile", 1).partitionBy(
                "kind").mode("append").text(folder)
            if n < order:
                remove_dirs(spark, f"{folder}/kind=lower{n + 1}")  # written above, and dealt out by now
            sums = spark.read.format("binaryFile").load(f"{folder}/kind=sums{n}").select("content").collect()
            longer.insert(0, discounts(sum(np.frombuffer(row[0], np.int64, 4) for row in sums).tolist()))
            lower = spark.read.format("binaryFile").load(f"{folder}/kind=lower{n}").select("content")
            counted = lower.mapInArrow(_deal_lower(n - 1, bits), "shard int, packed binary")
        merged = counted.repartition(1 << bits, "shard").sortWithinPartitions("shard").mapInArrow(
            _merge_pairs(bits), "value binary, kind string")
        writer = merged.select(F.col("value").cast("string"), "kind").write.option("maxRecordsPerFile", 1)
        writer.partitionBy("kind").mode("append").text(folder)
        if order > 2:
            remove_dirs(spark, f"{folder}/kind=lower3")
        told = spark.read.format("binaryFile").load(f"{folder}/kind=told").select("content")
        words = told.mapInArrow(_deal_told(bits), "shard int, packed binary").repartition(1 << bits, "shard")
        words = words.sortWithinPartitions("shard").mapInArrow(_merge_words, "value binary")
        words.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(f"{folder}/words")
        remove_dirs(spark, f"{folder}/kind=told")
    finally:
        spark.conf.set(CLEANUP, before)
    names = [f"t{i}" for i in range(11)]
    stored = spark.read.format("binaryFile").load(f"{folder}/words").select("content")
    sums = stored.mapInArrow(_totals, ", ".join(f"{n} long" for n in names)).agg(*(F.sum(n) for n in names)).first()
    tokens, words, pairs, *counts = (x or 0 for x in sums)
    of_words = discounts(counts[4:])
    once, twice = counts[4:6]
    rest = (once * of_words[1] + twice * of_words[2] + (words - once - twice) * of_words[3]) / max(1, pairs)
    if "://" in folder and not folder.startswith("file:"):
        spark.sparkContext.addFile(folder, recursive=True)
    return Model(folder, bits, tokens, words, pairs, discounts(counts[:4]), of_words, rest, tuple(longer))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score and score (log10 probabilities) of each
    whole text; 10 ** (-score / n_tokens) is its perplexity.

    Every text has an end, so a null or empty one has one token.  Existing
    columns of these names are replaced."""
    bound_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    folder = model.folder
    names = ["n_tokens", "n_known", "base_score", "score"]

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def scores(texts: pa.Array) -> pa.Array:
        files, rows, group, size = _files(folder, shared), [np.zeros((0, 4))], [], 0
        for one in utf8(texts):
            group.append(token_hashes(one))
            size += len(group[-1])
            if size >= TOKENS_AT_ONCE // 4:
                rows.append(files.score(group))
                group, size = [], 0
        if group:
            rows.append(files.score(group))
        columns = np.concatenate(rows).T
        arrays = [pa.array(c.astype(np.int64) if i < 2 else c) for i, c in enumerate(columns)]
        return pa.StructArray.from_arrays(arrays, names=names)

    scored = docs.withColumn("_scores", scores(text))
    return scored.withColumns({name: F.col(f"_scores.{name}") for name in names}).drop("_scores")
