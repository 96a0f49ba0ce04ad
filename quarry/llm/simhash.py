"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint is cut into three parts; fingerprints that differ in at most
``max_distance`` bits agree in one part up to a third of that (rounded down).
The anchors of a part are the words of a covering code: its first 15 bits form
a Hamming code word, the others are free, so every part lies within one bit
(the covering radius) of its home anchor.  Each fingerprint is copied to every
anchor within that radius plus the part's share of the distance.  A linked pair
therefore meets at the home anchor of either, where all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import bound_batches, utf8
from quarry.llm.components import connected_components, lowest_labels
from quarry.session import shared_dir

SEED = 42
PARTS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
CODED = 15
HASHES_AT_ONCE = 100_000
PAIRS_AT_ONCE = 500_000


def fingerprint(text: bytes, size: int) -> int:
    """The SimHash of a text's shingles of ``size`` words, A-Z lower-cased.

    A bit is set if over half of the shingles' hashes set it.  Fewer words
    make one shingle, and no words the fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(size, len(words)))), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, output: str = "fingerprint") -> DataFrame:
    """Add ``output``, the 64-bit fingerprint of each whole text (null: empty)."""
    bound_batches(docs)

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(x, shingle) for x in utf8(texts)), pa.int64())

    return docs.withColumn(output, fingerprints(text))


def hex_digits(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def syndromes(parts: np.ndarray) -> np.ndarray:
    """0 for code words, else the number (from 1) of the bit to flip."""
    found = np.zeros(len(parts), np.int64)
    for bit in range(CODED):
        found ^= (parts >> bit & 1) * (bit + 1)
    return found


def flips(n_bits: int, most: int) -> list[np.ndarray]:
    """For each syndrome, the flips of up to ``most`` bits that give a code word."""
    masks = np.array([sum(1 << b for b in bits) for k in range(most + 1) for bits in combinations(range(n_bits), k)])
    found = syndromes(masks)
    return [masks[found == s] for s in range(CODED + 1)]


def anchor_rows(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Arrays (anchor, fingerprint, is home) of every anchor within reach."""
    for number, (first, n_bits) in enumerate(PARTS):
        parts = prints >> first & ((1 << n_bits) - 1)
        found = syndromes(parts)
        home = np.where(found > 0, parts ^ (1 << np.maximum(found - 1, 0)), parts)
        for s, masks in enumerate(flips(n_bits, 1 + max_distance // len(PARTS))):
            chosen = np.flatnonzero(found == s)
            anchors = (parts[chosen, None] ^ masks).ravel()
            rows = np.repeat(chosen, len(masks))
            yield anchors + (number << 32), prints[rows], anchors == home[rows]


def linked(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance


def group_links(homes: np.ndarray, copies: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Compare the homes of one anchor with all its copies, a block at a time.

    Yields rows (fingerprint, lowest one it is joined to within the block), so a
    dense group gives as many rows as it has fingerprints, not pairs."""
    step = max(1, PAIRS_AT_ONCE // max(1, len(copies)))
    for i in range(0, len(homes), step):
        block = homes[i : i + step]
        a, b = np.nonzero(linked(block[:, None], copies[None, :], max_distance))
        if len(a):
            yield lowest_labels(block[a], copies[b])


def compare_groups(max_distance: int):
    """A function over rows sorted by group that yields the links of each group."""
    names = ["fingerprint", "other"]

    def links(group: np.ndarray, prints: np.ndarray, roles: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        sizes = np.diff(starts, append=len(group))
        small = sizes <= 1000
        # small groups together: every home beside every copy of its group
        home = np.flatnonzero((roles & 1 > 0) & np.repeat(small, sizes))
        which = np.searchsorted(starts, home, side="right") - 1
        ends = np.cumsum(sizes[which])
        cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, PAIRS_AT_ONCE))
        for low, high in zip(cuts, [*cuts[1:], len(home)], strict=False):
            n = sizes[which[low:high]]
            a = np.repeat(home[low:high], n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[which[low:high]], n)
            found = (a != b) & (roles[b] & 2 > 0)
            a, b = prints[a[found]], prints[b[found]]
            near = linked(a, b, max_distance)
            if near.any():
                yield lowest_labels(a[near], b[near])
        for start, size in zip(starts[~small], sizes[~small], strict=True):
            rows = slice(start, start + size)
            yield from group_links(prints[rows][roles[rows] & 1 > 0], prints[rows][roles[rows] & 2 > 0], max_distance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            new = np.array([batch[c].to_numpy(zero_copy_only=False) for c in ("group", "fingerprint", "role")], np.int64)
            rest = np.concatenate([rest, new], axis=1)
            whole = int(np.searchsorted(rest[0], rest[0, -1])) if rest.shape[1] else 0  # the last group may go on
            if whole:
                for pairs in links(*rest[:, :whole]):
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in pairs.T], names=names)
                rest = rest[:, whole:]
        if rest.shape[1]:
            for pairs in links(*rest):
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in pairs.T], names=names)

    return compare


def find_links(prints: DataFrame, max_distance: int, group_rows: int = 100_000) -> DataFrame:
    """Rows (fingerprint, other) whose connected components are those of all
    pairs that differ in at most ``max_distance`` bits.

    ``prints`` has distinct fingerprints.  An anchor with more than
    ``group_rows`` rows, or a ten-thousandth of all if that is more, is cut into
    cells, and each pair of cells is a group of its own; so at most ten
    thousand such anchors are sent to the tasks."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, _, _ in anchor_rows(batch["fingerprint"].to_numpy(zero_copy_only=False), max_distance):
                values, counts = np.unique(anchor, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["anchor", "n"])

    sizes = prints.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    per_print = sum(np.mean([len(f) for f in flips(n, 1 + max_distance // len(PARTS))]) for _, n in PARTS)
    limit = max(group_rows, int(prints.count() * per_print / 10_000))
    crowded = {row["anchor"]: -(-row["n"] // limit) for row in sizes.filter(F.col("n") > limit).collect()}
    shared = prints.sparkSession.sparkContext.broadcast(crowded)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["group", "fingerprint", "role"]
        split = np.array(sorted(shared.value), np.int64)

        def rows(group, found, role):
            return pa.RecordBatch.from_arrays([pa.array(group), pa.array(found), pa.array(role.astype(np.int8))], names=names)

        for batch in batches:
            for anchor, found, home in anchor_rows(batch["fingerprint"].to_numpy(zero_copy_only=False), max_distance):
                apart = np.isin(anchor, split)
                yield rows((anchor << 24)[~apart], found[~apart], 2 + home[~apart])
                for one in np.unique(anchor[apart]).tolist():
                    cells, here = shared.value[one], anchor == one
                    cell = (found[here].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % cells
                    for other in range(cells):
                        yield rows((one << 24) + (cell * cells + other)[home[here]], found[here & home], np.full(home[here].sum(), 1))
                        yield rows((one << 24) + other * cells + cell, found[here], np.full(here.sum(), 2))

    grouped = prints.mapInArrow(spread, "group long, fingerprint long, role byte").repartition("group")
    return grouped.sortWithinPartitions("group").mapInArrow(compare_groups(max_distance), "fingerprint long, other long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, fingerprint, component_id), one per row of ``docs``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest key that links lead
    to, itself included.  Texts without words (null, empty) have fingerprint 0
    and are linked like any other."""
    shared_dir(docs.sparkSession)
    printed = with_fingerprints(docs.select(key, text), text, shingle).select(key, "fingerprint").checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min(key).alias("lowest")).checkpoint()
    joined = connected_components(find_links(distinct.select("fingerprint"), max_distance))
    named = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    of_print = named.join(lowest, "component").select("fingerprint", "component_id")
    return printed.join(of_print, "fingerprint").select(key, "fingerprint", "component_id")
