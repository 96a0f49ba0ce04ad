"""Long passages that occur more than once in a corpus, byte for byte.

Every string of ``length`` bytes has an anchor: the first of its pieces of
PIECE bytes with the lowest hash.  Equal strings have equal anchors, so a string whose
anchor occurs nowhere else is unique, and neighbouring strings with one anchor
form a segment.  Segments that are copies of each other are repeated as a
whole.  What is left, segments that share an anchor but differ, is text around
the ends of repeated passages; it is dealt out by anchor and searched with
an index:

* the suffixes are sorted, which gives the Burrows-Wheeler transform;
* only where one of its runs ends can a match with the neighbouring suffix not
  be had from the byte before, so matches are measured at run ends alone;
* streaming over the text carries each match on, one byte shorter a byte,
  and the longest at each place is its matching statistic.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import bound_batches, utf8
from quarry.llm.storage import stored

PIECE = 50
BLOCK = 1 << 18  # strings of a text looked at together
INDEX_BYTES = 1 << 18  # text of one index, unless a single anchor has more
PLACE_BITS = 21  # a place in an index or a block
FACTOR = 0x100000001B3
MIX = np.uint64(0x9E3779B97F4A7C15)


def _powers(factor: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, factor, np.uint64)]))


class Anchors:
    """Finds the segments of a text: strings in a row whose anchor is
    the same piece.  No two strings of a segment are equal."""

    def __init__(self, length: int):
        if length < PIECE:
            raise ValueError(f"length must be at least {PIECE}")
        self.length, self.width = length, length - PIECE + 1
        self.powers = _powers(FACTOR, BLOCK + length)
        self.inverse = _powers(pow(FACTOR, -1, 2**64), BLOCK + length)

    def hashes(self, part: np.ndarray) -> np.ndarray:
        """The hash of the piece at each place."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * self.powers[: len(part)])])
        pieces = (sums[PIECE:] - sums[:-PIECE]) * self.inverse[: len(part) - PIECE + 1]
        pieces = (pieces ^ (pieces >> np.uint64(32))) * MIX
        return pieces ^ pieces >> np.uint64(29)

    def place(self, segment: bytes) -> int:
        """Where the anchor of a segment is."""
        return int(np.argmin(self.hashes(np.frombuffer(segment, np.uint8)) >> PLACE_BITS))

    def segments(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Arrays (first string's start, number of strings, anchor)."""
        for begin in range(0, len(text) - self.length + 1, BLOCK):
            part = np.frombuffer(text, np.uint8, offset=begin, count=min(BLOCK + self.length - 1, len(text) - begin))
            pieces = self.hashes(part)
            # a piece's place in the low bits settles ties, and tells where the anchor is
            lowest, span = pieces >> PLACE_BITS << PLACE_BITS | np.arange(len(pieces), dtype=np.uint64), 1
            while span < self.width:  # minimum of twice as many pieces each time
                step = min(span, self.width - span)
                lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
            start = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
            anchor = pieces[lowest[start] & np.uint64((1 << PLACE_BITS) - 1)]
            yield start + begin, np.diff(start, append=len(lowest)), anchor.view(np.int64)


def _sorted_suffixes(text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, and seven bytes from each place
    as one number.  ``left`` is the number of bytes to the end of a segment."""
    coded, packed = text.astype(np.int64) + 1, np.zeros(len(text), np.int64)
    padded = np.concatenate([coded, np.zeros(7, np.int64)])
    for i in range(7):
        packed = packed << 9 | np.where(left > i, padded[i : i + len(text)], 0)
    _, rank = np.unique(packed, return_inverse=True)
    places, depth, longest = np.arange(len(text)), 7, int(left.max())
    while True:
        # the next rank doubles the depth; the place in the key keeps ties in text order
        further = np.concatenate([rank[depth:] + 1, np.zeros(min(depth, len(text)), np.int64)])[: len(text)]
        key = np.sort((rank << PLACE_BITS | np.where(left > depth, further, 0)) << PLACE_BITS | places)
        order, value = key & ((1 << PLACE_BITS) - 1), key >> PLACE_BITS
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], value[1:] != value[:-1]]))
        depth *= 2
        if depth >= longest:
            return order, packed


def matching_statistics(segments: list[bytes], least: int) -> np.ndarray:
    """For each byte of the joined segments, the length of the longest string
    from there that also starts elsewhere; lengths under ``least`` may be 0."""
    sizes = np.array([len(s) for s in segments])
    text, ends = np.frombuffer(b"".join(segments), np.uint8), np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(text))
    order, packed = _sorted_suffixes(text, left)
    before = np.concatenate([[-1], text[:-1].astype(np.int64)])
    before[ends[:-1]] = -1
    transform = before[order]
    run_end = (transform[1:] != transform[:-1]) | (transform[1:] < 0)
    a, b = order[:-1][run_end], order[1:][run_end]
    most = np.minimum(left[a], left[b])
    a, b, most = (x[most >= least] for x in (a, b, most))
    reach, length = np.zeros(len(text), np.int64), 0
    while len(a):  # seven bytes further each time, with the pairs that still agree
        same = length + 7 <= most
        same[same] = packed[a[same] + length] == packed[b[same] + length]
        if length + 7 > least:
            x, y, top, end = a[~same], b[~same], most[~same], np.full((~same).sum(), length)
            for _ in range(7):
                go = end < top
                go[go] = text[x[go] + end[go]] == text[y[go] + end[go]]
                end += go & (end - length == _)
            for place in (x, y):
                np.maximum.at(reach, place[end >= least], (place + end)[end >= least])
        a, b, most = a[same], b[same], most[same]
        length += 7
    # a match never passes its segment's end, so it can't reach into the next
    return np.maximum(np.maximum.accumulate(reach) - np.arange(len(text)), 0)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _search(length: int, names: list[str]):
    """A function over segments sorted by anchor that yields repeated strings."""

    def index(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
        segments = [row["bytes"] for row in rows]
        ends = np.cumsum([len(s) for s in segments])
        starts, stops = _runs(matching_statistics(segments, length) >= length)
        which = np.searchsorted(ends, starts, side="right")
        found = [
            {names[0]: rows[i][names[0]], "start": rows[i]["start"] + a - int(ends[i]) + len(segments[i]), "n": b - a}
            for i, a, b in zip(which.tolist(), starts.tolist(), stops.tolist(), strict=True)
        ]
        return pa.RecordBatch.from_pylist(found, schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, group = [], 0, 0  # group: where the last anchor's rows begin
        for batch in batches:
            schema = pa.schema([(names[0], batch.schema.field(names[0]).type), ("start", pa.int64()), ("n", pa.int64())])
            for row in batch.to_pylist():
                if rows and all(row[name] == rows[-1][name] for name in ("anchor", names[0], "start")):
                    continue  # from a copy of the same document, which is settled as a whole
                if rows and row["anchor"] != rows[-1]["anchor"]:
                    group = len(rows)
                if group and size + len(row["bytes"]) > INDEX_BYTES:
                    yield index(rows[:group], schema)
                    rows, group = rows[group:], 0
                    size = sum(len(r["bytes"]) for r in rows)
                rows.append(row)
                size += len(row["bytes"])
        if rows:
            yield index(rows, schema)

    return search


def _halves(length: int, shared: int) -> Callable:
    """A function that splits segments whose strings share ``shared`` bytes, from
    byte ``place``, by half of the bytes that they may still differ in.

    A string has at least that half before or behind what is shared.  Its first such
    side joins the shared bytes, whose hash is the new anchor, so equal strings stay
    together and a segment falls into two parts at most."""
    half = (length - shared + 1) // 2

    @F.arrow_udf("array<struct<start long, anchor long, place long, bytes binary>>")
    def split(starts: pa.Array, places: pa.Array, segments: pa.Array) -> pa.Array:
        parts = []
        for start, place, text in zip(*(values.to_pylist() for values in (starts, places, segments)), strict=True):
            found, strings = [], len(text) - length + 1
            cut = min(max(place - half + 1, 0), strings)  # the strings before it have the half in front
            for first, last, begin in ((0, cut, place - half), (cut, strings, place)):
                if first < last:
                    anchor = xxhash.xxh3_64_intdigest(text[begin : begin + shared + half])
                    found.append({"start": start + first, "anchor": anchor - (anchor >> 63 << 64), "place": begin - first,
                                  "bytes": text[first : last + length - 1]})
            parts.append(found)
        return pa.array(parts, pa.list_(pa.struct(
            {"start": pa.int64(), "anchor": pa.int64(), "place": pa.int64(), "bytes": pa.binary()})))

    return split


def split_crowded(segments: DataFrame, key: str, length: int, most_segments: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Deal out the segments of anchors that have too many kinds for one index.

    They are split until no anchor has more than ``most_segments``, which ends
    when an anchor is a whole string.  Returns parts to be indexed and, as (key,
    start, n), parts that are copies of each other."""

    @F.arrow_udf("long")
    def place(values: pa.Array) -> pa.Array:
        finder = Anchors(length)
        return pa.array([finder.place(segment) for segment in values.to_pylist()], pa.int64())

    crowded, shared, dealt, copies = segments.select(key, "start", "bytes", place("bytes").alias("place")), PIECE, [], []
    while shared < length and not crowded.isEmpty():
        parts = stored(crowded.select(key, F.explode(_halves(length, shared)("start", "place", "bytes")).alias("s")).select(
            key, "s.*"), "segment-parts")
        shared += (length - shared + 1) // 2
        kinds = stored(parts.groupBy("anchor", "place", "bytes").agg(
            F.count("*").alias("times"), F.min(F.struct(key, "start")).alias("one")), "part-kinds")
        twice = kinds.filter("times > 1").select("anchor", "place", "bytes")
        copies.append(parts.join(twice, ["anchor", "place", "bytes"], "left_semi").select(
            key, "start", (F.length("bytes") - length + 1).cast("long").alias("n")))
        counts = kinds.groupBy("anchor").count().filter("count > 1")
        several = stored(kinds.join(counts, "anchor").select("one.*", "anchor", "place", "bytes", "count"), "differing-parts")
        dealt.append(several.filter(F.col("count") <= most_segments).select(key, "start", "anchor", "bytes"))
        crowded = several.filter(F.col("count") > most_segments)
    return dealt, copies


def find_repeats(docs: DataFrame, key: str, text: str, length: int, most_segments: int = 1000) -> DataFrame:
    """Rows (key, start, n): n strings in a row, from byte ``start``, that each
    also start elsewhere in the corpus.  ``key`` must not name different texts."""
    bound_batches(docs)

    @F.arrow_udf("array<struct<start long, n long, anchor long, digest long>>")
    def segments(texts: pa.Array) -> pa.Array:
        finder, sizes, columns = Anchors(length), [0], [[], [], [], []]
        for one in utf8(texts):
            count = 0
            for start, n, anchor in finder.segments(one):
                spans = zip(start.tolist(), (start + n + length - 1).tolist(), strict=True)
                digests = np.fromiter((xxhash.xxh3_64_intdigest(one[a:b]) for a, b in spans), np.uint64, len(start))
                for column, values in zip(columns, (start, n, anchor, digests.view(np.int64)), strict=True):
                    column.append(values)
                count += len(start)
            sizes.append(count)
        values = [pa.array(np.concatenate([np.zeros(0, np.int64), *column])) for column in columns]
        items = pa.StructArray.from_arrays(values, names=["start", "n", "anchor", "digest"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), items)

    found = docs.select(key, F.explode(segments(text)).alias("s")).select(key, "s.*")
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("times"), F.min("digest").alias("low"), F.max("digest").alias("high")).filter("times > 1")
    # stored before the join, so that Spark can split a frequent anchor's rows among tasks
    anchors = stored(anchors.select("anchor", (F.col("low") == F.col("high")).alias("alike")), "shared-anchors")
    shared = stored(found.join(anchors, "anchor"), "shared-segments")
    differing = shared.filter("not alike")
    kinds = stored(differing.groupBy("anchor", "digest").agg(
        F.count("*").alias("times"), F.min(F.struct(key, "start", "n")).alias("one")), "segment-kinds")
    copies = differing.join(kinds.filter("times > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
    whole = shared.filter("alike").select(key, "start", "n").union(copies.select(key, "start", "n"))

    # one segment of each kind, with its text
    crowded = kinds.groupBy("anchor").count().select("anchor", (F.col("count") > most_segments).alias("crowded"))
    wanted = kinds.join(crowded, "anchor").groupBy(F.col(f"one.{key}").alias("_key")).agg(
        F.collect_list(F.struct("one.start", "one.n", "anchor", "crowded")).alias("wanted"))

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        pairs = zip(utf8(texts), wanted.to_pylist(), strict=True)
        return pa.array([[t[s["start"] : s["start"] + s["n"] + length - 1] for s in w] for t, w in pairs], pa.list_(pa.binary()))

    pieces = docs.join(wanted, docs[key].eqNullSafe(wanted["_key"])).select(
        key, F.explode(F.arrays_zip("wanted", cut(text, "wanted").alias("bytes"))).alias("p"))
    pieces = stored(pieces.select(key, "p.wanted.*", "p.bytes"), "segment-texts")
    schema = docs.select(key).schema.add("start", "long").add("n", "long")
    parts, copied = split_crowded(pieces.filter("crowded"), key, length, most_segments)
    dealt = functools.reduce(DataFrame.union, parts, pieces.filter("not crowded").select(key, "start", "anchor", "bytes"))
    indexed = dealt.repartition("anchor").sortWithinPartitions("anchor", key, "start").mapInArrow(_search(length, [key]), schema)
    return functools.reduce(DataFrame.union, copied, whole.union(indexed))


def whole_characters(kept: Column) -> Column:
    """Bytes as text, without characters of which only a part is left."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array(((v or b"").decode("utf-8", "ignore") for v in values.to_pylist()), pa.string())

    return decode.asNondeterministic()(kept)  # so that a filter on the result doesn't run it twice


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept`` (binary), ``n_removed`` and ``n_spans`` to every document.

    Each byte covered by a string of ``length`` bytes that also starts anywhere
    else in the corpus, the same text included, is removed; a span is a maximal
    removed run.  Matches never cross documents.  Null texts are empty; rows
    that repeat a document are copies of it, so their long texts go too.
    ``key`` may be null or name different texts; existing columns of the added
    names are replaced."""
    # only rows with the same key and the same text share spans
    rows = docs.withColumn("_row", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("digest")))
    found = find_repeats(rows, "_row", text, length)
    marks = found.groupBy(F.col("_row").alias("_key")).agg(F.collect_set(F.struct("start", "n")).alias("_marks"))
    marked = rows.join(marks, rows["_row"].eqNullSafe(marks["_key"]), "left").drop("_key", "_row")

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def clean(texts: pa.Array, marks: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for one, found in zip(utf8(texts), marks.to_pylist(), strict=True):
            if found:
                change = np.zeros(len(one) + 1, np.int64)
                np.add.at(change, [m["start"] for m in found], 1)
                np.add.at(change, [m["start"] + m["n"] + length - 1 for m in found], -1)
                covered = np.cumsum(change[:-1]) > 0
                spans.append(len(_runs(covered)[0]))
                removed.append(int(covered.sum()))
                one = np.frombuffer(one, np.uint8)[~covered].tobytes()
            else:
                spans.append(0)
                removed.append(0)
            kept.append(one)
        columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["kept", "n_removed", "n_spans"])

    # not run again for a filter on its result
    cleaned = marked.withColumn("_clean", clean.asNondeterministic()(text, "_marks")).drop("_marks")
    return cleaned.withColumns({name: F.col(f"_clean.{name}") for name in ("kept", "n_removed", "n_spans")}).drop("_clean")
