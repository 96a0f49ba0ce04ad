"""URL rules looked up in a cascade of Bloom filters.

A rule names a host (and its subdomains) and the start of a path.  Every URL
gives the keys under which a rule could fit it.  The first filter of a cascade
holds the rules; the second the keys of the corpus that the first takes for
rules by mistake; the third the rules that the second takes for such keys; and
so on until a filter makes no mistake.  As the cascade is built over every key
of the corpus, its answer is exact for each, and the URLs need no join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule text that could fit: the host or a parent domain, then a
    start of the path as long as some rule's."""
    labels = F.split(host, "\\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths))
    fitting = F.filter(starts, lambda s: s.isNotNull())
    return F.when(host != "", F.flatten(F.transform(domains, lambda d: F.transform(fitting, lambda s: F.concat(d, s)))))


@dataclass
class Level:
    """One Bloom filter: its bits, and how many of them a key sets."""

    bits: np.ndarray
    n_hashes: int
    seed: int

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), bool)
        for i in range(self.n_hashes):
            place = _place(first, second, i + 64 * self.seed, len(self.bits) * 8)
            found &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        return found


def _place(first: np.ndarray, second: np.ndarray, i: int, size: int) -> np.ndarray:
    mixed = first + second * np.uint64(2 * i + 1)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _level(keys: DataFrame, n_keys: int, error: float, seed: int) -> Level:
    """Each task sets its keys' bits in a filter of its own; tasks' filters
    are merged piece by piece, so the driver gets the bits once."""
    n_bytes = max(8, ceil(n_keys * -log(error) / log(2) ** 2 / 8))
    n_hashes = max(1, round(-log2(error)))
    piece = 4096

    def fill(batches):
        own = np.zeros(-(-n_bytes // piece) * piece, np.uint8)
        for batch in batches:
            for i in range(n_hashes):
                place = _place(_unsigned(batch["first"]), _unsigned(batch["second"]), i + 64 * seed, n_bytes * 8)
                np.bitwise_or.at(own, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))
        pieces = own.reshape(-1, piece)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_pydict({"piece": pa.array(used, pa.int64()), "bits": pa.array([pieces[i].tobytes() for i in used], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        merged = reduce(np.bitwise_or, (np.frombuffer(b, np.uint8) for b in table["bits"].to_pylist()))
        return pa.table({"piece": table["piece"][:1], "bits": pa.array([merged.tobytes()], pa.binary())})

    schema = "piece long, bits binary"
    bits = np.zeros(-(-n_bytes // piece) * piece, np.uint8).reshape(-1, piece)
    for row in keys.mapInArrow(fill, schema).groupBy("piece").applyInArrow(merge, schema).collect():
        bits[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return Level(bits.reshape(-1)[:n_bytes], n_hashes, seed)


def hashed(key: Column) -> list[Column]:
    """128 bits that stand for a key."""
    return [F.xxhash64(key).alias("first"), F.xxhash64(F.lit("second"), key).alias("second")]


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """A cascade that tells listed keys from all others in ``universe``.

    Both have one column ``key``; nulls and repeats don't matter.  The first
    filter errs so rarely that its mistakes are no more than the listed keys,
    so the size follows the list, not the corpus."""
    shared_dir(listed.sparkSession)
    inside = listed.dropna().distinct().select(*hashed(F.col("key"))).checkpoint()
    others = universe.dropna().distinct().select(*hashed(F.col("key")))
    outside = others.join(inside, ["first", "second"], "left_anti").checkpoint()
    n_inside, n_outside, levels = inside.count(), outside.count(), []
    while n_inside:
        error = min(0.5, max(1e-9, n_inside / max(1, n_outside))) if not levels else 0.5
        level = _level(inside, n_inside, error, len(levels))
        levels.append(level)
        mistakes = outside.filter(_test([level], outside)("first", "second")).checkpoint()
        inside, outside, n_inside, n_outside = mistakes, inside, mistakes.count(), n_inside
    return levels


def is_listed(levels: list[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A key is listed if the number of filters it passes in a row is odd."""
    passed, still = np.zeros(len(first), np.int64), np.ones(len(first), bool)
    for level in levels:
        still &= level.holds(first, second)
        passed += still
    return passed % 2 == 1


def _test(levels: list[Level], frame: DataFrame):
    shared = frame.sparkSession.sparkContext.broadcast(levels)

    @F.arrow_udf("boolean")
    def test(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(is_listed(shared.value, _unsigned(first), _unsigned(second)))

    return test


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", most_rules: int = 20_000_000) -> DataFrame:
    """Add host, path, the longest fitting ``rule`` (null if none) and
    ``verdict``: the rule's, else allow.

    ``rules`` has ``rule`` (host and path start, such as ``example.org/en/``)
    and ``verdict`` (allow or block; block wins where both are given).  A null
    URL, or one without ``://``, has an empty host and path and fits no rule.
    Existing columns of the added names are replaced.  More than
    ``most_rules`` rules are too many to send to every task and raise
    ValueError; judge such a list in parts."""
    rules = rules.dropna().groupBy("rule").agg(F.max("verdict").alias("verdict"))
    if rules.count() > most_rules:
        raise ValueError(f"more than {most_rules} rules; judge the list in parts")
    starts = rules.select(F.length("rule") - F.instr("rule", "/") + 1)
    lengths = sorted(row[0] for row in starts.distinct().collect())
    judged = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    universe = judged.select(F.explode(keys).alias("key")).distinct()
    lists = {
        verdict: build_cascade(rules.filter(F.col("verdict") == verdict).select(F.col("rule").alias("key")), universe)
        for verdict in ("allow", "block")
    }
    shared = pages.sparkSession.sparkContext.broadcast(lists)

    @F.arrow_udf("array<string>")
    def verdicts(first: pa.Array, second: pa.Array) -> pa.Array:
        a, b = (_unsigned(column.flatten()) for column in (first, second))
        found = np.full(len(a), None, object)
        for verdict, levels in shared.value.items():
            found[is_listed(levels, a, b)] = verdict
        return pa.ListArray.from_arrays(first.offsets, pa.array(found, pa.string())) if len(first) else pa.array([], pa.list_(pa.string()))

    keyed = judged.withColumn("_keys", F.coalesce(keys, F.array().cast("array<string>")))
    first, second = F.transform("_keys", lambda k: hashed(k)[0]), F.transform("_keys", lambda k: hashed(k)[1])
    pairs = F.filter(F.arrays_zip(F.col("_keys").alias("rule"), verdicts(first, second).alias("verdict")), lambda p: p["verdict"].isNotNull())
    best = keyed.withColumn("_best", F.try_element_at(F.array_sort(F.transform(pairs, lambda p: F.struct(
        (-F.length(p["rule"])).alias("order"), p["rule"].alias("rule"), p["verdict"].alias("verdict")))), F.lit(1)))
    return best.withColumn("rule", F.col("_best.rule")).withColumn(
        "verdict", F.coalesce("_best.verdict", F.lit("allow"))).drop("_keys", "_best")
