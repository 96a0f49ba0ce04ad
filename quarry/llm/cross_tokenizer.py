"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text into tokens that end at byte offsets.  Offsets where
both end cut the tokens into groups, the smallest stretches that both sides
cover exactly.  Most groups hold one token of each side, so the end offsets are
compared at the current shift between the two indexes, in stretches that double
while they agree and halve once they differ; only what lies between such
stretches is walked token by token, and the shift is then taken anew.

The last tokens of a group end together and are *linked*.  Of two linked tokens,
one's bytes are the end of the other's, so the two vocabularies bound the links
that can occur (a few hundred thousand).  They are numbered once, counted within
each task and summed up, and the counts are small enough to be sent to every task.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import byte_bpe
from quarry.llm.columns import bound_batches, strings
from quarry.llm.counting import occurrences

MARK = "▁"  # how sentencepiece writes a blank
LONG_BLANKS = re.compile(r"\s{10000}")  # tiktoken fails on much longer runs
ID = np.dtype("<u4")
NO_IDS = np.empty(0, ID)
FIRST_WIDTH = 8  # tokens compared first in a stretch
GROUPS = {
    "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(),
    "links": pa.list_(pa.int32()), "times": pa.list_(pa.int32()),
}


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece of a sentencepiece model."""
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return [
        bytes.fromhex(piece[3:-1]) if model.is_byte(i) else piece.replace(MARK, " ").encode()
        for i, piece in enumerate(pieces)
    ]


def possible_links(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Every pair of ids whose tokens can end together, as ascending numbers
    ``first id * len(second) + second id``."""

    def suffixes(longer: list[bytes], shorter: list[bytes]) -> list[tuple[int, int]]:
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(shorter):
            ids.setdefault(token, []).append(i)
        return [(i, j) for i, token in enumerate(longer) for cut in range(len(token)) for j in ids.get(token[cut:], ())]

    pairs = suffixes(first, second) + [(i, j) for j, i in suffixes(second, first)]
    return np.unique(np.array([i * len(second) + j for i, j in pairs], np.int64))


def inner_tokens(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """The indexes of the tokens that do not end a group, on both sides.

    ``a`` and ``b`` are ascending end offsets of tokens, with the same last one."""
    inner_a: list[int] = []
    inner_b: list[int] = []
    ends_a, ends_b, size = a.tolist(), b.tolist(), a.itemsize
    bytes_a, bytes_b = a.tobytes(), b.tobytes()
    at, stop, shift = 0, len(bytes_a), 0  # places in the bytes; shift: of b against a
    while at < stop:
        width = FIRST_WIDTH * size
        while at < stop and bytes_a[at : at + width] == bytes_b[at + shift : at + shift + width]:
            at, width = at + width, 2 * width
        while width > size and at < stop:
            width //= 2
            if bytes_a[at : at + width] == bytes_b[at + shift : at + shift + width]:
                at += width
        if at >= stop:
            break
        i, j = at // size, (at + shift) // size  # an irregular group: walk to the next common end
        x, y = ends_a[i], ends_b[j]
        while x != y:
            if x < y:
                inner_a.append(i)
                i += 1
                x = ends_a[i]
            else:
                inner_b.append(j)
                j += 1
                y = ends_b[j]
        at, shift = (i + 1) * size, (j - i) * size
    return inner_a, inner_b


class Aligner:
    """Both tokenizers with what their ids stand for."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, model: bytes, links: np.ndarray):
        self.links, self.ranks, self.pattern = links, ranks, pattern
        self.first = tiktoken.Encoding("first", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens_a, self.tokens_b = sorted(ranks, key=ranks.get), piece_tokens(self.second)
        self.lengths_a, self.lengths_b = (np.array(list(map(len, side)), ID) for side in (self.tokens_a, self.tokens_b))
        # every id as it is written inside a group and at its end, first those of a
        self.written = [f"{i}{mark}" for side, marks in ((self.tokens_a, ",|"), (self.tokens_b, ",;")) for i in range(len(side)) for mark in marks]

    @cached_property
    def codec(self) -> byte_bpe.Codec:
        return byte_bpe.Codec(byte_bpe.build_model(self.ranks), self.pattern, byte_bpe.CACHE_ENTRIES)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides; none if a side's tokens do not spell the text."""
        if not text:
            return NO_IDS, NO_IDS
        spaced = " " + text  # the model puts the blank there by itself
        if len(text) >= 10_000 and LONG_BLANKS.search(text):
            a = np.frombuffer(self.codec.encode(spaced), ID)
        else:
            a = np.array(self.first.encode_ordinary(spaced), ID)
        b = np.array(self.second.encode(text, num_threads=1), ID)
        raw = spaced.encode()
        spelt = all(b"".join(map(tokens.__getitem__, ids.tolist())) == raw for tokens, ids in ((self.tokens_a, a), (self.tokens_b, b)))
        return (a, b) if spelt else (NO_IDS, NO_IDS)

    def groups(self, text: str) -> dict:
        """The groups of one text, and its distinct links with their times."""
        a, b = self.encode(text)
        last_a, last_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        inner_a, inner_b = inner_tokens(self.lengths_a[a].cumsum(dtype=np.int64), self.lengths_b[b].cumsum(dtype=np.int64))
        last_a[inner_a] = last_b[inner_b] = 0
        ends_a, ends_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        # a group's tokens of a, then those of b: each token moves by what the other side has before it
        order = np.empty(len(a) + len(b), np.int64)
        before_a, before_b = np.append(-1, ends_b) + 1, np.append(ends_a, -1) + 1
        order[np.arange(len(a)) + before_a[last_a.cumsum() - last_a]] = 2 * a.astype(np.int64) + last_a
        order[np.arange(len(b)) + before_b[last_b.cumsum() - last_b]] = 2 * (b.astype(np.int64) + len(self.tokens_a)) + last_b
        written = "".join(map(self.written.__getitem__, order.tolist()))[:-1]
        pairs = a[ends_a].astype(np.int64) * len(self.tokens_b) + b[ends_b]
        pairs, times = np.unique(pairs, return_counts=True)
        links = np.searchsorted(self.links, pairs)
        return {"n_a": len(a), "n_b": len(b), "n_groups": len(ends_a), "groups": written, "links": links, "times": times}


@lru_cache(maxsize=1)
def _worker_aligner(shared) -> Aligner:
    return Aligner(*shared.value)


class TokenizerPair:
    """A byte-level BPE vocabulary (a rank file and its split pattern) and a
    sentencepiece model, side by side."""

    def __init__(self, ranks_path: str, model_path: str, pattern: str = byte_bpe.SPLIT_PATTERN):
        self.ranks, self.pattern, self.model = byte_bpe.read_ranks(ranks_path), pattern, Path(model_path).read_bytes()
        second = piece_tokens(sentencepiece.SentencePieceProcessor(model_proto=self.model))
        self.links = possible_links(sorted(self.ranks, key=self.ranks.get), second)
        self.second_ids = self.links % len(second)

    def align(self, docs: DataFrame, text: str = "text", output: str = "aligned") -> DataFrame:
        """Add ``output``, a struct of n_a, n_b and n_groups, the ``groups`` written
        as ``a1,a2|b1;a3|b2,b3`` (ids of both sides in order), and the numbers of
        the text's distinct ``links`` with how many ``times`` each occurs.

        Both sides encode the text with a blank before it; special strings in it
        are ordinary text.  A text that is null or empty, or that a side's tokens
        do not spell (a model may rewrite characters), has no tokens: zeros and
        empty groups.  An existing column named ``output`` is replaced; all other
        columns and repeated rows stay.
        """
        bound_batches(docs)
        shared = docs.sparkSession.sparkContext.broadcast((self.ranks, self.pattern, self.model, self.links))

        @F.arrow_udf("n_a long, n_b long, n_groups long, groups string, links array<int>, times array<int>")
        def groups(texts: pa.Array) -> pa.Array:
            return pa.array(map(_worker_aligner(shared).groups, strings(texts)), pa.struct(GROUPS.items()))

        return docs.withColumn(output, groups.asNondeterministic()(text))  # not run again for each field used

    def score_links(self, aligned: DataFrame, links: str = "links", times: str = "times") -> DataFrame:
        """Add what the links of each row count in the whole table: ``n_links``,
        ``n_best`` (links that occur as often as any link of their second token)
        and ``count_sum`` (the sum of the links' counts).

        Reads the table twice, so it should be stored.  Rows without links get
        zeros.  Existing columns of these names are replaced."""
        counts = occurrences(aligned, links, len(self.links), times)
        highest = np.zeros(self.second_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(highest, self.second_ids, counts)
        shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[self.second_ids]))

        @F.arrow_udf("n_links long, n_best long, count_sum long")
        def score(found: pa.Array, repeated: pa.Array) -> pa.Array:
            total, best = shared.value
            link, n = (column.flatten().to_numpy().astype(np.int64) for column in (found, repeated))
            of_row = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy())
            sums = np.zeros((3, len(found)), np.int64)
            for row, values in zip(sums, (n, n * best[link], n * total[link]), strict=True):
                np.add.at(row, of_row, values)
            return pa.StructArray.from_arrays(list(map(pa.array, sums)), names=["n_links", "n_best", "count_sum"])

        scored = aligned.withColumn("_scored", score.asNondeterministic()(links, times))
        return scored.withColumns({c: F.col(f"_scored.{c}") for c in ("n_links", "n_best", "count_sum")}).drop("_scored")
