"""Byte-level BPE encoding and decoding with a sentencepiece model.

The model is written straight from a vocabulary of byte strings and ranks:
each byte becomes one letter, each token a piece scored by its negative rank,
and the text is not normalised.  The library then merges in rank order, and
piece ids are the ranks.  Texts are cut into pre-tokens by the vocabulary's
split pattern; each is encoded once per worker and looked up afterwards.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from quarry.llm.columns import bound_batches, strings

# The split pattern of the rank files: contractions, then letters, digits or
# other signs with at most one blank before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

FIRST_LETTER = 0x100  # byte b is written as the letter U+0100 + b
TO_LETTERS = {byte: FIRST_LETTER + byte for byte in range(256)}
TO_BYTES = {FIRST_LETTER + byte: byte for byte in range(256)}
ID = np.dtype("<u4")
LONGEST_CACHED = 64
CACHE_ENTRIES = 40_000  # pre-tokens that a worker remembers


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token (base64) and its rank a line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def to_letters(token: bytes) -> str:
    return token.decode("latin-1").translate(TO_LETTERS)


def to_bytes(piece: str) -> bytes:
    return piece.translate(TO_BYTES).encode("latin-1")


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks.

    Ranks must run from 0 without a gap and hold every single byte."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without a gap")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the vocabulary must hold every single byte")
    proto = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        proto.pieces.add(piece=to_letters(token), score=-float(rank))
    proto.pieces.add(piece="<unk>", score=0.0, type=proto.SentencePiece.UNKNOWN)  # required, never used
    proto.trainer_spec.model_type = proto.trainer_spec.BPE
    proto.trainer_spec.unk_id = len(tokens)
    proto.trainer_spec.vocab_size = len(proto.pieces)
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.normalizer_spec.escape_whitespaces = False
    return proto.SerializeToString()


class Codec(dict):
    """Packed ids of the pre-tokens met so far, and the bytes of each id."""

    def __init__(self, model: bytes, pattern: str, limit: int):
        super().__init__()
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [to_bytes(self.encoder.id_to_piece(i)) for i in range(self.encoder.vocab_size() - 1)]
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.split = regex.compile(pattern).findall
        self.limit = limit

    def learn(self, pre_tokens: list[str]) -> dict[str, bytes]:
        """Encode pre-tokens not met before."""
        raw = [t.encode() for t in pre_tokens]
        merged = self.encoder.encode(list(map(to_letters, raw)), num_threads=1)
        # a pre-token that is itself a token stays whole
        ids = ([self.ranks[r]] if r in self.ranks else m for r, m in zip(raw, merged, strict=True))
        learnt = {t: pack("<%dI" % len(i), *i) for t, i in zip(pre_tokens, ids, strict=True)}
        if len(self) + len(learnt) > self.limit:
            self.clear()
        self.update((t, packed) for t, packed in learnt.items() if len(t) <= LONGEST_CACHED)
        return learnt

    def encode(self, text: str) -> bytes:
        pre_tokens = self.split(text)
        packed = list(map(self.get, pre_tokens))
        if None in packed:
            learnt = self.learn(list({t for t, p in zip(pre_tokens, packed, strict=True) if p is None}))
            packed = [learnt[t] if p is None else p for t, p in zip(pre_tokens, packed, strict=True)]
        return b"".join(packed)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, ID).tolist()))


@lru_cache(maxsize=1)
def _worker_codec(model: bytes, pattern: str, limit: int) -> Codec:
    return Codec(model, pattern, limit)


def encode(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    output: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add ``output``: the ids of each whole text, packed as little-endian
    unsigned 32-bit integers.

    Special strings inside a text are ordinary text.  A null text gives no
    ids.  An existing column named ``output`` is replaced; all other columns
    and repeated rows stay.
    """
    bound_batches(docs)
    model = docs.sparkSession.sparkContext.broadcast(build_model(read_ranks(ranks_path)))

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        codec = _worker_codec(model.value, pattern, cache_entries)
        return pa.array(map(codec.encode, strings(texts)), pa.binary())

    # not run again for each use of the ids, such as decoding them
    return docs.withColumn(output, ids.asNondeterministic()(text))


def decode(docs: DataFrame, ranks_path: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add ``output``: the bytes that each row's packed ids stand for.

    Null ids give empty bytes.  An existing column named ``output`` is
    replaced."""
    bound_batches(docs)
    model = docs.sparkSession.sparkContext.broadcast(build_model(read_ranks(ranks_path)))

    @F.arrow_udf("binary")
    def raw(packed: pa.Array) -> pa.Array:
        codec = _worker_codec(model.value, SPLIT_PATTERN, CACHE_ENTRIES)
        return pa.array((codec.decode(x or b"") for x in packed.to_pylist()), pa.binary())

    return docs.withColumn(output, raw(ids))
