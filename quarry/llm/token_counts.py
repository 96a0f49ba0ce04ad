"""Token counts of whole texts under a sentencepiece model.

No merge of the model crosses the start of a run of blanks, so a text's count
is the sum over its pre-tokens (blanks and the word after them).  Lengths come
from two tiers, both inside the task that reads the text, so no pre-token is
ever shuffled: a broadcast table of the frequent pre-tokens (those that the
vocabulary holds as one piece; its size is the vocabulary's) and, for the
others, a cache in each Python worker that encodes a pre-token when it first
meets it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from quarry.llm.columns import bound_batches, strings

MARK = "▁"  # how the model writes a blank
PRE_TOKEN = re.compile(" +[^ ]*")
LONGEST_CACHED = 64


def _bare_model(model: bytes) -> tuple[bytes, bool]:
    """The model without the blank it puts before a text, and whether its
    merges stay within pre-tokens."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec = proto.normalizer_spec
    user_defined = sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED
    splits = (
        spec.add_dummy_prefix
        and spec.escape_whitespaces
        and not spec.remove_extra_whitespaces
        and not spec.precompiled_charsmap
        and not any(MARK in p.piece.lstrip(MARK) or p.type == user_defined for p in proto.pieces)
    )
    if splits:
        spec.add_dummy_prefix = False
    return proto.SerializeToString(), splits


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Token counts of the pre-tokens that the vocabulary holds as one piece."""
    bare, splits = _bare_model(model)
    if not splits:
        return {}
    encoder = sentencepiece.SentencePieceProcessor(model_proto=bare)
    pieces = (encoder.id_to_piece(i) for i in range(encoder.vocab_size()))
    words = [piece.replace(MARK, " ") for piece in pieces if piece.startswith(MARK)]
    return dict(zip(words, map(len, encoder.encode(words, num_threads=1)), strict=True))


class Lengths(dict):
    """Pre-token lengths: the frequent ones, and those met so far."""

    def __init__(self, model: bytes, frequent: dict[str, int], limit: int):
        super().__init__(frequent)
        bare, self.splits = _bare_model(model)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=bare)
        self.frequent, self.limit = frequent, limit

    def learn(self, pre_tokens: list[str]) -> int:
        """Encode pre-tokens not met before; their tokens in all."""
        lengths = list(map(len, self.encoder.encode(pre_tokens, num_threads=1)))
        if len(self) + len(lengths) > self.limit:
            self.clear()
            self.update(self.frequent)
        self.update((t, n) for t, n in zip(pre_tokens, lengths, strict=True) if len(t) <= LONGEST_CACHED)
        return sum(lengths)

    def count(self, text: str) -> int:
        if not self.splits:
            return len(self.encoder.encode(text))
        if not text:
            return 0
        pre_tokens = PRE_TOKEN.findall(" " + text.replace(MARK, " "))
        lengths = list(map(self.get, pre_tokens))
        unknown = [t for t, n in zip(pre_tokens, lengths, strict=True) if n is None]
        return sum(filter(None, lengths)) + (self.learn(unknown) if unknown else 0)


@lru_cache(maxsize=1)
def _worker_lengths(model: bytes, limit: int, frequent) -> Lengths:
    return Lengths(model, frequent.value, limit)


def count_tokens(
    docs: DataFrame, model_path: str, text: str = "text", output: str = "n_tokens", cache_entries: int = 200_000
) -> DataFrame:
    """Add ``output``: how many tokens the model makes of each whole text,
    without begin, end or other added tokens.

    A null text counts as empty (0 tokens).  An existing column named
    ``output`` is replaced; all other columns and repeated rows stay.
    ``cache_entries`` bounds each worker's cache, not the texts.
    """
    bound_batches(docs)
    context = docs.sparkSession.sparkContext
    model = Path(model_path).read_bytes()
    shared_model, frequent = context.broadcast(model), context.broadcast(frequent_lengths(model))

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        lengths = _worker_lengths(shared_model.value, cache_entries, frequent)
        return pa.array(map(lengths.count, strings(texts)), pa.int64())

    return docs.withColumn(output, n_tokens(text))
