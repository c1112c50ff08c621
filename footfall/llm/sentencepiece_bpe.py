"""Byte-level BPE run by the sentencepiece library, from a rank file alone.

The model is serialised here, without training: each token is a piece whose bytes are written as visible characters, and
its score is its negative rank, so the library merges in rank order. Pre-tokens are encoded one by one with an identity
normaliser, and ids are decoded by looking their bytes up again.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import map_batches
from footfall.llm.pieces import BYTE_LEVEL_PATTERN, CAPACITY, CUT, Memo, byte_characters, pre_tokens, tokenizer_spec


def read_ranks(spec: str) -> list[bytes]:
    """The tokens of a rank file in rank order; its lines hold a token in base64 and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(str.split, spec.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must be 0, 1, 2, ...")
    return [ranks[i] for i in range(len(ranks))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float, or bytes with their length."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model of the tokens. The library needs an unknown piece, which gets the first free id."""
    piece, score, kind = 1, 2, 3
    unknown = 2
    pieces = [_field(1, _field(piece, visible(token).encode()) + _field(score, float(-rank)))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(piece, b"<unk>") + _field(score, 0.0) + _field(kind, unknown)))
    model_type, vocab_size, unk_id, bpe = 3, 4, 40, 2
    trainer = _field(model_type, bpe) + _field(vocab_size, len(pieces)) + _field(unk_id, len(tokens))
    name, dummy_prefix, extra_white, escape_white = 1, 3, 4, 5
    normaliser = _field(name, b"identity") + _field(dummy_prefix, 0) + _field(extra_white, 0) + _field(escape_white, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


def visible(token: bytes) -> str:
    return token.decode("latin-1").translate(byte_characters())


class RankCodec:
    """Encodes and decodes texts with the tokens of a rank file. Special strings are ordinary text."""

    def __init__(self, spec: str, pattern: str = BYTE_LEVEL_PATTERN):
        self.tokens = read_ranks(spec)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(self.tokens))
        self.pattern = regex.compile(pattern)
        self.words, self.pieces = Memo(self._word), Memo(lambda piece: self._piece(" " + piece))

    def _word(self, word: str) -> bytes:
        return array("I", self.processor.encode(visible(word.encode()))).tobytes()

    def _piece(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, pre_tokens(self.pattern, piece)))

    def encode(self, text: str) -> array:
        for memo in (self.words, self.pieces):
            memo.keep_within(CAPACITY)
        first, *rest = CUT.split(text)
        return array("I", self._piece(first) + b"".join(map(self.pieces.__getitem__, rest)))

    def decode(self, ids: array) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def codec(spec: str) -> RankCodec:
    return RankCodec(spec)


def _round_trip(batches: Iterator[pa.RecordBatch], spec: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    own = codec(spec)
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part, ids, counts, texts, decoded = batch.slice(at, 512), [], [], [], []
            for text in part.column(1).to_pylist():
                found = own.encode(text or "")
                counts.append(len(found))
                ids.append(found.tobytes() if with_ids else None)
                texts.append(hashlib.sha256(" ".join(map(str, found)).encode()).hexdigest())
                decoded.append(hashlib.sha256(own.decode(found)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(texts, pa.string()),
                 pa.array(decoded, pa.string())], names=["id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"])


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Encode every row and decode its ids again.

    Returns the id column, ``n_tokens``, ``ids`` (little-endian 32-bit ids, null unless ``with_ids``), ``ids_sha256`` (of
    the decimal ids joined by spaces) and ``decoded_sha256`` (of the decoded bytes, equal to the hash of the text). A null
    text counts as empty and has no tokens; every row is encoded alone.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")),
                       partial(_round_trip, spec=tokenizer_spec(rank_file), with_ids=with_ids),
                       f"id {kind}, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string"
                       ).withColumnRenamed("id", id_column)
