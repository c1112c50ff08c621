"""Packing of tokenised documents into training sequences, with a fixed number of open sequences per task.

Documents are placed as they come. What fills whole sequences is cut off first; the rest goes into the open sequence that
it leaves the least room in. When it fits nowhere, the fullest one is topped up with its beginning and closed, and a new
one opens. The few sequences still open at the end of each task are merged in small groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import map_batches
from footfall.llm.pieces import CAPACITY, encoder, tokenizer_spec
from footfall.session import cut_lineage

COLUMNS = ("start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset", "open")
SEQUENCES = 1 << 32  # sequence numbers per task
MERGED_TASKS = 64  # tasks whose open sequences are merged together


class _Packer:
    """Places pieces of documents; keeps only fill levels, since a piece's place is final until sequences are merged."""

    def __init__(self, size: int, open_sequences: int, least_cut: int, first: int):
        self.size, self.limit, self.least_cut, self.next = size, open_sequences, least_cut, first
        self.filled: dict[int, int] = {}

    def _new(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Start, length, sequence and offset of each piece of a document of ``n`` tokens."""
        start = 0
        while n - start >= self.size:
            yield start, self.size, self._new(), 0
            start += self.size
        while start < n:
            rest = n - start
            best = max((f, -s) for s, f in self.filled.items() if f + rest <= self.size) \
                if any(f + rest <= self.size for f in self.filled.values()) else None
            if best is None and len(self.filled) >= self.limit:
                fullest = max(self.filled, key=lambda s: (self.filled[s], -s))
                level = self.filled.pop(fullest)
                if self.size - level >= self.least_cut:
                    yield start, self.size - level, fullest, level
                    start += self.size - level
                continue
            sequence, level = (self._new(), 0) if best is None else (-best[1], best[0])
            yield start, rest, sequence, level
            self.filled[sequence] = level + rest
            if level + rest == self.size:
                del self.filled[sequence]
            start = n


def _pack(batches: Iterator[pa.RecordBatch], spec: str, end_id: int, size: int, open_sequences: int,
          least_cut: int, capacity: int, forget: bool) -> Iterator[pa.RecordBatch]:
    """Pieces of every document. The last rows name the sequences left open, with their fill as length and null ids."""
    own_encoder = encoder(spec, capacity)
    encode, end = own_encoder.encode, np.uint32(end_id).tobytes()
    packer = _Packer(size, open_sequences, least_cut, TaskContext.get().partitionId() * SEQUENCES)
    narrow = own_encoder.tokenizer.get_vocab_size() <= 1 << 16
    schema = None

    def rows(ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
        columns = list(zip(*found, strict=True)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], names=["id", *COLUMNS])

    for batch in batches:
        schema = batch.schema
        for at in range(0, batch.num_rows, 512):
            part, owner, found = batch.slice(at, 512), [], []
            for number, text in enumerate(part.column(1).to_pylist()):
                ids = encode(text or "") + end
                tokens = len(ids) // 4
                for start, length, sequence, offset in packer.place(tokens):
                    own = ids[4 * start:4 * (start + length)]
                    stored = np.frombuffer(own, np.uint32).astype(np.uint16).tobytes() if narrow else own
                    owner.append(number)
                    found.append((start, length, stored, zlib.crc32(own), tokens, sequence, offset, False))
            yield rows(part.column(0).take(pa.array(owner, pa.int64())), found)
    if forget:
        own_encoder.forget()
    if schema is not None and packer.filled:
        yield rows(pa.nulls(len(packer.filled), schema.field(0).type),
                   [(None, level, None, None, None, s, None, True) for s, level in packer.filled.items()])


def _merge(table: pa.Table, size: int) -> pa.Table:
    """Join open sequences of some tasks into fuller ones, largest first, each where it leaves the least room."""
    levels: dict[int, int] = {}
    moved: list[tuple[int, int, int]] = []
    for length, sequence in sorted(zip(table["length"].to_pylist(), table["sequence_id"].to_pylist(), strict=True),
                                   key=lambda x: (-x[0], x[1])):
        fits = [(level, -s) for s, level in levels.items() if level + length <= size]
        level, target = max(fits, default=(0, -sequence))
        moved.append((sequence, -target, level))
        levels[-target] = level + length
    return pa.table([pa.array(c, pa.int64()) for c in zip(*moved, strict=True)], names=["sequence_id", "target", "shift"])


def pack(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text", end_id: int = 0,
         size: int = 1024, open_sequences: int = 32, least_cut: int = 16, capacity: int = CAPACITY,
         forget: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens; one row per piece of a document.

    Returns the id column, ``start`` (tokens of the document before the piece), ``length``, ``ids`` (little-endian token
    ids, 16 bits each if the vocabulary allows, else 32), ``ids_crc32`` (of the ids at 32 bits), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens before the piece in its sequence, without gaps). Each document is followed by
    ``end_id``, so a null or empty text is one token. Repeated rows and null ids are packed like any other row.
    ``capacity`` is how many bytes of encoded pieces a worker remembers: fewer take less memory and more time.
    Workers live on after their task. With ``forget`` they free that memory at its end, so that later jobs have it.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    placed = cut_lineage(map_batches(
        docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")),
        partial(_pack, spec=tokenizer_spec(tokenizer_file), end_id=end_id, size=size, open_sequences=open_sequences,
                least_cut=least_cut, capacity=capacity, forget=forget),
        f"id {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, "
        "offset long, open boolean"), "packed")

    def merge(table: pa.Table) -> pa.Table:
        return _merge(table, size)

    merged = (placed.filter("open").select("length", "sequence_id")
              .groupBy(F.floor(F.col("sequence_id") / (SEQUENCES * MERGED_TASKS)).alias("tasks"))
              .applyInArrow(merge, "sequence_id long, target long, shift long"))
    return placed.filter("not open").join(merged, "sequence_id", "left").select(
        F.col("id").alias(id_column), "start", "length", "ids", "ids_crc32", "doc_tokens",
        F.coalesce("target", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
