"""Compression of vectors to short codes by product quantisation, in exact integer arithmetic.

A vector is cut into parts, and each part is replaced by the nearest of a few entries in the codebook of its position.
Codebooks are learned by k-means over all rows. Most parts keep their entry from round to round, so distances to all
entries are rarely needed. Each part remembers

* its ``b`` next closest entries, each with a lower bound of its distance, in order, and
* one outer bound, below the distance of every other entry.

When entries move, bounds shrink by as much. A part whose distance to its own entry is below all of its bounds keeps it.
For any other part the entries that may be closer are compared by their exact integer distances. ``b`` shrinks to what the
last round needed. The state is written after each round, so a lost executor costs part of one round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import map_batches
from footfall.llm.vectors import finite_vectors, scaled
from footfall.session import cut_lineage, drop_stage

STATE = "whole binary, entry binary, near binary, low binary, error long, sums array<long>, depth array<long>"
SLICE = 4096
SETTLED = 0.99  # share of the parts in doubt that the remembered entries must settle


class Near(NamedTuple):
    """Per row and part: its entry, the next closest entries, and lower bounds of their and all other distances."""

    entry: np.ndarray
    others: np.ndarray
    low: np.ndarray

    def keep(self, b: int) -> Near:
        """Only the ``b`` closest; the bounds of the rest join the outer bound."""
        return Near(self.entry, self.others[..., :b],
                    np.concatenate([self.low[..., :b], self.low[..., b:].min(axis=-1, keepdims=True)], axis=-1))


def _below(values: np.ndarray) -> np.ndarray:
    return np.nextafter(values.astype(np.float32), np.float32(-np.inf))


def _above(values: np.ndarray) -> np.ndarray:
    return np.nextafter(values.astype(np.float32), np.float32(np.inf))


def _ranked(parts: np.ndarray, place: np.ndarray, entries: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given entries of each part from the nearest on, ties by number, and their exact squared distances."""
    squared = ((parts[:, None] - books[place[:, None], entries]) ** 2).sum(axis=-1)
    order = np.lexsort((entries, squared), axis=-1)
    return np.take_along_axis(entries, order, -1), np.take_along_axis(squared, order, -1)


def assign(parts: np.ndarray, books: np.ndarray, b: int, known: Near | None = None,
           moved: np.ndarray | None = None) -> tuple[Near, np.ndarray, np.ndarray]:
    """The nearest entry of every part, its squared distance, and how many parts needed how many remembered entries.

    ``parts`` has the axes row, part and component, ``books`` part, entry and component. ``known`` is the result for the
    codebooks before their entries moved by ``moved``.
    """
    (rows, places, _), size = parts.shape, books.shape[1]
    flat, place = parts.reshape(rows * places, -1), np.tile(np.arange(places), rows)
    if known is None:
        near = Near(np.zeros(len(flat), np.int64), np.zeros((len(flat), b), np.int64), np.zeros((len(flat), b + 1), np.float32))
        error, depth = np.zeros(len(flat), np.int64), np.full(len(flat), b + 1)
    else:
        near = Near(*(a.reshape(len(flat), *a.shape[2:]) for a in known.keep(b)))
        shift = np.concatenate([moved[place[:, None], near.others], moved.max(axis=1)[place][:, None]], axis=1)
        # In order: a bound is never above one further out.
        low = np.minimum.accumulate(_below(near.low - _above(shift))[:, ::-1], axis=1)[:, ::-1]
        near = Near(near.entry.copy(), near.others.copy(), low.copy())
        error = ((flat - books[place, near.entry]) ** 2).sum(axis=-1)
        depth = (low <= _above(np.sqrt(error))[:, None]).sum(axis=1)
    for doubtful, entries in ((np.flatnonzero((depth > 0) & (depth <= b)), None), (np.flatnonzero(depth > b), np.arange(size))):
        if not len(doubtful):
            continue
        tried = np.broadcast_to(entries, (len(doubtful), size)) if entries is not None else np.column_stack(
            [near.entry[doubtful], near.others[doubtful]])
        order, squared = _ranked(flat[doubtful], place[doubtful], tried, books)
        near.entry[doubtful], error[doubtful] = order[:, 0], squared[:, 0]
        near.others[doubtful] = order[:, 1:b + 1]
        near.low[doubtful, :b] = _below(np.sqrt(squared[:, 1:b + 1]))
        if entries is not None:
            near.low[doubtful, b] = _below(np.sqrt(squared[:, b + 1])) if size > b + 1 else np.inf
    return (Near(*(a.reshape(rows, places, *a.shape[1:]) for a in near)), error.reshape(rows, places),
            np.bincount(depth, minlength=b + 2))


def _round(batches: Iterator[pa.RecordBatch], books: np.ndarray, b: int, before: int, moved: np.ndarray | None,
           scale: int) -> Iterator[pa.RecordBatch]:
    """Assign all parts again; the last row of a task holds the sums and sizes of its groups."""
    places, size, width = books.shape
    sums, depths, row = np.zeros((places, size, width + 1), np.int64), np.zeros(b + 2, np.int64), None
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            row = batch.slice(start, SLICE)
            known = None
            if moved is None:
                whole = scaled(row.column(2), places * width, scale)
            else:
                def stored(name: str, kind: str, row: pa.RecordBatch = row) -> np.ndarray:
                    return np.frombuffer(b"".join(row.column(name).to_pylist()), kind).reshape(row.num_rows, places, -1)

                whole = stored("whole", "<i4").astype(np.int64)
                known = Near(stored("entry", "u1")[..., 0].astype(np.int64), stored("near", "u1").reshape(
                    row.num_rows, places, before).astype(np.int64), stored("low", "<f4"))
            parts = whole.reshape(-1, places, width)
            near, error, depth = assign(parts, books, b, known, moved)
            depths += depth
            for part in range(places):
                group = np.eye(size)[near.entry[:, part]].T
                sums[part, :, :width] += (group @ parts[:, part]).astype(np.int64)
                sums[part, :, width] += group.sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [row.column(0), row.column(1), *(_packed(a, kind) for a, kind in (
                    (parts, "<i4"), (near.entry, "u1"), (near.others, "u1"), (near.low, "<f4"))),
                 pa.array(error.sum(axis=1)), *[pa.nulls(row.num_rows, pa.list_(pa.int64()))] * 2],
                names=[*row.schema.names[:2], "whole", "entry", "near", "low", "error", "sums", "depth"])
    if row is not None:
        empty = [pa.nulls(1, row.schema.field(i).type) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [*empty, *[pa.nulls(1, pa.binary())] * 4, pa.nulls(1, pa.int64()), pa.array([sums.ravel().tolist()]),
             pa.array([depths.tolist()])],
            names=[*row.schema.names[:2], "whole", "entry", "near", "low", "error", "sums", "depth"])


def _packed(values: np.ndarray, kind: str) -> pa.Array:
    """The numbers of each row as bytes."""
    flat = np.ascontiguousarray(values.reshape(len(values), -1).astype(kind))
    size = flat.dtype.itemsize * flat.shape[1]
    offsets = np.arange(len(flat) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat)])


def _totals(state: DataFrame, column: str) -> list[int]:
    """The sums of all tasks, place by place."""
    rows = (state.filter(F.col(column).isNotNull()).select(F.posexplode(column))
            .groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("n")).orderBy("pos").collect())
    return [int(r.n) for r in rows]


def compress(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    Components become ``floor(scale * x)``. The codebooks start as the parts of the smallest ids' vectors (``entries`` of
    them, or all if there are fewer) and are improved ``rounds`` times: each entry becomes the floor of the mean of its
    parts, and entries without any stay. Ties go to the lower entry. Returns ``id_column``, ``label``, ``entry`` (a byte for
    each part) and ``error`` (squared distance to the vector that the code stands for), one row per vector.

    Vectors that are null or empty, hold null or non-finite components, or don't have the commonest length are left out.
    Ids may repeat or be null (null ones start no codebook while others do). Other columns are ignored. An empty table
    gives an empty result and no codebooks. Components beyond 2^27 / ``scale`` raise an error, as sums could overflow.
    """
    if not 1 < entries <= 256:
        raise ValueError("entries must be from 2 to 256")
    kept, size = finite_vectors(vectors.select(id_column, label, vector), vector)
    if not size:
        return (kept.select(id_column, label, F.lit(b"").alias("entry"), F.lit(0).cast("long").alias("error")),
                np.zeros((parts, 0, 0), np.int64))
    if size % parts:
        raise ValueError(f"vectors of length {size} can't be cut into {parts} equal parts")
    first = kept.orderBy(F.asc_nulls_last(id_column), vector).limit(entries).select(vector).toArrow().column(0)
    books = scaled(first.combine_chunks(), size, scale).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    columns = ", ".join(f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in (id_column, label))
    b = before = min(max(1, entries // 4), books.shape[1] - 1)
    state, moved = kept, None
    for turn in range(rounds + 1):
        step = partial(_round, books=books, b=b, before=before, moved=moved, scale=scale)
        older, state = state, cut_lineage(map_batches(state, step, f"{columns}, {STATE}"), "vector_codes")
        if turn:
            drop_stage(older)
        rows = state.filter("sums is null")
        if turn == rounds:
            break
        sums = np.array(_totals(state, "sums"), object).reshape(*books.shape[:2], -1)
        counts = sums[..., -1:]
        new = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books).astype(np.int64)
        if (new == books).all():  # nothing moves any more
            break
        moved, books = np.sqrt(((new - books) ** 2).sum(axis=-1)), new
        depth, before = _totals(state, "depth"), b
        if turn and sum(depth[1:]):
            settled = np.cumsum(depth[1:]) / sum(depth[1:])
            b = min(b, max(entries // 8, 1 + int(np.argmax(settled >= SETTLED))))
        state = rows
    return rows.select(id_column, label, "entry", "error"), books
