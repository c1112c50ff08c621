"""Hard negatives: for an anchor and a positive, the rows of other labels that score a little below the positive.

Anchors are scored against all rows in blocks, and each block passes on only what can be in the result: first the best rows
of the anchor's own label, and then, with the positives known, the best other rows inside each positive's window of scores.
The scores that are left are packed into keys of anchor, descending score and id. Spark partitions the keys by anchor and
sorts them within partitions, and one pass over the sorted rows opens a window at each positive and fills it with the
negatives that follow. No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.batches import map_batches, search_in_blocks
from footfall.llm.vectors import finite_vectors, scaled
from footfall.session import cut_lineage

CHUNK_ROWS = 4096
BLOCK_ANCHORS = 4096
SCORED_AT_ONCE = 1 << 21
KEY = np.dtype([("anchor", ">u8"), ("falling", ">u8"), ("negative", "u1"), ("id", ">u8")])
TOP = np.uint64(1 << 63)
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def pack_keys(anchor: np.ndarray, score: np.ndarray, negative: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Keys whose byte order is: anchor, highest score, positives before negatives, smallest id."""
    keys = np.zeros(len(ids), KEY)
    keys["anchor"], keys["id"] = anchor.astype(np.int64).view(np.uint64) ^ TOP, ids.astype(np.int64).view(np.uint64) ^ TOP
    keys["falling"], keys["negative"] = ~(score.astype(np.int64).view(np.uint64) ^ TOP), negative
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * KEY.itemsize
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(keys)])


def unpack_keys(column: pa.Array) -> tuple[list[int], ...]:
    """Anchor, score, whether it is a negative, and id of each key."""
    keys = np.frombuffer(b"".join(column.to_pylist()), KEY)
    signed = [(keys[name].astype(np.uint64) ^ TOP).view(np.int64).tolist() for name in ("anchor", "id")]
    score = (~keys["falling"].astype(np.uint64) ^ TOP).view(np.int64)
    return signed[0], score.tolist(), keys["negative"].tolist(), signed[1]


def _chunks(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Rows packed together in ascending order of their ids."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            part = part.take(pc.sort_indices(part.column("id")))
            whole = scaled(part.column("vector"), size, scale).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(name)) for name in ("id", "label")]
                + [pa.array([whole.tobytes()])], names=["ids", "labels", "vectors"])


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where no sum can lose a digit."""
    largest = int(np.abs(anchors).max()) * int(np.abs(rows).max()) * anchors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def _candidates(batches: Iterator[pa.RecordBatch], size: int, scale: int,
                pick: Callable[[np.ndarray, np.ndarray, dict], np.ndarray], negative: bool) -> Iterator[pa.RecordBatch]:
    """What ``pick`` takes of each anchor's rows in one chunk; it gets them from the highest score on, ties by id."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, labels = (batch.column(name)[i].values for name in ("ids", "labels"))
            ids, rows = ids.to_numpy(), np.frombuffer(batch.column("vectors")[i].as_py(), "<i4").reshape(-1, size)
            asked = batch.column("anchors")[i].values
            vectors, known = scaled(asked.field("vector"), size, scale), asked.drop_null()
            own = [np.asarray(pc.equal(labels, label)) for label in pc.unique(asked.field("label"))]
            which = pc.index_in(asked.field("label"), pc.unique(asked.field("label"))).to_numpy()
            about = [{k: v for k, v in a.items() if k != "vector"} for a in known.to_pylist()]
            found: list[tuple[np.ndarray, ...]] = []
            step = max(1, SCORED_AT_ONCE // len(ids))
            for first in range(0, len(about), step):
                scores = _scores(vectors[first:first + step], rows)
                order = np.argsort(-scores, axis=1, kind="stable")
                for n, anchor in enumerate(about[first:first + step]):
                    same = own[which[first + n]]
                    at = order[n][(~same if negative else same)[order[n]] & (ids[order[n]] != anchor["id"])]
                    at = at[pick(scores[n][at], anchor)]
                    found.append((np.full(len(at), anchor["id"]), scores[n][at], ids[at]))
            anchor, score, other = (np.concatenate(c) for c in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(score), pa.array(other),
                 pack_keys(anchor, score, np.full(len(anchor), negative), other)], names=["anchor", "score", "id", "key"])


def score_range(positive: int, low: int, high: int) -> tuple[int, int]:
    """Lowest and highest score of a negative, from ``low`` to ``high`` per cent of the positive's."""
    return -(-low * positive // 100), high * positive // 100


def _in_windows(scores: np.ndarray, anchor: dict, n: int, low: int, high: int) -> np.ndarray:
    """The first ``n`` scores inside the window of each positive."""
    taken = [np.zeros(0, np.int64)]
    for positive in anchor["positives"]:
        least, most = score_range(positive, low, high)
        first, last = np.searchsorted(-scores, -most), np.searchsorted(-scores, -least, side="right")
        taken.append(np.arange(first, max(first, min(last, first + n))))
    return np.unique(np.concatenate(taken))


def _first(scores: np.ndarray, anchor: dict, n: int) -> np.ndarray:
    return np.arange(min(n, len(scores)))


def _emit(batches: Iterator[pa.RecordBatch], n: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive, from keys in order; only the windows of the current anchor are held."""
    current, windows = None, []
    for batch in batches:
        found = []
        for anchor, score, negative, own in zip(*unpack_keys(batch.column("key")), strict=True):
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([own, score, *score_range(score, low, high), 0])
                continue
            for window in windows:
                positive, positive_score, least, most, rank = window
                if least <= score <= most and rank < n:
                    window[4] += 1
                    found.append((anchor, positive, rank + 1, own, positive_score, score))
        columns = list(zip(*found, strict=True)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=[field.split()[0] for field in RESULT.split(", ")])


def mine(vectors: DataFrame, is_anchor: Callable[[Column], Column], id_column: str = "vec_id", vector: str = "embedding",
         label: str = "label", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: int = 256) -> DataFrame:
    """Hard negatives of every row that ``is_anchor`` (a function of the id) selects.

    Components become ``floor(scale * x)``, and a row's score is its inner product with the anchor; higher ones come first,
    ties by smaller id. The positives of an anchor are its first ``positives`` other rows of the same label. For each, the
    result holds the first ``negatives`` rows of other labels whose scores lie from ``low`` to ``high`` per cent of the
    positive's, with ``rank`` from 1. A positive without such rows has none in the result; so has one with a negative score.

    Rows without an id or label take no part, nor do vectors that are null or empty, hold null or non-finite components, or
    don't have the commonest length. If ids repeat, the anchor is the row with the smallest label and vector, no row with its
    id is compared with it, and each other row counts. Other columns are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                           F.col(vector).alias("vector")).filter("id is not null and label is not null")
    rows, size = finite_vectors(named, "vector")
    if not size:
        return spark.createDataFrame([], RESULT)
    chunks = cut_lineage(map_batches(rows, partial(_chunks, size=size, scale=scale),
                                     "ids array<long>, labels array<string>, vectors binary"), "vector_chunks")
    anchors = rows.filter(is_anchor(F.col("id"))).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", "row.label", "row.vector")
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1

    def candidates(asked: DataFrame, pick: Callable, negative: bool) -> DataFrame:
        """Each chunk beside every block of anchors."""
        return search_in_blocks(chunks, asked, ["id"], blocks, "anchors", partial(
            _candidates, size=size, scale=scale, pick=pick, negative=negative), "anchor long, score long, id long, key binary",
            how="inner")

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = cut_lineage(candidates(anchors, partial(_first, n=positives), False).withColumn("place", F.row_number().over(best))
                       .filter(F.col("place") <= positives), "positives")
    ranges = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    far = candidates(anchors.join(ranges, "id"), partial(_in_windows, n=negatives, low=low, high=high), True)
    ordered = near.select("anchor", "key").unionByName(far.select("anchor", "key")).repartition("anchor").sortWithinPartitions("key")
    return map_batches(ordered, partial(_emit, n=negatives, low=low, high=high), RESULT)
