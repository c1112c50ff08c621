"""Nearest neighbours through multi-index hashing of binary codes.

Vectors become bit codes through learned rotations: each rotation is fitted on a sample so that the signs of the rotated
vectors lose as little as possible. Codes are split into substrings of 16 bits, and each block of rows has an index from
substring value to rows for every substring. Of two codes at most ``r`` bits apart, one of ``m`` substrings differs in at
most ``r // m`` bits, so looking up all values that close to the query's substrings finds every code within the radius.
The codes found are checked, and the rows left are ranked by their exact distance.

The radius is fitted on the sample, so that it holds nearly all true neighbours there. Neighbours in the full table are
closer than in a sample, so recall doesn't fall as the table grows.

Blocks of queries are broadcast to the rows, which aren't shuffled or copied for them. A task sends on only the best rows that
it found for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.batches import map_batches, search_in_blocks
from footfall.session import cut_lineage

WORD = 16
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048


@dataclass
class Codes:
    """Rotations that turn vectors into bits, and the radius that holds true neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, bits: int = 256, rounds: int = 20, keep: float = 0.99) -> Codes:
        """Learn from a sample: several rotations from fixed random starts, until there are ``bits`` bits."""
        mean, size = sample.mean(axis=0), sample.shape[1]
        centred, random, parts = sample - mean, np.random.default_rng(3), []
        for _ in range(-(-bits // size)):
            turn = np.linalg.qr(random.normal(size=(size, size)))[0]
            for _ in range(rounds):
                u, _, v = np.linalg.svd(centred.T @ np.sign(centred @ turn))
                turn = u @ v
            parts.append(turn)
        codes = cls(mean, np.concatenate(parts, axis=1)[:, :bits])
        words = codes.encode(sample)
        asked = np.arange(0, len(sample), max(1, len(sample) // 200))
        apart = [words.shape[1] * WORD] if len(sample) < 2 else []
        for i in asked if len(sample) > 1 else ():
            distance = ((sample - sample[i]) ** 2).sum(axis=1)
            distance[i] = np.inf
            near = np.argpartition(distance, min(k, len(sample) - 1) - 1)[:min(k, len(sample) - 1)]
            apart.extend(np.bitwise_count(words[near] ^ words[i]).sum(axis=1, dtype=np.int64))
        codes.radius = int(np.quantile(apart, keep))
        return codes

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.mean) @ self.rotation > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % WORD)))
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint16)

    @cached_property
    def flips(self) -> np.ndarray:
        """Every substring value that a close code may differ by in its closest substring."""
        reach = self.radius // (-(-self.rotation.shape[1] // WORD))
        return np.array([sum(1 << b for b in bits) for n in range(min(reach, WORD) + 1)
                         for bits in combinations(range(WORD), n)], np.int64)


class BlockIndex:
    """Rows of one block by the value of each substring."""

    def __init__(self, codes: Codes, vectors: np.ndarray):
        self.codes, self.words = codes, codes.encode(vectors)
        self.order = np.argsort(self.words, axis=0, kind="stable")
        self.first = [np.concatenate([[0], np.cumsum(np.bincount(w, minlength=1 << WORD))]) for w in self.words.T]

    def within(self, code: np.ndarray) -> np.ndarray:
        """Every row of the block whose code lies within the radius."""
        seen = np.zeros(len(self.words), bool)
        for column, value in enumerate(code.tolist()):
            values = value ^ self.codes.flips
            start = self.first[column][values]
            size = self.first[column][values + 1] - start
            start, size = start[size > 0], size[size > 0]
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            seen[self.order[at, column]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.words[found] ^ code).sum(axis=1, dtype=np.int64) <= self.codes.radius]


def _pack(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``block_rows`` vectors, each as one row."""
    for batch in batches:
        for first in range(0, batch.num_rows, block_rows):
            part = batch.slice(first, block_rows)
            vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column("id").to_numpy()], pa.list_(pa.int64())), pa.array([vectors.tobytes()], pa.binary())],
                names=["ids", "vectors"])


def _search(batches: Iterator[pa.RecordBatch], codes: Codes, k: int) -> Iterator[pa.RecordBatch]:
    """The nearest rows of all blocks of one task for each query beside them; only the best ``k`` so far are held."""
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    nothing, last = (np.zeros(0), np.zeros(0, np.int64)), None
    for batch in batches:
        for i in range(batch.num_rows):
            packed, ids = batch.column("vectors")[i].as_py(), batch.column("ids")[i].values.to_numpy()
            if packed != last:  # a block comes once for each block of queries
                last, vectors = packed, np.frombuffer(packed, np.float64).reshape(len(ids), -1)
                index = BlockIndex(codes, vectors)
            queries = batch.column("queries")[i].values
            asked = queries.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(queries), -1)
            for own, vector, code in zip(queries.field("id").to_pylist(), asked, codes.encode(asked), strict=True):
                scores, others = best.get(own, nothing)
                near = index.within(code)
                near = near[ids[near] != own]
                if len(near) + len(others) < k:  # a query in a thin region: rank the whole block
                    near = np.flatnonzero(ids != own)
                scores = np.concatenate([scores, np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))])
                others = np.concatenate([others, ids[near]])
                order = np.lexsort((others, scores))[:k]
                best[own] = scores[order], others[order]
    if best:
        scores, others = (np.concatenate(column) for column in zip(*best.values(), strict=True))
        own = np.repeat(list(best), [len(score) for score, _ in best.values()])
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(others), pa.array(scores)],
                                         names=["query_id", "id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that isn't null or zero and holds finite numbers only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))
                          & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, is_query, id_column: str = "vec_id", vector: str = "embedding", k: int = 10,
            sample_rows: int = 10000, block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest other rows by Euclidean distance, for each row that ``is_query`` (a function of the id) selects.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the exact distance; ties go to the smaller id. Fewer
    than ``k`` other rows are all returned. Rows with a null id, and null, zero or non-finite vectors, take no part, nor do
    vectors whose length isn't the commonest. If rows share a query's id, the smallest vector is asked once. At most
    ``sample_rows`` rows, chosen by a hash of their ids, fit the rotations and the radius.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, id long, score double"
    if sizes is None:
        return spark.createDataFrame([], empty).withColumnRenamed("id", id_column)
    rows = rows.filter(F.size("vector") == sizes["size"])
    by_hash = F.xxhash64("id", "vector")
    # Only rows with small enough hashes are sent on to be sampled, about twice as many as wanted.
    highest = min((1 << 63) - 1, (2 * sample_rows << 64) // sizes["count"] - (1 << 63))
    sample = rows.filter(by_hash <= highest).orderBy(by_hash).limit(sample_rows).toPandas()["vector"]
    codes = Codes.fit(np.stack(sample.to_list()).astype(np.float64), k)
    queries = rows.filter(is_query(F.col("id"))).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = -(-queries.count() // block_queries) or 1
    packed = cut_lineage(map_batches(rows, partial(_pack, block_rows=block_rows), "ids array<long>, vectors binary"),
                         "vector_blocks")
    found = search_in_blocks(packed, queries, ["id"], blocks, "queries", partial(_search, codes=codes, k=k),
                             "query_id long, id long, score double", how="inner")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
