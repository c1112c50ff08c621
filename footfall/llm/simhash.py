"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of a text's shingle hashes have it set. Two documents are linked when
their fingerprints differ in a few bits at most, and every group of linked documents, however long the chain, is one
component.

Close fingerprints are found through blocks: 64 bits are split into ``m`` blocks, and of two fingerprints at most ``d``
bits apart, at least ``m - d`` blocks agree. So each choice of ``m - d`` blocks is a key, every distinct fingerprint is
dealt to all its keys, and fingerprints under one key are compared bit by bit. ``m`` follows from the number of distinct
fingerprints, so that chance meetings stay few at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import byte_texts, map_batches, mix
from footfall.llm.components import component_roots
from footfall.session import cut_lineage

BITS = 64


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of one text: A-Z lower-cased, words between ASCII white space, repeats counted.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([fingerprint(t, shingle_words, seed) for t in byte_texts(batch.column(1))], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["id", "print"])


def _block_masks(n_prints: int, distance: int) -> list[int]:
    """Bit masks of the keys: every choice of blocks that two close fingerprints may agree in."""
    blocks = next(m for m in range(distance + 1, BITS + 1)
                  if m >= 2 * distance or BITS * (m - distance) // m >= math.log2(max(2, n_prints)))
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(masks, blocks - distance)]


def _keyed(batches: Iterator[pa.RecordBatch], masks: list[int]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under each of its keys."""
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for number, mask in enumerate(masks, 1):
            key = mix((prints & np.uint64(mask)) ^ np.uint64(number * 0x9E3779B97F4A7C15 % 2**64))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], names=["key", "print"])


def _linked(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a key's fingerprints exactly as all close pairs would, one for each fingerprint at most."""
    left, links, roots = prints, [], []
    while len(left) > 1:
        root, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= distance
            if near.any():
                found = left[near]
                frontier.extend(found)
                links.append(found)
                roots.append(np.full(len(found), root))
                left = left[~near]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *links]), np.concatenate([empty, *roots])


def _compare(batches: Iterator[pa.RecordBatch], distance: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """Links of sorted keys. A key with more than ``crowd`` fingerprints passes them on with a null link."""
    rest_keys, rest_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), other], names=["a", "b"])

    def whole(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(keys)]]))
        pair = starts[sizes == 2]
        close = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= distance]
        yield links(prints[close], prints[close + 1])
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            group = prints[start:start + size]
            yield links(group, None) if size > crowd else links(*_linked(group, distance))

    for batch in batches:
        keys = np.concatenate([rest_keys, batch.column(0).to_numpy()])
        prints = np.concatenate([rest_prints, batch.column(1).to_numpy().view(np.uint64)])
        if len(keys):
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            rest_keys, rest_prints = keys[last:], prints[last:]
            if last:
                yield from whole(keys[:last], prints[:last])
    if len(rest_keys):
        yield from whole(rest_keys, rest_prints)


def _midpoints(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under every value at most half the distance away."""
    flips = np.array([sum(1 << b for b in bits) for n in range((distance + 1) // 2 + 1)
                      for bits in combinations(range(BITS), n)], np.uint64)
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for part in np.array_split(prints, len(prints) // 256 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.bitwise_xor.outer(part, flips).ravel().view(np.int64)),
                 pa.array(np.repeat(part, len(flips)).view(np.int64))], names=["key", "print"])


def close_links(prints: DataFrame, distance: int, crowd: int = 16384) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (one long column) that connect the same ones as all close pairs do.

    Links are a spanning set, so a group of near copies gives as many as it has members, not their square. Keys shared by
    more than ``crowd`` fingerprints aren't compared in one task: their members are linked through common midpoints. Two
    values at distance ``d`` share a value half way, so members under one midpoint need no comparison for an even ``d``.
    """
    def sorted_by_key(keyed: DataFrame) -> DataFrame:
        return keyed.repartition("key").sortWithinPartitions("key")

    masks = _block_masks(prints.count(), distance)
    keyed = map_batches(prints, partial(_keyed, masks=masks), "key long, print long")
    found = cut_lineage(map_batches(sorted_by_key(keyed), partial(_compare, distance=distance, crowd=crowd),
                                    "a long, b long"), "close-prints")
    crowded = found.filter("b is null").select("a").distinct()
    if crowded.isEmpty():
        return found
    halves = map_batches(crowded, partial(_midpoints, distance=distance), "key long, print long")
    if distance % 2 == 0:
        lowest = halves.groupBy("key").agg(F.min("print").alias("low"))
        near = halves.join(lowest, "key").select(F.col("print").alias("a"), F.col("low").alias("b")).distinct()
    else:
        near = map_batches(sorted_by_key(halves), partial(_compare, distance=distance, crowd=2**62), "a long, b long")
    return found.filter("b is not null").union(near)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    distance: int = 4, seed: int = 42, crowd: int = 16384) -> DataFrame:
    """Fingerprint and component of every row: the id column, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that a document can reach over links, its own included. Null and empty texts have
    fingerprint 0 and are linked like any other. Equal rows each keep their row. A row with a null id takes part in
    links and gets its component's smallest id, null if the component has no other.
    """
    signed = cut_lineage(map_batches(docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")),
                                     partial(_fingerprints, shingle_words=shingle_words, seed=seed),
                                     f"id {docs.schema[id_column].dataType.simpleString()}, print long"), "fingerprints")
    prints = cut_lineage(signed.groupBy("print").agg(F.min("id").alias("low")), "distinct-fingerprints")
    roots = component_roots(close_links(prints.select("print"), distance, crowd)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    component = rooted.join(lowest, "root").select("print", "component_id")
    return signed.join(component, "print").select(F.col("id").alias(id_column), F.col("print").alias("fingerprint"),
                                                  "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep the document with the smallest id of each component, and rows without an id.

    Rows that share an id are one document and stay or go together.
    """
    found = near_duplicates(docs, id_column, text, **options)
    extra = found.filter(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(extra, id_column, "left_anti")
