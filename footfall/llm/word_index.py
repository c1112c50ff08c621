"""Benchmark passages in a training corpus, found through a positional inverted index.

The index is split by documents: a shard holds some megabytes of whole texts, and for each of its terms the places where
the term stands. So a frequent term never gathers in one task, and indexing shuffles nothing. Items are searched for by
windows of consecutive words. In each shard the list of a window's rarest term gives the candidates. The lists of its
other terms, moved by their offsets in the window, are intersected with them from the rarest on.

A window matches exactly where its words follow each other. It comes near where every word lies within a few places of
where the phrase would have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import byte_texts, map_batches, search_in_blocks
from footfall.session import cut_lineage

SHARD_BYTES = 8 << 20
BLOCK_CHARS = 1 << 20
CANDIDATES = 1 << 21
GAP = 64  # free places between documents, so that no match reaches from one into the next

# Letters A-Z in lower case; digits, letters and all bytes beyond ASCII as they are; anything else separates words.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256))


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has."""
    folded = np.frombuffer(b"\0".join([b"", *texts, b""]).translate(_FOLDED), np.uint8)
    inside = folded != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    letters = np.cumsum(inside, dtype=np.int64)
    offsets = np.concatenate([letters[starts] - 1, letters[-1:]]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(folded[inside])])
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) + 1
    return words, np.diff(np.searchsorted(starts, ends), prepend=0)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its documents, its terms and, term after term, their places."""
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = byte_texts(batch.column(1))
        filled = np.cumsum([len(t) for t in texts]) // SHARD_BYTES
        for first, last in _parts(filled):
            words, sizes = split_words(texts[first:last])
            coded = words.dictionary_encode()
            term = coded.indices.to_numpy()
            places = np.arange(len(term)) + np.repeat(np.arange(len(sizes)) * GAP, sizes)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), batch.column(0).slice(first, last - first)),
                "sizes": [sizes.astype("<i4").tobytes()], "terms": [b"\0".join(coded.dictionary.to_pylist())],
                "counts": [np.bincount(term, minlength=len(coded.dictionary)).astype("<i4").tobytes()],
                "places": [places[np.argsort(term, kind="stable")].astype("<i4").tobytes()]})
            shard += 1


def _parts(group: np.ndarray) -> list[tuple[int, int]]:
    """First and last-plus-one place of each run of equal values."""
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    return [(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b]


class Windows:
    """The windows of some items: a row of terms each, filled up with -1 for items shorter than a window."""

    def __init__(self, items: list[bytes], length: int):
        words, sizes = split_words(items)
        coded = words.dictionary_encode()
        self.terms, term = coded.dictionary, np.append(coded.indices.to_numpy(), np.full(length, -1))
        count = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
        self.item = np.repeat(np.arange(len(items)), count)
        first = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(count) + count, count) + np.arange(count.sum())
        self.size = np.minimum(sizes, length)[self.item]
        self.rows = np.where(np.arange(length) < self.size[:, None], term[first[:, None] + np.arange(length)], -1)


class Shard:
    """The postings of one shard, for the terms of the items."""

    def __init__(self, row: dict, terms: pa.Array):
        self.sizes, counts = np.frombuffer(row["sizes"], "<i4").astype(np.int64), np.frombuffer(row["counts"], "<i4")
        own = pa.array(row["terms"].split(b"\0") if len(counts) else [], pa.binary())
        at = pc.index_in(own, terms).fill_null(-1).to_numpy().astype(np.int64)  # a term's number times the span passes 2**31
        kept = np.repeat(at >= 0, counts)
        term = np.repeat(at, counts)[kept]
        self.span = int(self.sizes.sum()) + GAP * (len(self.sizes) + 1)
        # All lists in one sorted array: a term's places lie between its number times the span and the next one's.
        self.lists = np.sort(term * self.span + np.frombuffer(row["places"], "<i4")[kept])
        self.first = np.searchsorted(self.lists, np.arange(len(terms) + 1) * self.span)
        self.starts = np.cumsum(self.sizes + GAP) - self.sizes - GAP

    def matches(self, windows: Windows, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows and the places where they start, with every word at most ``slop`` places off."""
        known = np.append(np.diff(self.first), len(self.lists) + 1)  # -1 stands for no word, and comes last
        order = np.argsort(known[windows.rows], axis=1, kind="stable")
        rarest = known[windows.rows[np.arange(len(order)), order[:, 0]]] if len(order) else np.zeros(0, np.int64)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        alive = np.flatnonzero(rarest > 0)
        for a, b in _parts(np.cumsum(rarest[alive] * (2 * slop + 1)) // CANDIDATES):
            chosen = alive[a:b]
            size = rarest[chosen]
            window = np.repeat(chosen, size)
            posting = np.arange(size.sum()) + np.repeat(self.first[windows.rows[chosen, order[chosen, 0]]] - np.cumsum(size) + size,
                                                        size)
            start = self.lists[posting] % self.span - order[window, 0]
            if slop:
                start = (start[:, None] + np.arange(-slop, slop + 1)).ravel()
                window = np.repeat(window, 2 * slop + 1)
            for n in range(1, windows.rows.shape[1]):
                offset = order[window, n]
                term = windows.rows[window, offset]
                wanted = term * self.span + start + offset
                near = self.lists[np.minimum(np.searchsorted(self.lists, wanted - slop), len(self.lists) - 1)]
                kept = (term < 0) | ((near >= wanted - slop) & (near <= wanted + slop))
                window, start = window[kept], start[kept]
            found.append((window, start))
        window, start = (np.concatenate(c) for c in zip(*found, strict=True))
        doc = np.searchsorted(self.starts, start, side="right") - 1
        kept = (start >= 0) & (start + windows.size[window] <= self.starts[doc] + self.sizes[doc])
        return window[kept], start[kept]

    def passages(self, windows: Windows, slop: int) -> dict[str, np.ndarray]:
        """Matches of each document and item, joined where they touch; first and last-plus-one word of each."""
        window, start = self.matches(windows, slop)
        doc, item, size = np.searchsorted(self.starts, start, side="right") - 1, windows.item[window], windows.size[window]
        order = np.lexsort((start, item, doc))
        doc, item, start, size = doc[order], item[order], start[order], size[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > start[:-1] + size[:-1])
        first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(new)) - 1
        return {"doc": doc[first], "item": item[first], "start": start[first] - self.starts[doc[first]],
                "end": (start + size)[last] - self.starts[doc[first]]} if len(doc) else dict.fromkeys(
            ("doc", "item", "start", "end"), np.zeros(0, np.int64))


def _search(batches: Iterator[pa.RecordBatch], length: int, slop: int) -> Iterator[pa.RecordBatch]:
    """Every document of every shard with its matches among one block of items."""
    block, windows = None, None
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in ("shard", "sizes", "terms", "counts", "places", "block")}
            items = batch.column("items")[i].values
            items = pa.array([], batch.schema.field("items").type.value_type) if items is None else items
            if windows is None or block != row["block"]:
                block, windows = row["block"], Windows(byte_texts(items.field("text")), length)
            shard = Shard(row, windows.terms)
            found = shard.passages(windows, 0) | {"exact": None}
            found["exact"] = np.ones(len(found["doc"]), bool)
            if slop:
                near = shard.passages(windows, slop)
                pairs = near["doc"] * (len(items) + 1) + near["item"]
                only = ~np.isin(pairs, found["doc"] * (len(items) + 1) + found["item"])
                found = {k: np.concatenate([v, near[k][only] if k in near else np.zeros(only.sum(), bool)])
                         for k, v in found.items()}
            order = np.argsort(found["doc"], kind="stable")
            offsets = np.searchsorted(found["doc"][order], np.arange(len(shard.sizes) + 1)).astype(np.int32)
            matches = pa.StructArray.from_arrays(
                [items.field("item").take(pa.array(found["item"][order])),
                 *(pa.array(found[k][order], pa.int32()) for k in ("start", "end")), pa.array(found["exact"][order])],
                names=["item", "start", "end", "exact"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(shard.sizes), row["shard"])), pa.array(np.arange(len(shard.sizes), dtype=np.int32)),
                 batch.column("ids")[i].values, pa.array(shard.sizes), pa.ListArray.from_arrays(pa.array(offsets), matches)],
                names=["shard", "at", "id", "n_words", "matches"])


def build_index(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the positional index of all documents to the shared folder, and return it."""
    kind = docs.schema[id_column].dataType.simpleString()
    return cut_lineage(map_batches(docs.select(F.col(id_column), F.col(text).cast("string")), _index,
                                   f"shard long, ids array<{kind}>, sizes binary, terms binary, counts binary, "
                                   "places binary"), "word_index")


def find_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
                  item_column: str = "item_id", item_text: str = "text", window: int = 10, slop: int = 0) -> DataFrame:
    """Where documents hold ``window`` consecutive words of an item; an item of fewer words is one window.

    Words are runs of letters, digits and characters beyond ASCII, compared in lower case (A-Z only). Returns for each
    document its id, ``n_words``, ``n_hit`` (words inside exact matches) and ``matches``: ``item``, ``start`` and ``end``
    (first word, and the one after the last) and ``exact``. Matches of one item that touch are joined. With ``slop``, items
    without an exact match are also returned where each word of a window is at most that many places off.

    Each row is a document of its own: ids may repeat or be null. Null and empty texts have no words. Items without words
    match nothing, and an empty table of items leaves all documents without matches. Other columns are ignored. Items are
    searched for in blocks of about a million characters, each against all shards.
    """
    if not 0 <= slop < GAP // 2 - 1:
        raise ValueError(f"slop must be less than {GAP // 2 - 1}")
    index = build_index(docs, id_column, text)
    known = items.select(F.col(item_column).alias("item"), F.col(item_text).cast("string").alias("text"))
    blocks = -(-(known.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARS)
    kind, item_kind = (t.dataType.simpleString() for t in (docs.schema[id_column], items.schema[item_column]))
    found = search_in_blocks(index, known, known.columns, blocks, "items", partial(_search, length=window, slop=slop),
                             f"shard long, at int, id {kind}, n_words long, "
                             f"matches array<struct<item:{item_kind},start:int,end:int,exact:boolean>>")
    if blocks > 1:
        found = found.groupBy("shard", "at").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                                                 F.flatten(F.collect_list("matches")).alias("matches"))
    exact = F.array_sort(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: F.struct(m["start"], m["end"])))
    covered = F.aggregate(exact, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")), lambda seen, m: F.struct(
        F.greatest(seen["end"], m["end"]).alias("end"),
        (seen["words"] + F.greatest(F.lit(0), m["end"] - F.greatest(seen["end"], m["start"]))).alias("words")))
    return found.select(F.col("id").alias(id_column), "n_words", covered["words"].alias("n_hit"), "matches")
