"""Removal of passages that occur more than once in a corpus, by suffix trees over prefix groups.

A passage of ``length`` words that occurs twice is an inner node, at least that deep, of the suffix tree of all texts. The
tree is never built whole. Suffixes are grouped by a prefix, and each group's subtree is built on its own:

1. **Prefixes.** The first ``length`` words of a suffix pick one ``prefix`` words long piece of themselves by its smallest
   hash. A suffix belongs to the group of its piece, so its prefix runs up to the end of that piece. Equal passages pick equal
   pieces. Neighbouring suffixes mostly share one and travel as one stretch of text. Groups of a single stretch hold no
   repeat and are dropped before any text moves.
2. **Group size.** A group of more than ``group_size`` suffixes is split by the longest useful prefix, all ``length`` words.
3. **Subtrees.** A task sorts the suffixes of its groups by their words, doubling the compared depth each time. Suffixes that
   still agree after ``length`` words lie below one deep inner node. Neighbouring ones merge into maximal repeats.

Hashes only choose groups; repeats are found by comparing words. A passage in very many texts doesn't gather in one task:
stretches with equal words are settled where they are read, and only the first of them is sent on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.batches import WordSpans, byte_texts, map_batches
from footfall.session import cut_lineage

ROW, SPANS, COPY, AGAIN = "__row", "__spans", "__copy", "__again"
SPAN_SCHEMA = f"{ROW} long, start int, n int"
PIECE_SCHEMA = f"key long, {SPAN_SCHEMA}, suffixes long"
STRETCH_SCHEMA = f"key long, {SPAN_SCHEMA}, again boolean, words binary"
GROUP_SIZE = 1 << 19
STRETCH_BYTES = 16 << 20  # text of stretches held at once while equal ones are looked for
TREE_ROWS = 1 << 13  # small groups are worked on together, up to about this many stretches


def _picked(spans: WordSpans, n_words: int, length: int, prefix: int) -> np.ndarray:
    """For each window of a text, the word where its picked piece starts."""
    at = np.arange(n_words - prefix + 1)
    pieces = spans.hashes(at, at + prefix)
    windows = np.lib.stride_tricks.sliding_window_view(pieces, length - prefix + 1)
    return windows.argmin(axis=1) + np.arange(len(windows))


def _spans(row: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(start.astype(np.int32)),
                                       pa.array(n.astype(np.int32))], names=[ROW, "start", "n"])


def _pieces(batches: Iterator[pa.RecordBatch], text: str, length: int, prefix: int) -> Iterator[pa.RecordBatch]:
    """The picked pieces of every text, each with the ``n`` suffixes from ``start`` that it groups.

    Pieces that repeat inside one batch are settled (n < 0); one row without suffixes of its own (n = 0) tells other tasks.
    """
    for batch in batches:
        parts: list[tuple[np.ndarray, ...]] = []
        for row, body in zip(batch.column(ROW).to_pylist(), byte_texts(batch.column(text)), strict=True):
            words = body.split()
            if len(words) < length:
                continue
            spans = WordSpans(words)
            picked = _picked(spans, len(words), length, prefix)
            start = np.concatenate([[0], np.flatnonzero(np.diff(picked)) + 1])
            n = np.diff(np.concatenate([start, [len(picked)]]))
            key = spans.hashes(picked[start], picked[start] + prefix).view(np.int64)
            parts.append((key, np.full(len(start), row, np.int64), start, n))
        if not parts:
            continue
        key, row, start, n = (np.concatenate(column) for column in zip(*parts, strict=True))
        _, first, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        total = np.bincount(group, n).astype(np.int64)
        settled, told = count[group] > 1, first[count > 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.where(settled, row, key), key[told]])),
             *_spans(np.concatenate([row, row[told]]), np.concatenate([start, start[told]]),
                     np.concatenate([np.where(settled, -n, n), np.zeros(len(told), n.dtype)])).columns,
             pa.array(np.concatenate([np.where(settled, 0, n), total[count > 1]]))],
            names=["key", ROW, "start", "n", "suffixes"])


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Rows sorted by key as tables of about ``rows`` rows or more that never split a key; settled rows come as they are."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        settled = pc.less(table["n"], 0)
        yield table.filter(settled)
        held.append(table.filter(pc.invert(settled)))
        if sum(map(len, held)) >= rows:
            table = pa.concat_tables(held)
            keys = table["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            yield table[:last]
            held = [table[last:]]
    if held:
        yield pa.concat_tables(held)


def _repeated_pieces(batches: Iterator[pa.RecordBatch], group_size: int) -> Iterator[pa.RecordBatch]:
    """Suffixes whose piece occurs again. A group that is too large is named by a row with its key and ``start`` -1."""
    for table in _whole_groups(batches, TREE_ROWS):
        key, row, start, n, suffixes = (table[c].to_numpy() for c in ("key", ROW, "start", "n", "suffixes"))
        if not len(key):
            continue
        if n[0] < 0:
            yield _spans(row, start, -n)
            continue
        keys, group = np.unique(key, return_inverse=True)
        again = np.bincount(group, np.where(n == 0, 2, 1))[group] > 1
        large = keys[np.bincount(group, suffixes) > group_size]
        take = again & (n > 0)
        yield _spans(np.concatenate([row[take], large]), np.concatenate([start[take], np.full(len(large), -1)]),
                     np.concatenate([n[take], np.zeros(len(large), n.dtype)]))


def _stretches(batches: Iterator[pa.RecordBatch], id_column: str, text: str, length: int, prefix: int,
               large: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches of neighbouring suffixes of one group, with the words that their first ``length`` words span.

    Of stretches with equal words, the first by id, row and start is sent on, marked as occurring again. The others are settled.
    """
    for batch in batches:
        by_id = pa.table([batch.column(id_column), batch.column(ROW)], ["id", "row"])
        batch = batch.take(pc.sort_indices(by_id, [("id", "ascending"), ("row", "ascending")], null_placement="at_end"))
        copies = batch.column(COPY).to_pylist() if COPY in batch.schema.names else [1] * batch.num_rows
        twice = batch.column(AGAIN).to_pylist() if AGAIN in batch.schema.names else [False] * batch.num_rows
        sent: dict[bytes, list] = {}
        settled: list[list] = []
        ids: list[int] = []
        held = 0

        def found() -> pa.RecordBatch:
            rows = [(*place, words) for words, place in sent.items()] + [(*place, None) for place in settled]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary())
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, types, strict=True)),
                 batch.column(id_column).take(pa.array(ids + [0] * len(settled), pa.int64()))],
                names=["key", ROW, "start", "n", "again", "words", "id"])

        for at, (row, body, wanted) in enumerate(zip(batch.column(ROW).to_pylist(), byte_texts(batch.column(text)),
                                                     batch.column(SPANS).to_pylist(), strict=True)):
            if copies[at] > 1:
                continue  # the first of these equal rows stands for all
            words = body.split()
            spans, body = WordSpans(words), b" ".join(words)
            picked = _picked(spans, len(words), length, prefix)
            start = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in wanted]))
            piece = picked[start]
            key = spans.hashes(piece, piece + prefix).view(np.int64)
            split = np.isin(key, large)
            key = np.where(split, spans.hashes(start, start + length).view(np.int64), key)
            heads = np.flatnonzero(np.concatenate([[True], (np.diff(start) > 1) | (np.diff(piece) != 0) | split[1:]]))
            sizes = np.diff(np.concatenate([heads, [len(start)]]))
            first = start[heads]
            begin, end = spans.starts[first], spans.starts[first + sizes + length - 1] - 1
            for k, s, n, a, b in zip(key[heads].tolist(), first.tolist(), sizes.tolist(), begin.tolist(), end.tolist(),
                                     strict=True):
                stretch = body[a:b]
                if stretch not in sent:
                    sent[stretch] = [k, row, s, n, twice[at]]
                    ids.append(at)
                    held += b - a
                else:
                    sent[stretch][4] = True
                    if settled and settled[-1][1] == row and settled[-1][2] - settled[-1][3] == s:
                        settled[-1][3] -= n
                    else:
                        settled.append([row, row, s, -n, True])
                if held > STRETCH_BYTES:
                    yield found()
                    sent, settled, ids, held = {}, [], [], 0
        yield found()


def _deep_nodes(words: pa.Array, at: np.ndarray, length: int) -> np.ndarray:
    """The node at depth ``length`` below which the suffix from each of the given words lies.

    Nodes are numbered in the order of their words' first appearance; each step sorts suffixes by twice as many words.
    """
    node, depth = words.dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while 2 * depth <= length:
        node = np.unique(node[:-depth] * (len(words) + 1) + node[depth:], return_inverse=True)[1]
        depth *= 2
    return np.unique(node[at] * (len(words) + 1) + node[at + length - depth], return_inverse=True)[1]


def _subtrees(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Maximal repeats from the subtree of each group. With ``keep_first``, first copies get a negative size."""
    for table in _whole_groups(batches, TREE_ROWS):
        row, start, n = (table[c].to_numpy() for c in (ROW, "start", "n"))
        if not len(row):
            continue
        if n[0] < 0:
            yield _spans(row, start, -n)
            continue
        words = pc.split_pattern(table["words"].combine_chunks(), b" ")
        sizes = pc.list_value_length(words).to_numpy().astype(np.int64)
        stretch = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(stretch)) - np.repeat(np.cumsum(n) - n, n)
        node = _deep_nodes(words.flatten(), (np.cumsum(sizes) - sizes)[stretch] + offset, length)
        again = table["again"].to_numpy()[stretch]
        _, first = np.unique(node, return_index=True)
        repeated = np.flatnonzero((np.bincount(node, 1 + again) > 1)[node])
        sign = np.ones(len(node), np.int64)
        if keep_first:
            sign[first] = -1
        stretch, begin, sign = stretch[repeated], (start[stretch] + offset)[repeated], sign[repeated]
        if len(repeated):
            heads = np.flatnonzero(np.concatenate([[True], (np.diff(stretch) != 0) | (np.diff(begin) != 1)
                                                   | (np.diff(sign) != 0)]))
            yield _spans(row[stretch[heads]], begin[heads], np.add.reduceat(sign, heads))


def _by_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy(ROW).agg(F.collect_list(F.struct("start", "n")).alias(SPANS))


def _covered(n_words: int, start: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """Whether each word lies in one of the windows."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + n + length - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(batches: Iterator[pa.RecordBatch], text: str, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts, removed = [], [], []
        copies = batch.column(COPY).to_pylist() if COPY in batch.schema.names else [1] * batch.num_rows
        for body, spans, copy in zip(byte_texts(batch.column(text)), batch.column(SPANS).to_pylist(), copies, strict=True):
            words = body.split()
            counts.append(len(words))
            if spans and copy > 1:
                words = []  # an equal row comes before this one
            elif spans:
                start, n = np.array([s["start"] for s in spans]), np.array([s["n"] for s in spans])
                gone = _covered(len(words), start[n > 0], n[n > 0], length)
                gone &= ~_covered(len(words), start[n < 0], -n[n < 0], length)
                words = [words[i] for i in np.flatnonzero(~gone).tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words) if removed[-1] else None)
        # A text without repeats stays as it is, null included.
        old = batch.column(text)
        new = pa.array(kept, pa.binary()).cast(pa.string())
        result = {name: batch.column(name) for name in batch.schema.names if name not in (ROW, SPANS, COPY, AGAIN)}
        result[text] = pc.coalesce(new, old.cast(pa.string()))
        yield pa.RecordBatch.from_pydict(result | {"n_words": pa.array(counts, pa.int64()),
                                                   "n_removed": pa.array(removed, pa.int64())})


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 35,
                   prefix: int = 12, keep_first: bool = False, group_size: int = GROUP_SIZE) -> DataFrame:
    """Remove every word covered by a run of ``length`` words that also starts anywhere else in the corpus.

    Words are runs of characters other than ASCII white space, compared exactly. All copies of a repeated passage go,
    and overlapping copies inside one text count. Returns the columns of ``docs`` with the text cut, and ``n_words`` and
    ``n_removed`` (both long; input columns of these names are replaced). A text that loses words keeps the others joined
    by single spaces; any other text is returned unchanged, and a null or empty one has no words. Rows may repeat and ids
    may be null or repeated: each row counts as a text of its own. An empty table gives an empty result.

    With ``keep_first``, the first copy of each repeated run stays whole: the one with the smallest id (null comes last),
    then the earliest start. So every passage is still in the corpus, and a word goes only if no first copy covers it.

    The keys of groups with more than ``group_size`` suffixes are collected: at most eight bytes for each ``group_size`` words
    of the corpus.
    """
    if not 0 < prefix < length:
        raise ValueError("prefix must be shorter than length")
    docs = docs.drop("n_words", "n_removed")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    keyed = docs.withColumn(ROW, F.xxhash64(id_column, text))
    pieces = map_batches(keyed.select(ROW, text), partial(_pieces, text=text, length=length, prefix=prefix), PIECE_SCHEMA)
    found = cut_lineage(map_batches(pieces.repartition("key").sortWithinPartitions("key"),
                                    partial(_repeated_pieces, group_size=group_size), SPAN_SCHEMA), "repeated-pieces")
    large = np.array([r[0] for r in found.filter("start < 0").select(ROW).collect()], np.int64)
    candidates = _by_text(found.filter("start >= 0"))
    if keep_first:
        # Equal rows have equal texts, so it doesn't matter which of them gets which number.
        equal = Window.partitionBy(ROW).orderBy(ROW)
        keyed = keyed.withColumns({COPY: F.row_number().over(equal), AGAIN: F.lead(F.lit(True), 1, False).over(equal)})
    # Both joins take the same columns, so that Spark shuffles the texts once and reads them twice.
    stretches = map_batches(
        keyed.join(candidates, ROW),
        partial(_stretches, id_column=id_column, text=text, length=length, prefix=prefix, large=large),
        f"{STRETCH_SCHEMA}, id {docs.schema[id_column].dataType.simpleString()}")
    ordered = stretches.repartition("key").sortWithinPartitions("key", F.asc_nulls_last("id"), ROW, "start")
    repeats = _by_text(map_batches(ordered.drop("id"), partial(_subtrees, length=length, keep_first=keep_first), SPAN_SCHEMA))
    return map_batches(keyed.join(repeats, ROW, "left"), partial(_cut, text=text, length=length),
                       f"{schema}, n_words long, n_removed long")
