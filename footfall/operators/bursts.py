"""The debounce: which association times of each user are kept.

A time is kept when it is more than the debounce interval after the last kept
one of its user. Only distinct times matter, so nothing else of an event is
read here. A user's timeline is cut into chunks that are worked on apart:

1. For each chunk, the last time kept in it is found for every time at which
   its chain can begin. Chains of many chunks are followed at once.
2. Each user's chunks are taken in order, and the last time kept before each
   one is looked up from step 1. This reads a few numbers per chunk.
3. Each chunk's chain is followed from there, and its times are returned.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.session import ship_package

CHUNK = ["user_id", "chunk"]


class _Chains:
    """The times of whole chunks, sorted, and where each one's chain goes next."""

    def __init__(self, rows: pa.Table, interval: int, width: int):
        self.rows, self.times = rows, rows["us"].to_numpy()
        new = _starts(rows)
        self.first = np.flatnonzero(new)
        self.group = np.cumsum(new) - 1
        self.begin = self.times[self.first]
        # Places on one axis, on which chunks lie further apart than the interval.
        self.span = width + interval + 1
        self.places = self.group * self.span + self.times - self.begin[self.group]
        self.next = self.after(self.places + interval, self.group)

    def after(self, places: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The first row of each group after a place, or -1."""
        found = np.searchsorted(self.places, places, side="right")
        inside = (found < len(self.places)) & (self.group[np.minimum(found, len(self.group) - 1)] == group)
        return np.where(inside, found, -1)


def _starts(rows: pa.Table) -> np.ndarray:
    new = np.ones(len(rows), bool)
    for name in CHUNK:
        column = rows[name].combine_chunks()
        changed = pc.not_equal(column.slice(1), column.slice(0, len(rows) - 1)).to_numpy(zero_copy_only=False)
        new[1:] = changed if name == CHUNK[0] else new[1:] | changed
    return new


def _whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, cut between chunks only."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        if len(rows):
            last = int(np.flatnonzero(_starts(rows))[-1])
            if last:
                yield rows.slice(0, last)
            rest = rows.slice(last)
    if rest is not None:
        yield rest


def _last_kept(batches: Iterator[pa.RecordBatch], interval: int, width: int) -> Iterator[pa.RecordBatch]:
    """Per chunk, its last kept time for each range of times at which the chain can begin."""
    for rows in _whole_chunks(batches):
        c = _Chains(rows, interval, width)
        end = np.where(c.next < 0, np.arange(len(c.next)), c.next)
        while (end[end] != end).any():
            end = end[end]
        # The last time kept earlier lies before the first one here, so a chain begins within the interval or right after it.
        offset = c.places - c.group * c.span
        begins = np.concatenate([[True], (offset[:-1] < interval)]) | (offset < interval)
        begins[c.first] = True
        changes = np.concatenate([(end[1:] != end[:-1]) | ~begins[1:], [True]])
        chosen = np.flatnonzero(begins & changes)
        sizes = np.bincount(c.group[chosen], minlength=len(c.first))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [*(rows[name].combine_chunks().take(pa.array(c.first)) for name in CHUNK),
             pa.ListArray.from_arrays(offsets, pa.array(c.times[chosen])),
             pa.ListArray.from_arrays(offsets, pa.array(c.times[end[chosen]]))], names=[*CHUNK, "until", "last"])


def _kept_before(batches: Iterator[pa.RecordBatch], interval: int) -> Iterator[pa.RecordBatch]:
    """Per chunk, the last time kept before it; chunks come in order for each user."""
    user = kept = None
    for batch in batches:
        before = []
        for own, until, last in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
            if own != user:
                user, kept = own, None
            before.append(kept)
            begin = 0 if kept is None else bisect_right(until, kept + interval)
            kept = last[begin] if begin < len(last) else kept
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(before, pa.int64())],
                                         names=[*CHUNK, "before"])


def _follow(batches: Iterator[pa.RecordBatch], interval: int, width: int) -> Iterator[pa.RecordBatch]:
    """The kept times of each chunk."""
    for rows in _whole_chunks(batches):
        c = _Chains(rows, interval, width)
        before = rows["before"].combine_chunks().take(pa.array(c.first)).fill_null(-2**62).to_numpy()
        groups = np.arange(len(c.first))
        at = c.after(groups * c.span + np.maximum(before + interval - c.begin, -1), groups)
        kept = np.zeros(len(c.times), bool)
        while len(at := at[at >= 0]):
            kept[at] = True
            at = c.next[at]
        if kept.any():
            yield rows.select([*CHUNK, "us"]).filter(pa.array(kept)).combine_chunks().to_batches()[0]


def kept_times(times: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Kept times ``user_id, chunk, us`` among rows of ``user_id, chunk, us``."""
    ship_package(times.sparkSession)
    interval, width = site.debounce_us, site.chunk_us

    def ordered(rows: DataFrame) -> DataFrame:
        return rows.repartition(*CHUNK).distinct().sortWithinPartitions(*CHUNK, "us")

    last = ordered(times.select(*CHUNK, "us")).mapInArrow(
        partial(_last_kept, interval=interval, width=width),
        "user_id string, chunk bigint, until array<bigint>, last array<bigint>")
    before = last.repartition("user_id").sortWithinPartitions(*CHUNK).mapInArrow(
        partial(_kept_before, interval=interval), "user_id string, chunk bigint, before bigint")
    return ordered(times.select(*CHUNK, "us").join(before, CHUNK)).mapInArrow(
        partial(_follow, interval=interval, width=width), "user_id string, chunk bigint, us bigint")
