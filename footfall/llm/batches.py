"""Helpers shared by the corpus operators: Arrow batch functions and hashes of word spans."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import cut_lineage, ship_package

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors first."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


PASS_BLOCKS = 16


def search_in_blocks(rows: DataFrame, asked: DataFrame, key: list[str], blocks: int, name: str,
                     function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str,
                     how: str = "left") -> DataFrame:
    """Run ``function`` on each row beside every block of a query set, whose rows are in the array ``name``.

    ``asked`` is dealt over ``blocks`` by ``key``, so that a block stays small. Blocks are broadcast, and rows are never
    shuffled for them. At most ``PASS_BLOCKS`` are broadcast at once; with more, each pass over the rows is written.
    """
    dealt = asked.withColumn("block", F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int"))
    found = []
    for first in range(0, blocks, PASS_BLOCKS):
        last = min(first + PASS_BLOCKS, blocks) - 1
        grouped = dealt.filter(F.col("block").between(first, last)).groupBy("block").agg(
            F.collect_list(F.struct(*asked.columns)).alias(name))
        beside = rows.withColumn("block", F.explode(F.sequence(F.lit(first), F.lit(last)))).join(F.broadcast(grouped), "block", how)
        part = map_batches(beside, function, schema)
        found.append(part if blocks <= PASS_BLOCKS else cut_lineage(part, "block_results"))
    return reduce(DataFrame.unionByName, found)


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null reads as the empty text."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


class _Powers:
    """Powers of the multiplier and of its inverse, grown to the longest text seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, size: int) -> None:
        if len(cls.up) < size:
            size = 1 << (size - 1).bit_length()
            for name, factor in (("up", _MULTIPLIER), ("down", _INVERSE)):
                table = np.full(size, factor, np.uint64)
                table[0] = 1
                setattr(cls, name, np.cumprod(table, dtype=np.uint64))


class WordSpans:
    """Hashes of any run of words of one text, each in constant time.

    A polynomial hash is summed once over the words joined by single spaces;
    the hash of a run is a difference of two sums, moved to a common origin.
    """

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        _Powers.reach(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[text] * _Powers.up[:len(text)], dtype=np.uint64, out=self.sums[1:])
        ends = np.flatnonzero(text == 32)
        #: Byte where each word starts, and one more entry for the end of the text.
        self.starts = np.concatenate([[0], ends + 1])

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words ``first`` up to, not including, ``last``; elementwise."""
        begin = self.starts[first]
        return mix((self.sums[self.starts[last]] - self.sums[begin]) * _Powers.down[begin])
