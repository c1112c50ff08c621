"""CSV files read by many tasks each, although quoted fields may hold line breaks.

Spark can cut a text file into splits at any line, but whether a line break ends a record depends on all quotes before it.
So quotes are counted per split first. The running parity of the counts tells for each split whether it starts inside a
quoted field, and every task can then put its lines together to records on its own. Only records that reach over the end of
a split are joined from their parts in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.session import cut_lineage, ship_package

SPLIT = ["file", "block"]
HEAD, TAIL = 0, 1  # the end of a record that an earlier split began, and the beginning of one that a later split ends
OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000", "emptyValue": ""}


class _Split:
    """The lines of one split, put together to records as they arrive."""

    def __init__(self, key: tuple[str, int], inside: bool):
        self.key, self.open, self.header = key, int(inside), key[1] == 0
        self.waiting: list[str] = []
        self.part = HEAD if inside else TAIL

    def records(self, lines: pa.Array) -> Iterator[tuple[pa.Array, int | None]]:
        """Whole records, and apart from them the end of a record that began earlier."""
        after = (self.open + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
        before = np.concatenate([[self.open], after[:-1]])
        self.open = int(after[-1])
        alone = (before == 0) & (after == 0)
        if self.header and not self.waiting and alone[0]:
            alone[0], self.header = False, False
        yield lines.filter(pa.array(alone)), None
        start = 0
        for end in np.flatnonzero((before == 1) & (after == 0)).tolist():
            first = end - int(np.argmax(before[start:end + 1][::-1] == 0)) if (before[start:end + 1] == 0).any() else start
            record = "\n".join([*self.waiting, *lines.slice(first, end + 1 - first).to_pylist()])
            whole, header = self.part == TAIL, self.header
            self.waiting, self.part, self.header, start = [], TAIL, False, end + 1
            if not (whole and header):
                yield pa.array([record]), None if whole else HEAD
        if self.open:
            closed = np.flatnonzero(before[start:] == 0)
            self.waiting += lines.slice(start + int(closed[-1]) if len(closed) else start).to_pylist()


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = None

    def rows(texts: pa.Array, part: int | None) -> pa.RecordBatch:
        file, block = (None, None) if part is None else split.key
        columns = [pa.repeat(pa.scalar(v, t), len(texts)) for v, t in ((file, pa.string()), (block, pa.int64()), (part, pa.int32()))]
        return pa.RecordBatch.from_arrays([texts.cast(pa.string()), *columns], names=["record", *SPLIT, "part"])

    def rest() -> Iterator[pa.RecordBatch]:
        if split is not None and split.waiting:
            yield rows(pa.array(["\n".join(split.waiting)]), split.part)

    for batch in batches:
        file, block = (batch.column(name) for name in SPLIT)
        changed = pc.or_(pc.not_equal(file.slice(1), file.slice(0, len(file) - 1)),
                         pc.not_equal(block.slice(1), block.slice(0, len(block) - 1))) if len(file) > 1 else pa.array([], pa.bool_())
        edges = [0, *(np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1).tolist(), len(file)]
        for start, end in zip(edges, edges[1:], strict=False):
            if start == end:
                continue
            key = file[start].as_py(), block[start].as_py()
            if split is None or split.key != key:
                yield from rest()
                split = _Split(key, batch.column("inside")[start].as_py())
            for texts, part in split.records(batch.column("line").slice(start, end - start)):
                yield rows(texts, part)
    yield from rest()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files at ``path``, without their headers, as text in a column ``record``.

    Fields are quoted as in RFC 4180, and lines end in LF or CRLF. Blank lines between records are left out.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    order = Window.partitionBy("file").orderBy("block")
    after = F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, 0))
    splits = cut_lineage(lines.groupBy(*SPLIT).agg(F.sum(quotes).alias("quotes"))
                         .select(*SPLIT, ((after - F.col("quotes")) % 2 == 1).alias("inside"), (after % 2 == 1).alias("open")),
                         "csv_splits")
    # One row for each split of many megabytes, and a broadcast join keeps the lines in order.
    placed = lines.join(F.broadcast(splits.filter("inside")), SPLIT, "left").select(
        "line", *SPLIT, F.coalesce("inside", F.lit(False)).alias("inside"))
    found = placed.mapInArrow(_records, "record string, file string, block long, part int")
    records = found.filter("part is null").select("record")
    if not splits.filter("open").isEmpty():
        number = F.sum("part").over(Window.partitionBy("file").orderBy("block", "part"))
        pieces = F.array_sort(F.collect_list(F.struct("block", "part", "record")))
        records = records.unionByName(
            found.filter("part is not null").withColumn("number", number).groupBy("file", "number")
            .agg(F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record")).select("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).filter("record <> ''")


def read_column(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One column of CSV files with equal headers; an empty field is an empty text."""
    header = spark.read.options(header=True, **OPTIONS).csv(path).columns
    schema = ", ".join(f"`{i}` string" for i in range(len(header)))
    fields = F.from_csv("record", schema, OPTIONS)
    return read_records(spark, path).select(F.coalesce(fields[str(header.index(name))], F.lit("")).alias(name))
