"""Token ids of a corpus in Arrow stream files that open without copying.

Each file holds record batches of equal size. A row is one sequence: ``ids``, a fixed-size list of token ids, and
``mask``, a fixed-size list that is false on the padding after the last document. Sequence ``i`` of a file is row
``i % rows`` of batch ``i // rows``, so a memory-mapped file gives any sequence as a view of its bytes.
Documents lie end to end in ascending order of their ids, first within a file and then from file to file. Beside each
file of sequences, one of ``id, start, length`` says where its documents lie.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import map_batches
from footfall.llm.pieces import encoder, tokenizer_spec

ROWS = 256  # sequences in a record batch


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a folder or file as Spark names it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write(batches: Iterator[pa.RecordBatch], folder: str, spec: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    """Write one task's documents; returns one row that names the files.

    Names are new for each attempt, and readers go by the returned rows, so a repeated task leaves no trace in the data.
    """
    encode, end = encoder(spec).encode, np.uint32(end_id).tobytes()
    kind = np.uint16 if encoder(spec).tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)})
    store, path = file_system(folder)
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
    room, total, index = length * ROWS, 0, None
    waiting = np.zeros(0, kind)

    def sequences(ids: np.ndarray) -> pa.RecordBatch:
        known = len(ids)
        ids = np.concatenate([ids, np.zeros(-known % room, kind)])
        return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                                           pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < known), length)],
                                          schema=schema)

    with store.open_output_stream(f"{path}/{name}.arrow") as out, pa.ipc.new_stream(out, schema) as file, \
            store.open_output_stream(f"{path}/{name}.docs.arrow") as docs_out:
        for batch in batches:
            located = pa.schema({"id": batch.schema.field(0).type, "start": pa.int64(), "length": pa.int64()})
            index = index or pa.ipc.new_stream(docs_out, located)
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                encoded = [encode(text or "") + end for text in part.column(1).to_pylist()]
                sizes = np.array([len(e) // 4 for e in encoded], np.int64)
                starts = total + np.cumsum(sizes) - sizes
                total += int(sizes.sum())
                index.write_batch(pa.RecordBatch.from_arrays([part.column(0), pa.array(starts), pa.array(sizes)],
                                                             schema=located))
                waiting = np.concatenate([waiting, np.frombuffer(b"".join(encoded), np.uint32).astype(kind)])
                while len(waiting) >= room:
                    file.write_batch(sequences(waiting[:room]))
                    waiting = waiting[room:]
        if len(waiting):
            file.write_batch(sequences(waiting))
        if index:
            index.close()
    yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                      "file": [f"{folder}/{name}"], "tokens": pa.array([total], pa.int64())})


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                 end_id: int = 1, length: int = 1024) -> DataFrame:
    """Tokenise every document, add ``end_id`` to each, and write the ids below ``folder``, which all executors share.

    Returns the files in order: ``file``, ``tokens`` and ``start`` (tokens in earlier files). A null or empty text is one
    token. Rows with equal ids are ordered by their texts, and null ids come first.
    """
    store, path = file_system(folder)
    store.create_dir(path)
    ordered = (docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    written = map_batches(ordered, partial(_write, folder=folder, spec=tokenizer_spec(tokenizer_file), end_id=end_id,
                                           length=length), "part int, file string, tokens long")
    # One row per file.
    files = sorted(tuple(r) for r in written.collect())
    starts = np.cumsum([0, *(f[2] for f in files)]).tolist()
    return docs.sparkSession.createDataFrame([(f[1], f[2], s) for f, s in zip(files, starts, strict=False)],
                                             "file string, tokens long, start long")


class Sequences:
    """Random access to the sequences of one file, as views of the mapped file where it is local."""

    def __init__(self, file: str):
        self.store, path = file_system(file)
        local = isinstance(self.store, fs.LocalFileSystem)
        self.source = pa.memory_map(f"{path}.arrow") if local else self.store.open_input_file(f"{path}.arrow")
        self.batches = list(pa.ipc.open_stream(self.source))
        self.docs = pa.ipc.open_stream(self.store.open_input_file(f"{path}.docs.arrow")).read_all()
        self.length = self.batches[0].schema.field("ids").type.list_size if self.batches else 0

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def __getitem__(self, i: int) -> np.ndarray:
        ids = self.batches[i // ROWS].column("ids").values
        return ids.to_numpy()[i % ROWS * self.length:(i % ROWS + 1) * self.length]

    def mask(self, i: int) -> np.ndarray:
        row = self.batches[i // ROWS].column("mask").slice(i % ROWS, 1)
        return row.flatten().to_numpy(zero_copy_only=False)

    def tokens(self, start: int, length: int) -> Iterator[np.ndarray]:
        """The ids of a run of tokens, one view for each record batch that it touches."""
        room, end = ROWS * self.length, start + length
        for number in range(start // room, -(-end // room)):
            ids = self.batches[number].column("ids").values.to_numpy()
            yield ids[max(0, start - number * room):end - number * room]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            source = Sequences(file)
            for docs in source.docs.to_batches():
                checks = []
                for start, length in zip(docs.column(1).to_pylist(), docs.column(2).to_pylist(), strict=True):
                    check = 0
                    for ids in source.tokens(start, length):
                        check = zlib.crc32(ids.astype("<u4"), check)
                    checks.append(check)
                yield pa.RecordBatch.from_arrays(
                    [docs.column(0), pa.array(docs.column(1).to_numpy() + first), docs.column(2),
                     pa.array(checks, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Where each written document lies and a checksum of its ids, all from the files that ``write_tokens`` named.

    Columns: ``id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32`` (ids at 32 bits).
    """
    each = files.select("file", "start").repartition(max(1, files.count()), "file")
    return map_batches(each, _read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
