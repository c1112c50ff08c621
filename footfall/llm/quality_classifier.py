"""Quality scores of whole texts from a classifier that learns which passages to attend to.

A document is a bag of passages with one label. The model (``bags.AttentionClassifier``) is trained on the driver, on a
bounded sample of labelled documents; every document is then scored on the executors. Only the text feeds a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.bags import AttentionClassifier, passages, spread_passages
from footfall.llm.batches import byte_texts, map_batches

PART = 64  # training documents whose passages are in memory at once


def held_out(id_column: Column) -> Column:
    """A fixed quarter of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _features(batches: Iterator[pa.RecordBatch], max_passages: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = byte_texts(batch.column(0))
        for at in range(0, len(texts), PART):
            found, counts = passages([spread_passages(t, max_passages) for t in texts[at:at + PART]])
            parts = np.split(found, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary()),
                                              batch.column(1).slice(at, PART)], names=["features", "label"])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
          max_documents: int = 4000, max_passages: int = 128) -> AttentionClassifier:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their ids, outside the held-out quarter.

    Of a document with more than ``max_passages``, that many are learned from, evenly spread over it. Scores use them all.
    Rows with a null id or label are left out. Without any labelled document every score is 0.5.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
              .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id")))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_documents))
    # At most max_documents small rows, so this side may be broadcast at any size of the corpus.
    sample = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")).join(
        F.broadcast(chosen), "id").select("text", "label")
    rows = sorted(map(tuple, map_batches(sample, partial(_features, max_passages=max_passages), "features binary, label int").collect()))
    model = AttentionClassifier()
    if not rows:
        model.weights["c"][:] = 0
        return model
    bags = [np.frombuffer(r[0], np.float32).reshape(-1, len(model.mean)) for r in rows]
    return model.fit(np.concatenate(bags), np.array([len(b) for b in bags]), np.array([r[1] for r in rows], np.float32))


def _scored(batches: Iterator[pa.RecordBatch], model: AttentionClassifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(byte_texts(batch.column(1))))],
                                         names=["id", "score"])


def score(docs: DataFrame, model: AttentionClassifier, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and ``score`` of every row, 0 to 1; null and empty texts are scored as one empty passage."""
    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")),
                       partial(_scored, model=model), f"id {kind}, score double").withColumnRenamed("id", id_column)


def _good(batches: Iterator[pa.RecordBatch], model: AttentionClassifier, text: str,
          threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(model.scores(byte_texts(batch.column(text))) >= threshold))


def keep_good(docs: DataFrame, model: AttentionClassifier, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows whose score reaches the threshold, with their columns unchanged."""
    return map_batches(docs, partial(_good, model=model, text=text, threshold=threshold), docs.schema)
