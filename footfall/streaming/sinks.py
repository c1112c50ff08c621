"""Idempotent sinks for streaming aggregates.

A windowed count in update mode emits, per micro-batch, the current value of
every window it changed. Each batch is written to its own folder named by the
batch id, so a batch that is re-run after a failure overwrites its own output
instead of adding to it. The table's current state is, per key, the row of
the highest batch id; old windows leave the streaming state once the
watermark passes them, so state stays bounded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    rows = spark.read.parquet(path)
    latest = F.max("batch_id").over(Window.partitionBy(*keys))
    return rows.withColumn("_latest", latest).filter(F.col("batch_id") == F.col("_latest")) \
        .drop("_latest", "batch_id")
