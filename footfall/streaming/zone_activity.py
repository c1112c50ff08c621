"""Live zone activity: events and people per zone in tumbling windows of event time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.operators.events import parse_events, valid_events
from footfall.operators.identity import resolve_users
from footfall.operators.zones import ZonePredictor, classify_inout, predict_zones
from footfall.streaming.congestion import event_time, window_bounds
from footfall.streaming.ingest import raw_lines, syslog_stream


def presence_writer(output: str, id_map: DataFrame, thresholds: DataFrame, predictor: ZonePredictor,
                    window: str = "5 minutes", site: SiteConfig = DEFAULT_SITE):
    """A ``foreachBatch`` function writing who was where: one row per window, zone and person of the batch.

    Each distinct reading of a batch is scored once. A batch that runs again after a failure replaces its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        strong = resolve_users(valid_events(batch), id_map, site).filter(F.col("rssi") >= site.signal_floor)
        placed = classify_inout(strong, thresholds, site).select(
            "timestamp", "user_id", "ap_name", "band", "rssi", "inout").persist()
        (event_time(predict_zones(placed, predictor))
         .groupBy(F.window("event_time", window), "zone", "user_id").agg(F.count(F.lit(1)).alias("events"))
         .select(*window_bounds(), "zone", "user_id", "events")
         .write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}")))
        placed.unpersist()

    return write


def start_zone_activity(spark: SparkSession, source: str, id_map: DataFrame, thresholds: DataFrame,
                        predictor: ZonePredictor, output: str, checkpoint: str, site: SiteConfig = DEFAULT_SITE,
                        max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Place the people in arriving lines; ``id_map`` is a stored snapshot of the identity map.

    The stream keeps no state between batches, so rows count however late they arrive.
    """
    events = parse_events(raw_lines(syslog_stream(spark, source, max_files_per_trigger)), site)
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(presence_writer(output, id_map, thresholds, predictor, site=site)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def zone_activity_table(spark: SparkSession, output: str) -> DataFrame:
    """Strong events and distinct people per window and zone, over all batches so far."""
    return (spark.read.parquet(output).groupBy("window_start", "window_end", "zone")
            .agg(F.sum("events").alias("events"), F.count_distinct("user_id").alias("people")))
