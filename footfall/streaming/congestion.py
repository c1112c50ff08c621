"""Live congestion: association counts per AP in tumbling windows of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.operators.events import parse_events
from footfall.operators.sequences import is_association
from footfall.streaming.ingest import raw_lines, syslog_stream
from footfall.streaming.sinks import batch_writer, latest_by_key

KEYS = ["window_start", "ap_name"]


def strong_associations(events: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Associations at or above the signal floor with time, AP and band present."""
    return events.filter(is_association(site) & (F.col("rssi") >= site.signal_floor)
                         & F.col("timestamp").isNotNull() & F.col("ap_name").isNotNull()
                         & F.col("band").isNotNull())


def event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``: the local timestamp as a TIMESTAMP, which watermarks require."""
    return events.withColumn("event_time", F.col("timestamp").cast("timestamp"))


def window_bounds(window: str = "window") -> list:
    return [F.col(f"{window}.start").cast("timestamp_ntz").alias("window_start"),
            F.col(f"{window}.end").cast("timestamp_ntz").alias("window_end")]


def ap_congestion(events: DataFrame, window: str = "5 minutes", delay: str = "10 minutes",
                  site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Strong associations per AP and tumbling window, with a watermark on event time."""
    return (event_time(strong_associations(events, site))
            .withWatermark("event_time", delay)
            .groupBy(F.window("event_time", window), "ap_name")
            .agg(F.count(F.lit(1)).alias("associations"))
            .select(*window_bounds(), "ap_name", "associations"))


def start_ap_congestion(spark: SparkSession, source: str, output: str, checkpoint: str,
                        site: SiteConfig = DEFAULT_SITE, max_files_per_trigger: int | None = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Run the congestion counts over arriving syslog files, in update mode."""
    events = parse_events(raw_lines(syslog_stream(spark, source, max_files_per_trigger)), site)
    writer = (ap_congestion(events, site=site).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(batch_writer(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def congestion_table(spark: SparkSession, output: str) -> DataFrame:
    """The current count of every window and AP."""
    return latest_by_key(spark, output, KEYS)
