"""Live zone windows that stay quick to read however long the stream runs.

Each micro-batch writes which devices it saw in which window and zone. From time to time the batches so far are folded into
final window rows. The devices of folded windows are kept beside them, by day, so rows that come late still count once each.

* ``batches/batch_id=<n>``: devices per window and zone of one batch
* ``folds/upto=<n>``: ``devices`` and ``windows`` of every day that the fold changed; other days stay in earlier folds

A reader takes each day from the newest finished fold, and only later batches as they are. A batch or fold that stops halfway
is repeated into the same folder, and nobody reads it before it is whole.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.operators.events import parse_events, valid_events
from footfall.operators.zones import ZonePredictor, classify_inout, predict_zones
from footfall.session import find_paths, temporary_stages
from footfall.streaming.congestion import event_time, window_bounds
from footfall.streaming.ingest import raw_lines, syslog_stream

SEEN = "window_start timestamp_ntz, window_end timestamp_ntz, zone string, client_mac string, events bigint"
WINDOW = ["window_start", "window_end", "zone"]


def devices_seen(events: DataFrame, thresholds: DataFrame, predictor: ZonePredictor, window: str = "5 minutes",
                 site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Strong events per window, zone and device."""
    strong = valid_events(events).filter(F.col("rssi") >= site.signal_floor)
    placed = predict_zones(classify_inout(strong, thresholds, site), predictor)
    return (event_time(placed).groupBy(F.window("event_time", window), "zone", "client_mac")
            .agg(F.count(F.lit(1)).alias("events")).select(*window_bounds(), "zone", "client_mac", "events"))


def count_windows(seen: DataFrame) -> DataFrame:
    """Events and distinct devices per window and zone; events without a device count as events only."""
    return seen.groupBy(*WINDOW).agg(F.sum("events").alias("events"), F.count_distinct("client_mac").alias("devices"))


def _number(path: str) -> int:
    return int(re.search(r"=(\d+)", os.path.basename(path))[1])


def _batches(spark: SparkSession, table: str, after: int) -> list[str]:
    """Folders of the finished batches after a fold."""
    done = [os.path.dirname(path) for path in find_paths(spark, f"{table}/batches/batch_id=*/_SUCCESS")]
    return sorted((path for path in done if _number(path) > after), key=_number)


def _folded(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    """The last batch that is folded (-1 without any), and the fold that holds the newest rows of each day."""
    last, newest = -1, {}
    # The windows are written last, so a fold with all of them is whole.
    done = [path.rsplit("/", 2)[0] for path in find_paths(spark, f"{table}/folds/upto=*/windows/_SUCCESS")]
    for fold in sorted(done, key=_number):
        last = _number(fold)
        newest |= {os.path.basename(day): fold for day in find_paths(spark, f"{fold}/windows/day=*")}
    return last, newest


def _read(spark: SparkSession, newest: dict[str, str], part: str, schema: str) -> DataFrame:
    folders = [f"{fold}/{part}/{day}" for day, fold in newest.items()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _days(seen: DataFrame) -> set[str]:
    return {f"day={row.day}" for row in seen.select(F.to_date("window_start").alias("day")).distinct().collect()}


def fold_windows(spark: SparkSession, table: str) -> None:
    """Fold all finished batches since the last fold into final window rows. Only the days that they touch are rewritten."""
    last, newest = _folded(spark, table)
    batches = _batches(spark, table, last)
    if not batches:
        return
    recent = spark.read.schema(SEEN).parquet(*batches)
    days = _days(recent)
    before = _read(spark, {day: fold for day, fold in newest.items() if day in days}, "devices", SEEN)
    merged = before.unionByName(recent).groupBy(*WINDOW, "client_mac").agg(F.sum("events").alias("events"))
    fold, day = f"{table}/folds/upto={_number(batches[-1]):012d}", F.to_date("window_start")
    merged.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{fold}/devices")
    written = spark.read.schema(SEEN).parquet(f"{fold}/devices")
    count_windows(written).withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{fold}/windows")


def read_windows(spark: SparkSession, table: str) -> DataFrame:
    """``window_start, window_end, zone, events, devices`` over all finished batches.

    Reads the final rows, the batches since the last fold, and the devices of folded days only where those batches add to
    them.
    """
    last, newest = _folded(spark, table)
    schema = SEEN.replace("client_mac string, events bigint", "events bigint, devices bigint")
    final, batches = _read(spark, newest, "windows", schema), _batches(spark, table, last)
    if not batches:
        return final
    recent = spark.read.schema(SEEN).parquet(*batches)
    days, touched = _days(recent), recent.select("window_start").distinct()
    known = _read(spark, {day: fold for day, fold in newest.items() if day in days}, "devices", SEEN)
    changed = count_windows(known.join(touched, "window_start", "left_semi").unionByName(recent))
    return final.join(touched, "window_start", "left_anti").unionByName(changed)


def window_writer(table: str, thresholds: DataFrame, predictor: ZonePredictor, fold_every: int = 20,
                  site: SiteConfig = DEFAULT_SITE):
    """A ``foreachBatch`` function that writes a batch's devices, and folds after every ``fold_every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.persist()
        with temporary_stages():
            devices_seen(events, thresholds, predictor, site=site).write.mode("overwrite").parquet(
                f"{table}/batches/batch_id={batch_id}")
        events.unpersist()
        if (batch_id + 1) % fold_every == 0:
            fold_windows(batch.sparkSession, table)

    return write


def start_zone_windows(spark: SparkSession, source: str, thresholds: DataFrame, predictor: ZonePredictor, table: str,
                       checkpoint: str, fold_every: int = 20, site: SiteConfig = DEFAULT_SITE,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Count events and devices per zone from arriving lines into the folder ``table``."""
    events = parse_events(raw_lines(syslog_stream(spark, source, max_files_per_trigger)), site)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        window_writer(table, thresholds, predictor, fold_every, site))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
