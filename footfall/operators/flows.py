"""From flow events to one summary row per visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.functions.formatting import duration_text, micros_between
from footfall.functions.paths import collapse_runs, join_path
from footfall.operators.events import PARSED_EVENTS_SQL
from footfall.operators.sequences import SPIKED_EVENTS_SQL, next_in_visit

FLOW_COLUMNS = ["flow", "user_id", "start_time", "end_time", "user_type", "zone_flow", "inout_flow",
                "duration", "duration_us"]


def _majority_type(site: SiteConfig) -> F.Column:
    """Most frequent user type of a visit; a tie goes to member."""
    return F.when(F.col("_visitors") > F.col("_members"), F.lit(site.visitor)).otherwise(F.lit(site.member))


def _type_counts(site: SiteConfig) -> list[F.Column]:
    return [F.sum((F.col("user_type") == site.member).cast("long")).alias("_members"),
            F.sum((F.col("user_type") == site.visitor).cast("long")).alias("_visitors")]


def flow_spans(events: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Visits without paths: user, start, end and type, from non-spike flow events.

    Which visits exist and when they start and end depends on neither
    thresholds nor zone models, so this needs no model. A plain aggregation
    with partial aggregation before the shuffle. Only visits of positive
    length are returned.
    """
    spans = (events.filter(~F.col("spike"))
             .groupBy("user_id", "flow")
             .agg(F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), *_type_counts(site))
             .withColumn("user_type", _majority_type(site))
             .withColumn("duration_us", micros_between(F.col("start_time"), F.col("end_time")))
             .filter(F.col("duration_us") > 0))
    return spans.select("flow", "user_id", "start_time", "end_time", "user_type", "duration_us",
                        duration_text(F.col("duration_us")).alias("duration"))


def visit_pieces(zoned: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """What each time chunk holds of each visit: its first and last time, user type counts and paths.

    ``zoned`` holds non-spike flow events with ``zone`` and ``inout``. Only rows where the zone or side changes are
    collected.
    """
    place = F.struct("zone", "inout")
    before = F.lag(place).over(Window.partitionBy("user_id", "chunk", "flow").orderBy("seq"))
    piece = F.array_sort(F.collect_list(F.when(F.col("_changed"), F.struct("seq", "zone", "inout"))))
    return (zoned.withColumn("_changed", ~place.eqNullSafe(before))
            .groupBy("user_id", "chunk", "flow")
            .agg(F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), *_type_counts(site),
                 piece.alias("_rows"))
            .withColumn("zones", collapse_runs(F.transform("_rows", lambda r: r["zone"])))
            .withColumn("inouts", collapse_runs(F.transform("_rows", lambda r: r["inout"])))
            .drop("_rows", "chunk"))


def join_pieces(pieces: DataFrame) -> DataFrame:
    """One piece per visit from pieces that don't overlap in time, with paths collapsed again at the seams."""
    ordered = F.array_sort(F.collect_list(F.struct("start_time", "zones", "inouts")))
    return (pieces.groupBy("user_id", "flow")
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("_members").alias("_members"), F.sum("_visitors").alias("_visitors"),
                 ordered.alias("_pieces"))
            .withColumn("zones", collapse_runs(F.flatten(F.transform("_pieces", lambda p: p["zones"]))))
            .withColumn("inouts", collapse_runs(F.flatten(F.transform("_pieces", lambda p: p["inouts"]))))
            .drop("_pieces"))


def summarise_visits(pieces: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The flow table's row for each whole visit of positive length, and ``zones``, its path as an array."""
    flows = (pieces.withColumn("user_type", _majority_type(site))
             .withColumn("duration_us", micros_between(F.col("start_time"), F.col("end_time")))
             .filter(F.col("duration_us") > 0))
    return flows.select("flow", "user_id", "start_time", "end_time", "user_type",
                        join_path(F.col("zones"), site).alias("zone_flow"),
                        join_path(F.col("inouts"), site).alias("inout_flow"),
                        duration_text(F.col("duration_us")).alias("duration"),
                        "duration_us", "zones")


def build_flows(zoned: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One row per visit with its zone and inside/outside paths, from non-spike flow events with ``zone`` and ``inout``.

    Paths are built per time chunk and then per visit, so a long visit's rows never gather in one task.
    """
    return summarise_visits(join_pieces(visit_pieces(zoned, site)), site)


def zone_dwell(zoned: DataFrame) -> DataFrame:
    """Time spent per zone: each event's zone holds until the visit's next event.

    ``zoned`` holds non-spike flow events with ``zone``. The last event of a
    visit adds nothing. Returns ``zone, dwell_seconds, visits, events``.
    """
    timed = next_in_visit(zoned, "us")
    dwell = F.coalesce(F.col("next_us") - F.col("us"), F.lit(0)) / F.lit(1e6)
    return (timed.groupBy("zone")
            .agg(F.sum(dwell).alias("dwell_seconds"), F.count_distinct("flow").alias("visits"),
                 F.count(F.lit(1)).alias("events")))


# DuckDB statements over the stored tables for the zone-free visit queries.
FLOW_SPANS_SQL = f"""
SELECT user_id, flow, min("timestamp") AS start_time, max("timestamp") AS end_time
FROM ({SPIKED_EVENTS_SQL})
WHERE NOT spike GROUP BY user_id, flow HAVING max("timestamp") > min("timestamp")
"""

LOG_DAILY_VISITORS_SQL = f"""
SELECT CAST(start_time AS DATE) AS date, count(DISTINCT user_id) AS users FROM ({FLOW_SPANS_SQL}) GROUP BY 1
"""

LOG_DURATION_DISTRIBUTION_SQL = f"""
WITH f AS (SELECT (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS s FROM ({FLOW_SPANS_SQL})),
b(bucket, lower_s, upper_s) AS (VALUES (0, 0, 300), (1, 300, 900), (2, 900, 1800), (3, 1800, NULL))
SELECT b.bucket, b.lower_s, b.upper_s, count(f.s) AS flows
FROM b LEFT JOIN f ON f.s >= b.lower_s AND (b.upper_s IS NULL OR f.s < b.upper_s) GROUP BY ALL
"""

SPIKE_RATE_BY_AP_SQL = f"""
SELECT ap_name, count(*) AS events, sum(CASE WHEN spike THEN 1 ELSE 0 END) AS spikes,
  sum(CASE WHEN spike THEN 1 ELSE 0 END) / count(*) AS spike_share
FROM ({SPIKED_EVENTS_SQL}) GROUP BY 1
"""

AP_HOURLY_LOAD_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS date, hour("timestamp") AS hour, ap_name, band, count(*) AS associations,
  count(DISTINCT client_mac) AS devices
FROM ({PARSED_EVENTS_SQL}) WHERE type = 'association' AND rssi >= 10 AND "timestamp" IS NOT NULL
  AND ap_name IS NOT NULL AND band IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
