"""Jobs over the raw AP log: from lines to events, users, visits and their loads.

Each job takes a session and the folder holding the site's tables and returns
a DataFrame; jobs that also persist tables write below the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.ml.models import INSIDE_FOREST, OUTSIDE_FOREST, ZoneModels
from footfall.ml.survey import clean_survey
from footfall.operators import crowding
from footfall.operators import events as ev
from footfall.operators import identity as ident
from footfall.operators import sequences as seq
from footfall.operators.catalog import CatalogMaps
from footfall.operators.flows import FLOW_COLUMNS, build_flows, flow_spans, zone_dwell
from footfall.operators.reports import duration_distribution
from footfall.operators.zones import SurveyZones, ZonePredictor, classify_inout, predict_zones
from footfall.session import cut_lineage, output_dir, temporary_stages
from footfall.sources import tables


# Log lines are by far the largest part of a stage, and much smaller this way than by Spark's default.
LINE_COMPRESSION = "zstd"


class LogPipeline:
    """The stages from raw lines to visits, built once and shared by the jobs.

    Stages that several later ones read are written to the shared checkpoint
    folder the first time they are used: the parsed events, the times of each
    user's strong events, and the flow events. This parses every line once per
    job and keeps the lineage of later stages short. Once events are in order,
    a number stands for the line that settled ties, so jobs that don't return
    lines carry them no further.
    """

    by: tuple[str, ...] = ()

    def __init__(self, lines: DataFrame, site: SiteConfig = DEFAULT_SITE):
        self.site = site
        if "received_ns" not in lines.columns:  # exports without an ingest time: equal times are ordered by line
            lines = lines.withColumn("received_ns", F.lit(None).cast("bigint"))
        self.events = ev.parse_events(lines, site)

    @staticmethod
    def of_events(events: DataFrame, site: SiteConfig = DEFAULT_SITE) -> LogPipeline:
        """The stages over parsed events that are stored already, and so aren't written again."""
        pipeline = LogPipeline(events.select("received_ns", "line"), site)
        pipeline.events = pipeline.parsed = events
        return pipeline

    def during(self, as_of: dt.date, days: int) -> LogPipeline:
        """Only the events of the ``days`` local days before ``as_of``, by event time, for lines without an ingest time."""
        end = F.lit(dt.datetime(as_of.year, as_of.month, as_of.day)).cast("timestamp_ntz")
        self.events = self.events.filter((F.col("timestamp") >= end - F.expr(f"INTERVAL {days} DAYS"))
                                         & (F.col("timestamp") < end))
        return self

    def each_week(self) -> LogPipeline:
        """All weeks at once, each from its own lines only; undated lines belong to none.

        ``user_id`` and ``flow`` then begin with the week's ``as_of``, the Sunday after it, so that nobody is the same user
        in two weeks. ``split_weeks`` takes them apart again.
        """
        as_of = F.date_format(F.next_day(F.to_date("timestamp"), "Sunday"), "yyyy-MM-dd")
        self.events, self.by = self.events.withColumn("as_of", as_of).filter("as_of is not null"), ("as_of",)
        return self

    @cached_property
    def parsed(self) -> DataFrame:
        """The parsed events, written once: the identity map and the events both read them."""
        return cut_lineage(self.events, "parsed_events", LINE_COMPRESSION)

    @cached_property
    def id_map(self) -> DataFrame:
        return ident.identity_map(self.parsed, self.by)

    @staticmethod
    def from_tables(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> "LogPipeline":
        return LogPipeline(tables.read_raw_syslog(spark, data_dir), site)

    def resolve(self) -> DataFrame:
        """Valid events with user id and type, not materialised."""
        resolved = ident.resolve_users(ev.valid_events(self.parsed), self.id_map, self.site, self.by)
        return resolved.withColumn("user_id", F.concat(*self.by, "user_id")).drop(*self.by) if self.by else resolved

    @cached_property
    def sequences(self) -> seq.FlowEvents:
        return seq.flow_events(self.resolve(), self.site, compression=LINE_COMPRESSION)

    @cached_property
    def associations(self) -> seq.FlowEvents:
        """The associations only: debounce and numbering of visits need no other events."""
        return seq.flow_events(self.resolve().filter(seq.is_association(self.site)), self.site)

    @property
    def debounced(self) -> DataFrame:
        return self.associations.debounced

    @property
    def flow_events(self) -> DataFrame:
        return self.sequences.events

    @cached_property
    def visit_events(self) -> DataFrame:
        """The flow events without their log lines, for results per visit, place or day."""
        return seq.flow_events(self.resolve(), self.site, lines=False).events

    def kept_associations(self) -> DataFrame:
        """Kept associations numbered into visits."""
        return self.associations.attached.filter(F.col("is_kept"))

    def zoned(self, thresholds: DataFrame, predictor: ZonePredictor, lines: bool = False) -> DataFrame:
        """Non-spike flow events with ``inout`` and ``zone``, and with their log lines if asked for."""
        clean = (self.flow_events if lines else self.visit_events).filter(~F.col("spike"))
        return predict_zones(classify_inout(clean, thresholds, self.site), predictor)

    def flows(self, thresholds: DataFrame, predictor: ZonePredictor) -> DataFrame:
        return build_flows(self.zoned(thresholds, predictor), self.site)

    def spans(self) -> DataFrame:
        return flow_spans(self.visit_events, self.site)


def split_weeks(flows: DataFrame) -> DataFrame:
    """Visits of ``LogPipeline.each_week`` with ``as_of`` as a column of its own."""
    return flows.withColumn("as_of", F.substring("user_id", 1, 10).cast("date")).withColumns(
        {name: F.expr(f"substring({name}, 11)") for name in ("user_id", "flow")})


def model_bundle(spark: SparkSession, data_dir: str, clean: DataFrame, site: SiteConfig = DEFAULT_SITE) -> str:
    """The folder for models trained on exactly these readings with these settings."""
    readings = clean.agg(F.count("*"), F.sum(F.xxhash64(*sorted(clean.columns)).cast("decimal(38,0)"))).first()
    tag = hashlib.sha1(repr((tuple(readings), site, INSIDE_FOREST, OUTSIDE_FOREST)).encode()).hexdigest()[:16]
    return os.path.join(output_dir(spark, "zone_models", data_dir), tag)


def trained_models(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> ZoneModels:
    """The site's zone models: saved ones if the survey hasn't changed since, else fitted and saved."""
    maps = CatalogMaps.load(tables.read_catalog(spark, data_dir), site)
    clean = clean_survey(tables.read_survey(spark, data_dir), maps)
    bundle = model_bundle(spark, data_dir, clean, site)
    if saved := ZoneModels.find(spark, bundle):
        return ZoneModels.load(saved, site)
    models = ZoneModels.train(clean, site)
    models.save(bundle)
    return models


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed fields of every raw AP event line."""
    return LogPipeline.from_tables(spark, data_dir).events


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed line marked valid or rejected with the first missing field.

    Writes usable events to the event table and rejects to quarantine, in one
    pass, then returns the marks read back from what was written.
    """
    marked = ev.mark_valid(LogPipeline.from_tables(spark, data_dir).events)
    out = output_dir(spark, "validated_events", data_dir)
    ev.write_validated(marked, out)
    return spark.read.parquet(out).select("received_ns", "line", F.col("valid").cast("boolean").alias("valid"),
                                          "reason")


def identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAC → user of its newest authenticated identity."""
    return ident.identity_map(LogPipeline.from_tables(spark, data_dir).events)


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACs seen with several users."""
    p = LogPipeline.from_tables(spark, data_dir)
    return ident.identity_conflicts(p.parsed, p.id_map)


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with user id and member or visitor type."""
    return LogPipeline.from_tables(spark, data_dir).resolve().select(
        "received_ns", "line", "timestamp", "ap_name", "type", "client_mac", "band", "rssi", "user_id", "user_type")


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices, events and first and last sighting per user."""
    return ident.devices_per_user(LogPipeline.from_tables(spark, data_dir).resolve())


def debounce_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong associations with whether they survive the debounce."""
    return LogPipeline.from_tables(spark, data_dir).debounced.select("received_ns", "line", "user_id", "timestamp",
                                                                     "kept")


def sessionize_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept associations numbered into visits."""
    p = LogPipeline.from_tables(spark, data_dir)
    with temporary_stages() as keep:
        return keep(p.kept_associations().select("received_ns", "line", "user_id", "timestamp", "flow_no", "flow"))


def attach_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every strong event with the visit it belongs to."""
    return LogPipeline.from_tables(spark, data_dir).flow_events.select(
        "received_ns", "line", "user_id", "user_type", "timestamp", "type", "client_mac", "ap_name", "band", "rssi",
        "flow")


def flag_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow events flagged as one-row AP or band jumps."""
    return LogPipeline.from_tables(spark, data_dir).flow_events.select("received_ns", "line", "flow", "spike")


def spike_rate_by_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flow events per AP that are spikes."""
    with temporary_stages() as keep:
        fe = LogPipeline.from_tables(spark, data_dir).visit_events
        return keep(fe.groupBy("ap_name")
                    .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("spike").cast("long")).alias("spikes"))
                    .withColumn("spike_share", F.col("spikes") / F.col("events")))


def classify_inout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events classified inside or outside the building."""
    events = LogPipeline.from_tables(spark, data_dir).events
    return classify_inout(events, tables.read_thresholds(spark, data_dir)).select(
        "received_ns", "line", "ap_name", "band", "rssi", "inout")


def ap_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong associations and distinct devices per local date, hour, AP and band."""
    events = LogPipeline.from_tables(spark, data_dir).events
    strong = events.filter(seq.is_association() & (F.col("rssi") >= DEFAULT_SITE.signal_floor)
                           & F.col("timestamp").isNotNull() & F.col("ap_name").isNotNull() & F.col("band").isNotNull())
    return (strong.groupBy(F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour"), "ap_name", "band")
            .agg(F.count(F.lit(1)).alias("associations"), F.count_distinct("client_mac").alias("devices")))


def predict_zones_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-spike flow events with the zone predicted by the trained models."""
    p = LogPipeline.from_tables(spark, data_dir)
    zoned = p.zoned(tables.read_thresholds(spark, data_dir), trained_models(spark, data_dir), lines=True)
    return zoned.select("received_ns", "line", "flow", "inout", "zone")


def write_flows(flows: DataFrame, path: str) -> DataFrame:
    """Write the flow table and read it back."""
    flows.select(*FLOW_COLUMNS).write.mode("overwrite").parquet(path)
    return flows.sparkSession.read.parquet(path)


def visit_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per visit, with zone paths from the trained models; writes the flow table."""
    with temporary_stages():
        p = LogPipeline.from_tables(spark, data_dir)
        flows = p.flows(tables.read_thresholds(spark, data_dir), trained_models(spark, data_dir))
        return write_flows(flows, output_dir(spark, "flow_table", data_dir))


def visit_flows_rule_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per visit, with zones by the fixed survey rule; writes the flow table."""
    maps = CatalogMaps.load(tables.read_catalog(spark, data_dir))
    rule = SurveyZones(clean_survey(tables.read_survey(spark, data_dir), maps), maps)
    with temporary_stages():
        flows = LogPipeline.from_tables(spark, data_dir).flows(tables.read_thresholds(spark, data_dir), rule)
        return write_flows(flows, output_dir(spark, "flow_table_rule_zones", data_dir))


def log_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per local day, from the raw lines without zone models."""
    with temporary_stages() as keep:
        spans = LogPipeline.from_tables(spark, data_dir).spans()
        return keep(spans.groupBy(F.to_date("start_time").alias("date")).agg(F.count_distinct("user_id").alias("users")))


def log_duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit lengths from the raw lines in the four report ranges."""
    with temporary_stages() as keep:
        spans = LogPipeline.from_tables(spark, data_dir).spans()
        return keep(duration_distribution(spans.withColumn("duration_seconds", F.col("duration_us") / F.lit(1e6))))


def zone_dwell_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time actually spent in each zone, from the raw lines and the trained zone models."""
    maps = CatalogMaps.load(tables.read_catalog(spark, data_dir))
    with temporary_stages() as keep:
        p = LogPipeline.from_tables(spark, data_dir)
        zoned = p.zoned(tables.read_thresholds(spark, data_dir), trained_models(spark, data_dir))
        return keep(zone_dwell(zoned).select("zone", maps.label(F.col("zone")).alias("label"), "dwell_seconds", "visits",
                                             "events"))


def zone_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and mean people at the same moment per zone and hour, with the event zones of ``zone_dwell_seconds``."""
    with temporary_stages() as keep:
        p = LogPipeline.from_tables(spark, data_dir)
        zoned = p.zoned(tables.read_thresholds(spark, data_dir), trained_models(spark, data_dir))
        return keep(crowding.zone_crowding(zoned))
