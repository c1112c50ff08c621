"""The weekly space-usage report: fifteen metrics folded into one row, and its JSON document."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.ml.models import ZoneModels
from footfall.operators import archive as arc
from footfall.operators.catalog import CatalogMaps
from footfall.operators.flows import FLOW_COLUMNS
from footfall.operators.summary import summarise
from footfall.plans.logs import LogPipeline, split_weeks, trained_models, write_flows
from footfall.session import output_dir, temporary_stages
from footfall.sources import tables
from footfall.sources.syslog import read_log_csv, weekly_window

REPORT_COLUMNS = ["duration_distribution", "zone_avg_duration", "zone_hour_flow", "zone_peak_info",
                  "zone_first_visits", "zone_last_visits", "top_multi_flows", "zone_appearance", "hub_zones",
                  "subflows_2", "subflows_3", "unique_users_by_date", "avg_duration", "max_duration", "flow_count"]


def with_text_dates(report: DataFrame) -> DataFrame:
    """The report with the keys of ``unique_users_by_date`` written like 2025-12-01."""
    dated = F.map_from_entries(F.transform(F.map_entries("unique_users_by_date"), lambda e: F.struct(
        F.date_format(e["key"], "yyyy-MM-dd").alias("key"), e["value"].alias("value"))))
    return report.withColumn("unique_users_by_date", dated)


def report_json(report: DataFrame) -> DataFrame:
    """The report row as one JSON text column ``json``, its dates as text."""
    dated = with_text_dates(report)
    return dated.select(F.to_json(F.struct(*dated.columns)).alias("json"))


def write_report_json(report: DataFrame, path: str) -> str:
    """Write the report as one JSON document (a single text file) and return its folder."""
    report_json(report).coalesce(1).write.mode("overwrite").text(path)
    return path


def flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen-metric report over the exported flow table."""
    flows = arc.prepare(tables.read_flow_archive(spark, data_dir))
    with temporary_stages() as keep:
        return keep(summarise(flows, CatalogMaps.load(tables.read_catalog(spark, data_dir))))


def publish_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported flows' report as one JSON document; returns its path and text."""
    out = output_dir(spark, "report_json", data_dir)
    write_report_json(flow_report(spark, data_dir), out)
    return spark.read.text(out).select(F.lit(out).alias("path"), F.col("value").alias("json"))


def weekly_report(spark: SparkSession, data_dir: str, as_of: dt.date, models: ZoneModels | None = None,
                  site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The weekly job: last seven local days of lines → flows → report → JSON.

    The week's flow table is written to the shared folder and the report is
    computed from that written table, which also cuts the long lineage.
    """
    lines = weekly_window(tables.read_raw_syslog(spark, data_dir), as_of, site.report_days, site)
    maps = CatalogMaps.load(tables.read_catalog(spark, data_dir), site)
    week = as_of.isoformat()
    with temporary_stages() as keep:
        models = models or trained_models(spark, data_dir, site)
        flows = LogPipeline(lines, site).flows(tables.read_thresholds(spark, data_dir), models)
        written = write_flows(flows, output_dir(spark, f"weekly_flows/{week}", data_dir))
        report = keep(summarise(arc.prepare(written), maps, site).select(F.lit(as_of).alias("as_of"), *REPORT_COLUMNS))
    write_report_json(report, output_dir(spark, f"weekly_report/{week}", data_dir))
    return report


def weekly_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report for the week ending 2025-12-07."""
    return weekly_report(spark, data_dir, dt.date(2025, 12, 7))


def csv_report(spark: SparkSession, csv_path: str, data_dir: str, as_of: dt.date | None = None,
               site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The offline run: a CSV export of raw lines → visits → report, with its dates as text.

    All lines count, or with ``as_of`` those of the report's days before it, by event time. Writes the flow table and
    the JSON document.
    """
    part = as_of.isoformat() if as_of else "all"
    maps = CatalogMaps.load(tables.read_catalog(spark, data_dir), site)
    with temporary_stages() as keep:
        pipeline = LogPipeline(read_log_csv(spark, csv_path), site)
        if as_of:
            pipeline = pipeline.during(as_of, site.report_days)
        flows = pipeline.flows(tables.read_thresholds(spark, data_dir), trained_models(spark, data_dir, site))
        written = write_flows(flows, output_dir(spark, f"csv_flows/{part}", csv_path))
        report = keep(summarise(arc.prepare(written), maps, site))
    write_report_json(report, output_dir(spark, f"csv_report/{part}", csv_path))
    return with_text_dates(report)


def backfill_reports(spark: SparkSession, csv_path: str, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The report of every past week of a CSV archive, one row per ``as_of`` (the Sunday after the week) with visits.

    Lines belong to a week by event time; undated ones to none. Each week stands alone: its users and visits come from
    its own lines only. The week is a key of every step, so all weeks go through the same jobs, however many there are.
    Writes the flow table and the JSON documents, both by week.
    """
    maps = CatalogMaps.load(tables.read_catalog(spark, data_dir), site)
    with temporary_stages() as keep:
        pipeline = LogPipeline(read_log_csv(spark, csv_path), site).each_week()
        flows = split_weeks(pipeline.flows(tables.read_thresholds(spark, data_dir), trained_models(spark, data_dir, site)))
        out = output_dir(spark, "csv_weekly_flows", csv_path)
        weekly = flows.select(*FLOW_COLUMNS, "as_of")
        weekly.hint("rebalance", "as_of").write.mode("overwrite").partitionBy("as_of").parquet(out)
        written = spark.read.schema(weekly.schema).parquet(out)
        reports = with_text_dates(keep(summarise(arc.prepare(written), maps, site, ("as_of",))))
    (reports.select("as_of", F.to_json(F.struct(*REPORT_COLUMNS)).alias("json"))
     .write.mode("overwrite").partitionBy("as_of").text(output_dir(spark, "csv_weekly_reports", csv_path)))
    return reports.select("as_of", *REPORT_COLUMNS)
