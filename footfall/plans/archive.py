"""Jobs over exported flow tables (``flow_archive``): paths, features, metrics, checks.

The flow table is read once per job with only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import archive as arc
from footfall.operators import reports as rep
from footfall.operators.catalog import CatalogMaps
from footfall.session import output_dir
from footfall.sources import tables


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return arc.prepare(tables.read_flow_archive(spark, data_dir))


def _maps(spark: SparkSession, data_dir: str) -> CatalogMaps:
    return CatalogMaps.load(tables.read_catalog(spark, data_dir))


def split_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone codes of each exported path, whatever arrow style it uses."""
    return arc.with_zones(tables.read_flow_archive(spark, data_dir)).select(
        "flow", "user_id", "start_time", "exported_at", "zones")


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit length in seconds and start hour and date of each exported flow."""
    return arc.with_features(tables.read_flow_archive(spark, data_dir)).select(
        "flow", "user_id", "start_time", "duration_seconds", "hour", "date")


def label_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported path rendered with zone labels."""
    return arc.label_paths(tables.read_flow_archive(spark, data_dir), _maps(spark, data_dir)).select(
        "flow", "user_id", "start_time", "path", "path_labels")


def validate_flow_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of each exported flow; failing rows are written to quarantine."""
    checked = arc.validate_archive(tables.read_flow_archive(spark, data_dir), _maps(spark, data_dir))
    out = output_dir(spark, "flow_archive_checks", data_dir)
    checked.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    arc.archive_failures(written).write.mode("overwrite").parquet(output_dir(spark, "flow_archive_quarantine",
                                                                             data_dir))
    return written.select("flow", "user_id", "start_time", "exported_at", "positive", "expected_duration",
                          "duration_ok", "path_ok")


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.duration_distribution(_flows(spark, data_dir))


def zone_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.zone_avg_duration(_flows(spark, data_dir), _maps(spark, data_dir))


def zone_hour_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.zone_hour_flow(_flows(spark, data_dir), _maps(spark, data_dir))


def zone_peak_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.zone_peak_info(rep.zone_hour_flow(_flows(spark, data_dir), _maps(spark, data_dir)))


def zone_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.zone_first_visits(_flows(spark, data_dir), _maps(spark, data_dir))


def zone_last_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.zone_last_visits(_flows(spark, data_dir), _maps(spark, data_dir))


def entrance_exit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.entrance_exit_matrix(_flows(spark, data_dir), _maps(spark, data_dir))


def top_multi_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_multi_flows(_flows(spark, data_dir), _maps(spark, data_dir))


def zone_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.zone_appearance(_flows(spark, data_dir), _maps(spark, data_dir))


def hub_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.hub_zones(_flows(spark, data_dir), _maps(spark, data_dir))


def subflows_2(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_subpaths(_flows(spark, data_dir), _maps(spark, data_dir), 2)


def subflows_3(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_subpaths(_flows(spark, data_dir), _maps(spark, data_dir), 3)


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.zone_transitions(_flows(spark, data_dir))


def unique_users_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.unique_users_by_date(_flows(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.approx_daily_users(_flows(spark, data_dir))


def daily_users_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.daily_users_by_type(_flows(spark, data_dir))


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.flow_totals(_flows(spark, data_dir))


def flow_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.flow_totals_by_type(_flows(spark, data_dir))


def zone_hour_flow_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.zone_hour_flow_by_date(_flows(spark, data_dir))


def flow_starts_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.flow_starts_by_weekday_hour(_flows(spark, data_dir))


def user_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.user_visit_summary(_flows(spark, data_dir))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.returning_users(_flows(spark, data_dir))


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """People inside per local date and hour, every overlapped hour counted."""
    return rep.hourly_occupancy(tables.read_flow_archive(spark, data_dir))


def zone_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of every zone of the site, from the latest export of each visit."""
    visits = arc.prepare(arc.latest_versions(tables.read_flow_archive(spark, data_dir)))
    return rep.zone_utilisation(visits, tables.read_catalog(spark, data_dir))
