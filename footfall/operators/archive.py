"""Operations on exported flow tables: path splitting, features, checks and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.functions.formatting import duration_text, micros_between, seconds_between
from footfall.functions.paths import join_path, label_path, split_path
from footfall.operators.catalog import CatalogMaps


def with_zones(flows: DataFrame) -> DataFrame:
    """Add ``zones``: the zone codes of ``zone_flow``, whatever arrow style it uses."""
    return flows.withColumn("zones", split_path(F.col("zone_flow")))


def with_features(flows: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` (recomputed from the two times), ``hour`` and ``date`` of the start."""
    return (flows.withColumn("duration_seconds", seconds_between(F.col("start_time"), F.col("end_time")))
            .withColumn("hour", F.hour("start_time"))
            .withColumn("date", F.to_date("start_time")))


def prepare(flows: DataFrame) -> DataFrame:
    """The columns every report metric reads."""
    return with_features(with_zones(flows))


def label_paths(flows: DataFrame, maps: CatalogMaps, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Add ``path`` and ``path_labels``; both null when ``zone_flow`` is null."""
    zones = split_path(F.col("zone_flow"))
    present = F.col("zone_flow").isNotNull()
    return (flows.withColumn("path", F.when(present, join_path(zones, site)))
            .withColumn("path_labels", F.when(present, join_path(label_path(zones, maps.labels()), site))))


def validate_archive(flows: DataFrame, maps: CatalogMaps) -> DataFrame:
    """Add ``positive``, ``expected_duration``, ``duration_ok`` and ``path_ok`` checks."""
    micros = micros_between(F.col("start_time"), F.col("end_time"))
    zones = split_path(F.col("zone_flow"))
    known = F.forall(zones, lambda z: (z != "") & F.coalesce(F.array_contains(maps.codes(), z), F.lit(False)))
    return (flows.withColumn("positive", F.col("end_time") > F.col("start_time"))
            .withColumn("expected_duration", duration_text(micros))
            .withColumn("duration_ok", F.coalesce(F.col("duration") == F.col("expected_duration"), F.lit(False)))
            .withColumn("path_ok", F.col("zone_flow").isNotNull() & known))


def archive_failures(checked: DataFrame) -> DataFrame:
    """Rows failing any check of ``validate_archive``."""
    return checked.filter(~(F.col("positive") & F.col("duration_ok") & F.col("path_ok")))


HISTORY_KEY = ["user_id", "start_time"]
HISTORY_COLUMNS = ["user_id", "start_time", "flow", "end_time", "user_type", "zone_flow", "inout_flow",
                   "duration", "exported_at"]
HISTORY_SCHEMA = ("user_id string, start_time timestamp_ntz, flow string, end_time timestamp_ntz, user_type string, "
                  "zone_flow string, inout_flow string, duration string, exported_at timestamp")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per visit ``(user_id, start_time)``: its latest export.

    Latest means the greatest ``exported_at``, then ``end_time``, then
    ``zone_flow`` (nulls lowest); the remaining columns only break exact ties,
    so the choice never depends on row order. An aggregation, so repeats of a
    visit are combined before the shuffle.
    """
    rest = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY]
    order = ["exported_at", "end_time", "zone_flow"] + [c for c in rest if c not in ("exported_at", "end_time",
                                                                                     "zone_flow")]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return (rows.select(*HISTORY_COLUMNS).groupBy(*HISTORY_KEY).agg(best)
            .select(*HISTORY_KEY, *[F.col(f"_best.{c}").alias(c) for c in rest])
            .select(*HISTORY_COLUMNS))


# DuckDB statements over the stored tables, stating what the jobs above return.
ZONES_SQL = r"""CASE WHEN zone_flow IS NULL THEN []::VARCHAR[] ELSE list_transform(
  string_split(regexp_replace(replace(zone_flow, '→', '->'), '^\s+|\s+$', '', 'g'), '->'),
  lambda z: regexp_replace(z, '^\s+|\s+$', '', 'g')) END"""

PREPARED_FLOWS_SQL = f"""
SELECT *, {ZONES_SQL} AS zones,
  (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
  hour(start_time) AS hour, CAST(start_time AS DATE) AS date
FROM flow_archive
"""

LABELS_SQL = "(SELECT map_from_entries(list((zone, label))) FROM zone_catalog)"
# The catalog as one row, to join where a lambda needs it.
CATALOG_ROW_SQL = ("(SELECT map_from_entries(list((zone, label))) AS labels, list(zone) AS codes FROM zone_catalog)"
                   " AS cat")
GROUPS_SQL = "(SELECT map_from_entries(list((zone, entrance_group))) FROM zone_catalog)"

SPLIT_ZONE_PATHS_SQL = f"SELECT flow, user_id, start_time, exported_at, zones FROM ({PREPARED_FLOWS_SQL})"

FLOW_FEATURES_SQL = f"SELECT flow, user_id, start_time, duration_seconds, hour, date FROM ({PREPARED_FLOWS_SQL})"

LABEL_ZONE_PATHS_SQL = f"""
SELECT flow, user_id, start_time,
  CASE WHEN zone_flow IS NOT NULL THEN array_to_string(zones, ' → ') END AS path,
  CASE WHEN zone_flow IS NOT NULL THEN array_to_string(
    list_transform(zones, lambda z: coalesce(cat.labels[z], z)), ' → ') END AS path_labels
FROM ({PREPARED_FLOWS_SQL}), {CATALOG_ROW_SQL}
"""

VALIDATE_FLOW_ARCHIVE_SQL = f"""
WITH d AS (SELECT *, CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS BIGINT) AS s
           FROM ({PREPARED_FLOWS_SQL})),
e AS (SELECT *, ((s % 86400) + 86400) % 86400 AS ds FROM d)
SELECT flow, user_id, start_time, exported_at, end_time > start_time AS positive,
  printf('%02d:%02d:%02d', ds // 3600, (ds // 60) % 60, ds % 60) AS expected_duration,
  coalesce(duration = printf('%02d:%02d:%02d', ds // 3600, (ds // 60) % 60, ds % 60), false) AS duration_ok,
  zone_flow IS NOT NULL AND list_bool_and(list_transform(zones, lambda z: z <> '' AND list_contains(cat.codes, z)))
    IS NOT false AS path_ok
FROM e, {CATALOG_ROW_SQL}
"""


def _newest_dates(spark: SparkSession, history: str) -> tuple[int, dict[str, str]]:
    """Number of the last finished merge (-1 without one), and the folder that holds the newest rows of each start date."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(history).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = [done.getPath().getParent() for done in fs.globStatus(path(f"{history}/merge=*/_SUCCESS")) or []]
    last, newest = -1, {}
    for merge in sorted(finished, key=lambda folder: folder.getName()):
        last = int(merge.getName().removeprefix("merge="))
        for date in fs.globStatus(path(f"{merge.toString()}/start_date=*")) or []:
            newest[date.getPath().getName()] = date.getPath().toString()
    return last, newest


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The latest version of every visit merged so far; an empty table if there is none."""
    folders = _newest_dates(spark, history)[1].values()
    return spark.read.parquet(*folders).select(*HISTORY_COLUMNS) if folders else spark.createDataFrame([], HISTORY_SCHEMA)


def merge_history(spark: SparkSession, history: str, batch: DataFrame) -> None:
    """Merge a batch of exported flows into the history table at ``history``.

    Each merge writes a folder ``merge=<n>`` with whole start dates, and only those that the batch has visits of; all other
    dates stay where an earlier merge wrote them. Readers use finished merges alone, and merging the same batch again gives
    the same rows.
    """
    date = F.coalesce(F.to_date("start_time").cast("string"), F.lit("unknown"))
    last, newest = _newest_dates(spark, history)
    touched = {f"start_date={row.date}" for row in batch.select(date.alias("date")).distinct().collect()}
    rows = batch.select(*HISTORY_COLUMNS)
    if kept := [folder for name, folder in newest.items() if name in touched]:
        rows = spark.read.parquet(*kept).select(*HISTORY_COLUMNS).unionByName(rows)
    (latest_versions(rows).withColumn("start_date", date).hint("rebalance", "start_date")
     .write.mode("overwrite").partitionBy("start_date").parquet(f"{history}/merge={last + 1:06d}"))
