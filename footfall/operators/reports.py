"""Space-usage metrics over a prepared flow table.

Input columns: ``user_id, user_type, start_time, zone_flow, zones,
duration_seconds, hour, date`` (see ``archive.prepare``). Every metric is a
grouped count or average with partial aggregation before the shuffle; top-k
metrics end in a ``TakeOrderedAndProject`` of k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.functions.formatting import round2
from footfall.functions.paths import join_path, label_path, path_first, path_interior, path_last, path_ngrams
from footfall.operators.archive import CATALOG_ROW_SQL, GROUPS_SQL, LABELS_SQL, PREPARED_FLOWS_SQL
from footfall.operators.catalog import CatalogMaps
from footfall.operators.common import bounded_broadcast


def duration_buckets(spark: SparkSession, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """``bucket, lower_s, upper_s`` of the visit-length ranges (upper null for the last)."""
    edges = list(site.duration_edges)
    rows = [(i, lo, edges[i + 1] if i + 1 < len(edges) else None) for i, lo in enumerate(edges)]
    return spark.createDataFrame(rows, "bucket INT, lower_s INT, upper_s INT")


def bucket_of(seconds: Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Index of the range holding ``seconds``; null for a negative length."""
    edges = list(site.duration_edges)
    expr = F.lit(None).cast("int")
    for i, edge in enumerate(edges):
        expr = F.when(seconds >= edge, F.lit(i)).otherwise(expr)
    return expr


def duration_distribution(flows: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Flows per visit-length range; every range appears, empty ones with 0."""
    counts = (flows.select(bucket_of(F.col("duration_seconds"), site).alias("bucket"))
              .filter(F.col("bucket").isNotNull())
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("flows")))
    buckets = F.broadcast(duration_buckets(flows.sparkSession, site))
    return (buckets.join(counts, "bucket", "left")
            .select("bucket", "lower_s", "upper_s", F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows")))


def _known_paths(flows: DataFrame) -> DataFrame:
    return flows.filter(F.col("zone_flow").isNotNull())


def zone_avg_duration(flows: DataFrame, maps: CatalogMaps) -> DataFrame:
    """Mean whole-visit length by the zone where the visit ended."""
    return (_known_paths(flows).withColumn("zone", path_last(F.col("zones")))
            .groupBy("zone").agg(round2(F.avg("duration_seconds")).alias("avg_duration_s"))
            .select("zone", maps.label(F.col("zone")).alias("label"), "avg_duration_s"))


def zone_hour_counts(flows: DataFrame) -> DataFrame:
    """Non-zero ``(zone, hour, flows)``: path elements counted at the visit's start hour."""
    return (flows.select("hour", F.explode("zones").alias("zone"))
            .groupBy("zone", "hour").agg(F.count(F.lit(1)).alias("flows")))


def zone_hour_flow(flows: DataFrame, maps: CatalogMaps) -> DataFrame:
    """The full zone × hour grid of path presence, zero where nothing fell.

    The grid spans the zones that occur and the hours that start a visit with
    at least one zone. It is built per zone from the 24 hours of a day and a
    semi-join with the observed hours, so no cross join is needed.
    """
    counts = zone_hour_counts(flows)
    hours = counts.select("hour").distinct()
    grid = (counts.select("zone").distinct()
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .join(F.broadcast(hours), "hour", "left_semi"))
    return (grid.join(counts, ["zone", "hour"], "left")
            .select("zone", "hour", maps.label(F.col("zone")).alias("label"),
                    F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows")))


def zone_peak_info(grid: DataFrame) -> DataFrame:
    """Each zone's largest grid count and the earliest hour reaching it."""
    best = F.max(F.struct(F.col("flows"), (-F.col("hour")).alias("neg_hour")))
    return (grid.groupBy("zone", "label").agg(best.alias("_b"))
            .select("zone", "label", F.col("_b.flows").alias("peak"), (-F.col("_b.neg_hour")).alias("peak_hour")))


def _entrance_counts(flows: DataFrame, maps: CatalogMaps, pick, name: str) -> DataFrame:
    return (_known_paths(flows).select(maps.group(pick(F.col("zones"))).alias("zone"))
            .groupBy("zone").agg(F.count(F.lit(1)).alias(name)))


def zone_first_visits(flows: DataFrame, maps: CatalogMaps) -> DataFrame:
    """Flows by the entrance group of their first zone."""
    return _entrance_counts(flows, maps, path_first, "first_visit_count")


def zone_last_visits(flows: DataFrame, maps: CatalogMaps) -> DataFrame:
    """Flows by the entrance group of their last zone."""
    return _entrance_counts(flows, maps, path_last, "last_visit_count")


def entrance_exit_matrix(flows: DataFrame, maps: CatalogMaps) -> DataFrame:
    """Flows by (entrance group of the first zone, entrance group of the last)."""
    return (_known_paths(flows)
            .select(maps.group(path_first(F.col("zones"))).alias("first_group"),
                    maps.group(path_last(F.col("zones"))).alias("last_group"))
            .groupBy("first_group", "last_group").agg(F.count(F.lit(1)).alias("flows")))


def _top(counts: DataFrame, key: str, count: str, k: int) -> DataFrame:
    """The k largest counts, ties by key in code-point order, with a 1-based rank."""
    top = counts.orderBy(F.desc(count), F.asc(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(count), F.asc(key))).cast("int"))


def top_multi_flows(flows: DataFrame, maps: CatalogMaps, k: int = 5, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The k commonest whole paths of two or more zones."""
    counts = (flows.filter(F.size("zones") >= 2)
              .groupBy("zones").agg(F.count(F.lit(1)).alias("flows"))
              .withColumn("path", join_path(F.col("zones"), site)))
    return (_top(counts, "path", "flows", k)
            .select("rank", "path", join_path(label_path(F.col("zones"), maps.labels()), site).alias("path_labels"),
                    "flows"))


def _zone_top(elements: DataFrame, maps: CatalogMaps, k: int) -> DataFrame:
    counts = elements.groupBy("zone").agg(F.count(F.lit(1)).alias("appearances"))
    return _top(counts, "zone", "appearances", k).select("rank", "zone", maps.label(F.col("zone")).alias("label"),
                                                          "appearances")


def zone_appearance(flows: DataFrame, maps: CatalogMaps, k: int = 5) -> DataFrame:
    """The k zones occurring most often in paths, revisits counted."""
    return _zone_top(flows.select(F.explode("zones").alias("zone")), maps, k)


def hub_zones(flows: DataFrame, maps: CatalogMaps, k: int = 3) -> DataFrame:
    """The k zones most often in the interior of paths of three or more zones."""
    return _zone_top(flows.select(F.explode(path_interior(F.col("zones"))).alias("zone")), maps, k)


def subpath_counts(flows: DataFrame, n: int) -> DataFrame:
    """Every contiguous run of n zones, counted per occurrence, as ``(run, occurrences)``."""
    return (flows.select(F.explode(path_ngrams(F.col("zones"), n)).alias("run"))
            .groupBy("run").agg(F.count(F.lit(1)).alias("occurrences")))


def top_subpaths(flows: DataFrame, maps: CatalogMaps, n: int, k: int = 5,
                 site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The k commonest runs of n consecutive zones."""
    counts = subpath_counts(flows, n).withColumn("subpath", join_path(F.col("run"), site))
    return (_top(counts, "subpath", "occurrences", k)
            .select("rank", "subpath",
                    join_path(label_path(F.col("run"), maps.labels()), site).alias("subpath_labels"),
                    "occurrences"))


def zone_transitions(flows: DataFrame) -> DataFrame:
    """Directed moves between consecutive zones, every occurrence counted."""
    return subpath_counts(flows, 2).select(F.col("run")[0].alias("from_zone"), F.col("run")[1].alias("to_zone"),
                                           F.col("occurrences").alias("moves"))


def unique_users_by_date(flows: DataFrame) -> DataFrame:
    """Exact distinct users per start date."""
    return flows.groupBy("date").agg(F.count_distinct("user_id").alias("users"))


def approx_daily_users(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per start date estimated with HyperLogLog++ sketches."""
    return flows.groupBy("date").agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def daily_users_by_type(flows: DataFrame) -> DataFrame:
    return flows.groupBy("date", "user_type").agg(F.count_distinct("user_id").alias("users"))


def flow_totals(flows: DataFrame) -> DataFrame:
    """Mean and longest visit length (2 decimals, half to even) and the visit count."""
    return flows.agg(round2(F.avg("duration_seconds")).alias("avg_duration"),
                     round2(F.max("duration_seconds")).alias("max_duration"),
                     F.count(F.lit(1)).alias("flow_count"))


def flow_totals_by_type(flows: DataFrame) -> DataFrame:
    return (flows.groupBy("user_type")
            .agg(F.count(F.lit(1)).alias("flow_count"), round2(F.avg("duration_seconds")).alias("avg_duration"),
                 round2(F.max("duration_seconds")).alias("max_duration")))


def zone_hour_flow_by_date(flows: DataFrame) -> DataFrame:
    """Path presence per start date, hour and zone, without zero filling."""
    return (flows.select("date", "hour", F.explode("zones").alias("zone"))
            .groupBy("date", "hour", "zone").agg(F.count(F.lit(1)).alias("flows")))


def flow_starts_by_weekday_hour(flows: DataFrame) -> DataFrame:
    """Visit starts by weekday (1 = Monday), start hour and user type."""
    return (flows.select((F.weekday("start_time") + 1).alias("weekday"), "hour", "user_type")
            .groupBy("weekday", "hour", "user_type").agg(F.count(F.lit(1)).alias("flows")))


def _majority_type(site: SiteConfig) -> Column:
    visitors = F.sum((F.col("user_type") == site.visitor).cast("long"))
    members = F.sum((F.col("user_type") == site.member).cast("long"))
    return F.when(visitors > members, F.lit(site.visitor)).otherwise(F.lit(site.member))


def user_visit_summary(flows: DataFrame) -> DataFrame:
    """Per user: visits, days present, total and longest stay, first and last start."""
    return (flows.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("flows"), F.count_distinct("date").alias("days"),
                 F.sum("duration_seconds").alias("total_seconds"), F.max("duration_seconds").alias("longest_seconds"),
                 F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start")))


def returning_users(flows: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Users with visits starting on two or more dates."""
    return (flows.groupBy("user_id")
            .agg(F.count_distinct("date").alias("days"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"), _majority_type(site).alias("user_type"))
            .filter(F.col("days") >= 2))


def zone_utilisation(visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much each catalog zone is used, zones without visits included.

    ``visits`` holds one prepared row per visit. ``visit_share`` is of the visits that use any catalog zone,
    ``idle_days`` counts the days of the span on which no visit to the zone starts, and ``use_rank`` is 1 for the least
    used zone.
    """
    used = visits.select("user_id", "date", "start_time", F.explode(F.array_distinct("zones")).alias("zone")).join(
        bounded_broadcast(catalog.select("zone")), "zone")
    span = visits.agg(F.datediff(F.max("date"), F.min("date")) + 1).first()[0] or 0
    any_zone = used.select("user_id", "start_time").distinct().count() or None
    counts = used.groupBy("zone").agg(F.count("*").alias("visits"), F.count_distinct("user_id").alias("users"),
                                      F.count_distinct("date").alias("_days"))
    return (catalog.select("zone", "label").join(counts, "zone", "left").na.fill(0, ["visits", "users", "_days"])
            .select("zone", "label", "visits", "users",
                    (F.col("visits") / F.lit(any_zone).cast("double")).alias("visit_share"),
                    (F.lit(span) - F.col("_days")).cast("bigint").alias("idle_days"),
                    F.row_number().over(Window.orderBy("visits", "zone")).alias("use_rank")))


# DuckDB statements over the stored tables, stating what the jobs above return.
_F = f"({PREPARED_FLOWS_SQL})"
_LABEL = "coalesce({labels}[{z}], {z})"


def _label(z: str) -> str:
    return _LABEL.format(labels=LABELS_SQL, z=z)


def _group(z: str) -> str:
    return f"coalesce({GROUPS_SQL}[{z}], 'other')"


DURATION_DISTRIBUTION_SQL = f"""
WITH b(bucket, lower_s, upper_s) AS (VALUES (0, 0, 300), (1, 300, 900), (2, 900, 1800), (3, 1800, NULL))
SELECT b.bucket, b.lower_s, b.upper_s, count(f.duration_seconds) AS flows
FROM b LEFT JOIN {_F} f ON f.duration_seconds >= b.lower_s AND (b.upper_s IS NULL OR f.duration_seconds < b.upper_s)
GROUP BY ALL
"""

ZONE_AVG_DURATION_SQL = f"""
SELECT zones[-1] AS zone, {_label('zones[-1]')} AS label, round_even(avg(duration_seconds), 2) AS avg_duration_s
FROM {_F} WHERE zone_flow IS NOT NULL GROUP BY ALL
"""

_ZONE_HOUR_COUNTS_SQL = f"SELECT z AS zone, hour, count(*) AS flows FROM {_F}, unnest(zones) AS t(z) GROUP BY ALL"

ZONE_HOUR_FLOW_SQL = f"""
WITH c AS ({_ZONE_HOUR_COUNTS_SQL}),
g AS (SELECT z.zone, h.hour FROM (SELECT DISTINCT zone FROM c) z, (SELECT DISTINCT hour FROM c) h)
SELECT g.zone, g.hour, {_label('g.zone')} AS label, coalesce(c.flows, 0) AS flows
FROM g LEFT JOIN c USING (zone, hour)
"""

ZONE_PEAK_INFO_SQL = f"""
SELECT zone, label, max(flows) AS peak, arg_min(hour, (-flows, hour)) AS peak_hour
FROM ({ZONE_HOUR_FLOW_SQL}) GROUP BY zone, label
"""

ZONE_FIRST_VISITS_SQL = f"""
SELECT {_group('zones[1]')} AS zone, count(*) AS first_visit_count FROM {_F} WHERE zone_flow IS NOT NULL GROUP BY 1
"""

ZONE_LAST_VISITS_SQL = f"""
SELECT {_group('zones[-1]')} AS zone, count(*) AS last_visit_count FROM {_F} WHERE zone_flow IS NOT NULL GROUP BY 1
"""

ENTRANCE_EXIT_MATRIX_SQL = f"""
SELECT {_group('zones[1]')} AS first_group, {_group('zones[-1]')} AS last_group, count(*) AS flows
FROM {_F} WHERE zone_flow IS NOT NULL GROUP BY 1, 2
"""

TOP_MULTI_FLOWS_SQL = f"""
WITH c AS (SELECT array_to_string(zones, ' → ') AS path, any_value(zones) AS zs, count(*) AS flows
           FROM {_F} WHERE len(zones) >= 2 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY flows DESC, path) AS INTEGER) AS rank, path,
  array_to_string(list_transform(zs, lambda z: coalesce(cat.labels[z], z)), ' → ') AS path_labels, flows
FROM c, {CATALOG_ROW_SQL} ORDER BY flows DESC, path LIMIT 5
"""


def _zone_top_sql(elements: str, k: int) -> str:
    return f"""
WITH c AS (SELECT z AS zone, count(*) AS appearances FROM {elements} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY appearances DESC, zone) AS INTEGER) AS rank, zone,
  {_label('zone')} AS label, appearances
FROM c ORDER BY appearances DESC, zone LIMIT {k}
"""


ZONE_APPEARANCE_SQL = _zone_top_sql(f"{_F}, unnest(zones) AS t(z)", 5)
HUB_ZONES_SQL = _zone_top_sql(f"(SELECT * FROM {_F} WHERE len(zones) >= 3), unnest(zones[2:-2]) AS t(z)", 3)


def _ngram_sql(n: int) -> str:
    return (f"SELECT zones[i:i + {n - 1}] AS run FROM {_F}, "
            f"range(1, greatest(len(zones) - {n - 2}, 1)) AS r(i)")


def _subflow_sql(n: int) -> str:
    return f"""
WITH c AS (SELECT array_to_string(run, ' → ') AS subpath, any_value(run) AS run, count(*) AS occurrences
           FROM ({_ngram_sql(n)}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, subpath) AS INTEGER) AS rank, subpath,
  array_to_string(list_transform(run, lambda z: coalesce(cat.labels[z], z)), ' → ') AS subpath_labels, occurrences
FROM c, {CATALOG_ROW_SQL} ORDER BY occurrences DESC, subpath LIMIT 5
"""


SUBFLOWS_2_SQL = _subflow_sql(2)
SUBFLOWS_3_SQL = _subflow_sql(3)

ZONE_TRANSITIONS_SQL = f"""
SELECT run[1] AS from_zone, run[2] AS to_zone, count(*) AS moves FROM ({_ngram_sql(2)}) GROUP BY 1, 2
"""

UNIQUE_USERS_BY_DATE_SQL = f"SELECT date, count(DISTINCT user_id) AS users FROM {_F} GROUP BY 1"

DAILY_USERS_BY_TYPE_SQL = f"SELECT date, user_type, count(DISTINCT user_id) AS users FROM {_F} GROUP BY 1, 2"

FLOW_TOTALS_SQL = f"""
SELECT round_even(avg(duration_seconds), 2) AS avg_duration, round_even(max(duration_seconds), 2) AS max_duration,
       count(*) AS flow_count FROM {_F}
"""

FLOW_TOTALS_BY_TYPE_SQL = f"""
SELECT user_type, count(*) AS flow_count, round_even(avg(duration_seconds), 2) AS avg_duration,
       round_even(max(duration_seconds), 2) AS max_duration FROM {_F} GROUP BY 1
"""

ZONE_HOUR_FLOW_BY_DATE_SQL = f"SELECT date, hour, z AS zone, count(*) AS flows FROM {_F}, unnest(zones) AS t(z) GROUP BY 1, 2, 3"

FLOW_STARTS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, hour, user_type, count(*) AS flows FROM {_F} GROUP BY 1, 2, 3
"""

USER_VISIT_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS flows, count(DISTINCT date) AS days, sum(duration_seconds) AS total_seconds,
  max(duration_seconds) AS longest_seconds, min(start_time) AS first_start, max(start_time) AS last_start
FROM {_F} GROUP BY 1
"""

RETURNING_USERS_SQL = f"""
SELECT user_id, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date,
  CASE WHEN sum(CASE WHEN user_type = 'visitor' THEN 1 ELSE 0 END) > sum(CASE WHEN user_type = 'member' THEN 1 ELSE 0 END)
       THEN 'visitor' ELSE 'member' END AS user_type
FROM {_F} GROUP BY 1 HAVING count(DISTINCT date) >= 2
"""


def hourly_occupancy(flows: DataFrame) -> DataFrame:
    """Distinct people inside per local date and hour, counting every hour a visit overlaps.

    Each visit is expanded to the hours from its start hour to its end hour,
    so its rows grow with its length in hours, not with the table.
    """
    first = F.date_trunc("hour", F.col("start_time"))
    last = F.date_trunc("hour", F.col("end_time"))
    hours = F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))
    return (flows.filter(F.col("end_time") >= F.col("start_time"))
            .select("user_id", F.explode(hours).alias("slot"))
            .groupBy(F.to_date("slot").alias("date"), F.hour("slot").alias("hour"))
            .agg(F.count_distinct("user_id").alias("people")))


HOURLY_OCCUPANCY_SQL = """
SELECT CAST(slot AS DATE) AS date, hour(slot) AS hour, count(DISTINCT user_id) AS people
FROM (SELECT user_id, unnest(generate_series(date_trunc('hour', start_time), date_trunc('hour', end_time),
                                             INTERVAL 1 HOUR)) AS slot
      FROM flow_archive WHERE end_time >= start_time)
GROUP BY 1, 2
"""

ZONE_UTILISATION_SQL = f"""
WITH v AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, start_time
      ORDER BY exported_at DESC, end_time DESC, zone_flow DESC NULLS LAST) AS rn FROM ({PREPARED_FLOWS_SQL})) WHERE rn = 1),
u AS (SELECT DISTINCT user_id, start_time, date, zone FROM (SELECT *, unnest(zones) AS zone FROM v)
      WHERE zone IN (SELECT zone FROM zone_catalog)),
n AS (SELECT zone, count(*) AS visits, count(DISTINCT user_id) AS users, count(DISTINCT date) AS days FROM u GROUP BY 1),
t AS (SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id, start_time FROM u)) AS visits,
             (SELECT max(date) - min(date) + 1 FROM v) AS days)
SELECT c.zone, c.label, coalesce(n.visits, 0) AS visits, coalesce(n.users, 0) AS users,
  coalesce(n.visits, 0) / t.visits AS visit_share, t.days - coalesce(n.days, 0) AS idle_days,
  CAST(row_number() OVER (ORDER BY coalesce(n.visits, 0), c.zone) AS INTEGER) AS use_rank
FROM zone_catalog c LEFT JOIN n USING (zone), t
"""
