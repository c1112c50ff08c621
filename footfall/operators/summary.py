"""All metrics of the space-usage report from one pass over the visits.

Each visit gives one row for everything that it adds to: its length, the zones and moves of its path, its user and day.
Spark counts equal rows before it shuffles them, so what is stored and read again is a small table of counts. With ``by``,
each value of those columns (the weeks of an archive) has a report of its own, from the same jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.functions.formatting import micros_between, round2
from footfall.functions.paths import join_path, path_first, path_interior, path_last, path_ngrams
from footfall.operators.catalog import CatalogMaps
from footfall.operators.reports import bucket_of
from footfall.session import cut_lineage

TOP = {"path": 5, "zone": 5, "hub": 3, "pair": 5, "triple": 5}
ENTRY = "array<struct<metric:string,text:string,number:int>>"


def _entry(metric: str, text: Column | None = None, number: Column | None = None) -> Column:
    return F.struct(F.lit(metric).alias("metric"), (F.lit(None) if text is None else text).cast("string").alias("text"),
                    (F.lit(None) if number is None else number).cast("int").alias("number"))


def visit_counts(flows: DataFrame, maps: CatalogMaps, site: SiteConfig = DEFAULT_SITE, by: tuple[str, ...] = ()) -> DataFrame:
    """How many visits add to each entry (``metric, text, number``), and their total and greatest length."""
    zones, known = F.col("zones"), F.col("zone_flow").isNotNull()

    def only(condition: Column, *entries: Column) -> Column:
        return F.when(condition, F.array(*entries)).otherwise(F.array().cast(ENTRY))

    entries = F.concat(
        F.array(_entry("length", number=bucket_of(F.col("duration_seconds"), site)),
                _entry("user", F.col("user_id"), F.unix_date("date"))),
        only(known, _entry("ended", maps.label(path_last(zones))), _entry("first", maps.group(path_first(zones))),
             _entry("last", maps.group(path_last(zones)))),
        F.transform(zones, lambda z: _entry("present", z, F.col("hour"))),
        only(F.size(zones) >= 2, _entry("path", join_path(zones, site))),
        F.transform(path_interior(zones), lambda z: _entry("hub", z)),
        F.transform(path_ngrams(zones, 2), lambda run: _entry("pair", join_path(run, site))),
        F.transform(path_ngrams(zones, 3), lambda run: _entry("triple", join_path(run, site))))
    us = micros_between(F.col("start_time"), F.col("end_time"))
    return (flows.select(*by, us.alias("_us"), F.explode(entries).alias("_e")).select(*by, "_us", "_e.*")
            .groupBy(*by, "metric", "text", "number")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("_us").alias("us"), F.max("_us").alias("longest")))


def _hours(counts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Every zone in every hour in which a visit with zones starts, 0 included, and each zone's peak."""
    present = counts.filter("metric = 'present'").select(*by, "text", "number", "n")
    grid = (present.select(*by, "text").distinct().withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .join(present.select(*by, "number"), [*by, "number"], "left_semi"))
    filled = (grid.join(present, [*by, "text", "number"], "left")
              .select(*by, F.lit("hour").alias("metric"), "text", "number", F.coalesce("n", F.lit(0)).alias("n")))
    peak = filled.groupBy(*by, "text").agg(F.max(F.struct("n", (-F.col("number")).alias("earlier"))).alias("_best"))
    return filled.unionByName(peak.select(*by, F.lit("peak").alias("metric"), "text",
                                          (-F.col("_best.earlier")).alias("number"), F.col("_best.n").alias("n")))


def summarise(flows: DataFrame, maps: CatalogMaps, site: SiteConfig = DEFAULT_SITE, by: tuple[str, ...] = ()) -> DataFrame:
    """The fifteen report columns over prepared flows: one row, or one for each value of ``by`` that has flows.

    Zones that share a label or group are counted together under it.
    """
    counts = cut_lineage(visit_counts(flows, maps, site, by), "report_counts")
    ranked = counts.filter(F.col("metric").isin(*TOP)).unionByName(
        counts.filter("metric = 'present'").groupBy(*by, F.lit("zone").alias("metric"), "text").agg(F.sum("n").alias("n")),
        allowMissingColumns=True)
    place = F.row_number().over(Window.partitionBy(*by, "metric").orderBy(F.desc("n"), "text"))
    top = ranked.withColumn("place", place).filter(F.col("place") <= max(TOP.values()))
    days = counts.filter("metric = 'user' and text is not null and number is not null").groupBy(
        *by, F.lit("day").alias("metric"), "number").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.filter(F.col("metric").isin("length", "ended", "first", "last"))
    for part in (top, days, _hours(counts, by)):
        rows = rows.unionByName(part, allowMissingColumns=True)

    def of(metric: str, value: Column) -> Column:
        return F.when(F.col("metric") == metric, value)

    def as_map(metric: str, key: Column, value: Column) -> Column:
        return F.map_from_entries(F.collect_list(of(metric, F.struct(key, value))))

    def as_list(metric: str, order: list[str | Column], **fields: str) -> Column:
        keys = [(F.col(o) if isinstance(o, str) else o).alias(f"_k{i}") for i, o in enumerate(order)]
        named = F.struct(*keys, *[F.col(source).alias(name) for name, source in fields.items()])
        return F.transform(F.array_sort(F.collect_list(of(metric, named))), lambda r: F.struct(*[r[f].alias(f) for f in fields]))

    def top_list(metric: str, name: str, count: str) -> Column:
        return F.slice(as_list(metric, ["place"], **{name: "text", count: "n"}), 1, TOP[metric])

    visits = F.sum(of("length", F.col("n")))
    return rows.groupBy(*by).agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("number") == i, of("length", F.col("n")))), F.lit(0))
                  for i in range(len(site.duration_edges))]).alias("duration_distribution"),
        as_map("ended", F.col("text"), round2(F.col("us") / F.col("n") / F.lit(1e6))).alias("zone_avg_duration"),
        as_list("hour", ["text", "number"], zone="text", hour="number", flows="n").alias("zone_hour_flow"),
        as_list("peak", [-F.col("n"), "text"], zone="text", peak="n", peak_hour="number").alias("zone_peak_info"),
        as_map("first", F.col("text"), F.col("n")).alias("zone_first_visits"),
        as_map("last", F.col("text"), F.col("n")).alias("zone_last_visits"),
        top_list("path", "path", "flows").alias("top_multi_flows"),
        top_list("zone", "zone", "appearances").alias("zone_appearance"),
        top_list("hub", "zone", "appearances").alias("hub_zones"),
        top_list("pair", "subpath", "occurrences").alias("subflows_2"),
        top_list("triple", "subpath", "occurrences").alias("subflows_3"),
        as_map("day", F.date_from_unix_date("number"), F.col("n")).alias("unique_users_by_date"),
        round2(F.sum(of("length", F.col("us"))) / visits / F.lit(1e6)).alias("avg_duration"),
        round2(F.max(of("length", F.col("longest"))) / F.lit(1e6)).alias("max_duration"),
        F.coalesce(visits, F.lit(0)).alias("flow_count"))
