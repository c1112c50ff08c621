"""Inside/outside classification and zone prediction for flow events."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.ml.survey import CLEAN_SURVEY_SQL
from footfall.operators.catalog import CatalogMaps
from footfall.operators.common import bounded_broadcast
from footfall.operators.events import PARSED_EVENTS_SQL
from footfall.session import cut_lineage

FEATURES = ["ap_name", "band", "rssi"]


def classify_inout(events: DataFrame, thresholds: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Add ``inout``: outside when rssi is at or under the AP and band's threshold.

    Null when AP, band or rssi is missing; inside for unlisted pairs and null
    thresholds. The threshold table is one row per AP and band of the site,
    so it is broadcast after a size check.
    """
    limits = bounded_broadcast(
        thresholds.select("ap_name", "band", F.col("max_outside_rssi").alias("_limit"))
        .dropDuplicates(["ap_name", "band"]), site)
    inout = (F.when(F.col("ap_name").isNull() | F.col("band").isNull() | F.col("rssi").isNull(), F.lit(None))
             .when(F.col("_limit").isNotNull() & (F.col("rssi") <= F.col("_limit")), F.lit(site.outside))
             .otherwise(F.lit(site.inside)))
    return (events.join(limits, ["ap_name", "band"], "left")
            .withColumn("inout", inout.cast("string"))
            .drop("_limit"))


class ZonePredictor(Protocol):
    """Anything that adds a ``zone`` column to rows of ``ap_name, band, rssi, inout``."""

    def predict(self, features: DataFrame) -> DataFrame: ...


def predict_zones(events: DataFrame, predictor: ZonePredictor) -> DataFrame:
    """Add ``zone`` to events that have an ``inout``.

    The model scores each distinct ``(ap_name, band, rssi, inout)`` once. The
    scored table is written first, so that its size is known: it is broadcast
    unless it is large, and the events are then not shuffled for it.
    """
    keys = [*FEATURES, "inout"]
    distinct = events.filter(F.col("inout").isNotNull()).select(*keys).distinct()
    scored = cut_lineage(predictor.predict(distinct).select(*keys, "zone"), "scored_features")
    return events.join(bounded_broadcast(scored), keys, "inner")


class SurveyZones:
    """A fixed zone rule from the survey: the zone read most often on an event's side, AP and band.

    Ties go to the lowest code, and so do events without such a reading, among the zones of their side. Unlike the
    trained forests it gives results that can be stated exactly.
    """

    def __init__(self, clean_survey: DataFrame, maps: CatalogMaps):
        readings = clean_survey.groupBy("side", "ap_name", "band", "zone").count()
        self.likeliest = readings.groupBy(F.col("side").alias("inout"), "ap_name", "band").agg(
            F.min(F.struct(-F.col("count"), "zone"))["zone"].alias("_read"))
        self.maps = maps

    def predict(self, features: DataFrame) -> DataFrame:
        lowest = F.lit(None).cast("string")
        for side in sorted(set(self.maps.side_of.values())):
            lowest = F.when(F.col("inout") == side, F.lit(self.maps.zones_of_side(side)[0])).otherwise(lowest)
        return (features.join(self.likeliest, ["inout", "ap_name", "band"], "left")
                .withColumn("zone", F.coalesce("_read", lowest)).drop("_read"))


def calibrate_thresholds(clean_survey: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The signal threshold per AP and band that mislabels the fewest survey readings.

    A threshold calls readings at or under it outside. Returns ``max_outside_rssi`` (null where calling every reading
    inside is no worse), its ``errors`` among the pair's ``readings``, and ``current_errors`` of the given thresholds.
    Readings are counted per signal value first, so the running counts cover a few hundred values per pair.
    """
    pair = ["ap_name", "band"]
    outside = (F.col("side") == "outside").cast("long")
    current = thresholds.select(*pair, F.col("max_outside_rssi").alias("_now")).dropDuplicates(pair)
    values = (clean_survey.groupBy(*pair, "rssi").agg(F.sum(outside).alias("_out"), F.sum(1 - outside).alias("_in"))
              .join(current, pair, "left"))
    upto = Window.partitionBy(*pair).orderBy("rssi")
    wrong_now = F.when(F.col("rssi") <= F.col("_now"), F.col("_in")).otherwise(F.col("_out"))
    tried = values.withColumn("_wrong", F.sum(F.col("_in") - F.col("_out")).over(upto))
    best = tried.groupBy(*pair).agg(
        F.min(F.struct("_wrong", "rssi")).alias("_best"), F.sum("_out").alias("_all_out"),
        F.sum(F.col("_in") + F.col("_out")).alias("readings"), F.sum(wrong_now).alias("current_errors"))
    helps = F.col("_best._wrong") < 0
    return best.select(*pair, F.when(helps, F.col("_best.rssi")).alias("max_outside_rssi"), "readings",
                       (F.col("_all_out") + F.when(helps, F.col("_best._wrong")).otherwise(0)).alias("errors"),
                       "current_errors")


# DuckDB statements over the stored tables, stating what the jobs above return.
CALIBRATE_THRESHOLDS_SQL = f"""
WITH s AS (SELECT * FROM ({CLEAN_SURVEY_SQL})),
t AS (SELECT a.ap_name, a.band, a.rssi AS t,
        (SELECT count(*) FROM s b WHERE b.ap_name = a.ap_name AND b.band = a.band
           AND (b.rssi <= a.rssi) <> (b.side = 'outside')) AS wrong
      FROM (SELECT DISTINCT ap_name, band, rssi FROM s) a),
b AS (SELECT ap_name, band, min(wrong) AS wrong, arg_min(t, wrong * 1000 + t) AS t FROM t GROUP BY ALL),
n AS (SELECT s.ap_name, s.band, count(*) AS readings, count(*) FILTER (side = 'outside') AS outs,
        count(*) FILTER ((coalesce(rssi <= max_outside_rssi, false)) <> (side = 'outside')) AS current_errors
      FROM s LEFT JOIN (SELECT DISTINCT ap_name, band, max_outside_rssi FROM ap_thresholds) c
        ON c.ap_name = s.ap_name AND c.band = s.band GROUP BY ALL)
SELECT n.ap_name, n.band, CASE WHEN wrong < outs THEN t END AS max_outside_rssi, readings,
  least(wrong, outs) AS errors, current_errors
FROM n JOIN b ON n.ap_name = b.ap_name AND n.band = b.band
"""

CLASSIFY_INOUT_SQL = f"""
SELECT p.received_ns, p.line, p.ap_name, p.band, p.rssi,
  CASE WHEN p.ap_name IS NULL OR p.band IS NULL OR p.rssi IS NULL THEN NULL
       WHEN t.max_outside_rssi IS NOT NULL AND p.rssi <= t.max_outside_rssi THEN 'outside' ELSE 'inside' END AS inout
FROM ({PARSED_EVENTS_SQL}) p
LEFT JOIN (SELECT DISTINCT ap_name, band, max_outside_rssi FROM ap_thresholds) t
  ON p.ap_name = t.ap_name AND p.band = t.band
"""
