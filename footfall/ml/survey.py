"""Cleaning the labelled radio survey that trains the zone models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.catalog import CatalogMaps

SURVEY_COLUMNS = ["reading_id", "zone", "ap_name", "band", "rssi"]
BANDS = (2, 5, 6)


def rejection_reason(maps: CatalogMaps) -> Column:
    """Why a reading cannot train a model, or null when it can."""
    checks = [
        ("missing_zone", F.col("zone").isNull()),
        ("missing_ap_name", F.col("ap_name").isNull()),
        ("missing_band", F.col("band").isNull()),
        ("missing_rssi", F.col("rssi").isNull()),
        ("unknown_zone", ~F.array_contains(maps.codes(), F.col("zone"))),
        ("bad_ap_name", ~F.col("ap_name").rlike(r"^ap[0-9]+$")),
        ("bad_band", ~F.col("band").isin(*BANDS)),
        ("bad_rssi", F.isnan("rssi") | (F.col("rssi") < 0) | (F.col("rssi") > 100)),
    ]
    reason = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        reason = F.when(bad, F.lit(name)).otherwise(reason)
    return reason


def mark_survey(survey: DataFrame, maps: CatalogMaps) -> DataFrame:
    """Readings with ``side`` (from the catalog) and ``reason`` (null when usable)."""
    return (survey.select(*SURVEY_COLUMNS)
            .withColumn("reason", rejection_reason(maps))
            .withColumn("side", maps.side(F.col("zone"))))


def clean_survey(survey: DataFrame, maps: CatalogMaps) -> DataFrame:
    """Usable readings, unchanged, with their zone's side."""
    return mark_survey(survey, maps).filter(F.col("reason").isNull()).drop("reason")


def write_survey(marked: DataFrame, path: str) -> tuple[str, str]:
    """Write usable and rejected readings in one pass, partitioned by ``usable``."""
    (marked.withColumn("usable", F.col("reason").isNull())
     .write.mode("overwrite").partitionBy("usable").parquet(path))
    return f"{path}/usable=true", f"{path}/usable=false"


def class_counts(clean: DataFrame) -> DataFrame:
    """Readings per side and zone with the zone's share of its side."""
    per_zone = clean.groupBy("side", "zone").agg(F.count(F.lit(1)).alias("readings"))
    per_side = clean.groupBy("side").agg(F.count(F.lit(1)).alias("_side_rows"))
    return (per_zone.join(per_side, "side")
            .withColumn("share", F.col("readings") / F.col("_side_rows"))
            .drop("_side_rows"))


# DuckDB statements over the stored tables, stating what the jobs above return.
CLEAN_SURVEY_SQL = """
SELECT s.reading_id, s.zone, s.ap_name, s.band, s.rssi, c.side
FROM zone_survey s JOIN zone_catalog c ON s.zone = c.zone
WHERE s.ap_name IS NOT NULL AND s.band IS NOT NULL AND s.rssi IS NOT NULL
  AND regexp_full_match(s.ap_name, 'ap[0-9]+') AND s.band IN (2, 5, 6)
  AND NOT isnan(s.rssi) AND s.rssi >= 0 AND s.rssi <= 100
"""

SURVEY_CLASS_COUNTS_SQL = f"""
SELECT side, zone, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY side) AS share
FROM ({CLEAN_SURVEY_SQL}) GROUP BY side, zone
"""
