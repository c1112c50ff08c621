"""Parsing raw AP lines into typed events, and marking which events are usable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.functions.parsing import event_fields

EVENT_COLUMNS = ["timestamp", "ap_name", "type", "client_mac", "identity", "band", "rssi", "vap"]
# Fields an event needs, in the order a rejection names the first one missing.
REQUIRED_FIELDS = ["timestamp", "ap_name", "rssi", "band"]


def parse_events(lines: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One event row per line: ``received_ns, line`` and the eight parsed fields.

    A narrow projection: it runs in the scan's stage with no shuffle.
    """
    keep = [c for c in ("received_ns", "line") if c in lines.columns]
    return lines.select(*keep, *event_fields(F.col("line"), site))


def rejection_reason(required: list[str] = REQUIRED_FIELDS) -> F.Column:
    """Name of the first missing required field, or null for a usable event."""
    reason = F.lit(None).cast("string")
    for name in reversed(required):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return reason


def mark_valid(events: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` to parsed events."""
    return (events.withColumn("reason", rejection_reason())
            .withColumn("valid", F.col("reason").isNull()))


def valid_events(events: DataFrame) -> DataFrame:
    """Events with time, AP, signal and band all present."""
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return events.filter(cond)


def write_validated(marked: DataFrame, path: str) -> tuple[str, str]:
    """Write usable events and rejects in one pass over the lines.

    The output is partitioned by ``valid``: ``valid=true`` is the event table
    and ``valid=false`` the quarantine, whose rows keep their ``reason``.
    Returns the two folders.
    """
    marked.write.mode("overwrite").partitionBy("valid").parquet(path)
    return f"{path}/valid=true", f"{path}/valid=false"


# DuckDB statements over the stored tables, stating what the jobs above return.
PARSED_EVENTS_SQL = r"""
SELECT received_ns, line,
  try_cast(nullif(regexp_extract(line, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6})\+00:00', 1), '') AS TIMESTAMP)
    + INTERVAL 9 HOUR AS "timestamp",
  nullif(regexp_extract(line, 'A_WLC_commons_[A-Za-z0-9_]+_(ap[0-9]+)', 1), '') AS ap_name,
  nullif(regexp_extract(line, 'type=([A-Za-z0-9_]+)', 1), '') AS type,
  nullif(regexp_extract(line, 'client_mac=''([A-Za-z0-9_:]+)''', 1), '') AS client_mac,
  nullif(regexp_extract(line, 'identity=''([^'']+)''', 1), '') AS identity,
  try_cast(nullif(regexp_extract(line, 'band=''?([0-9]+)', 1), '') AS INTEGER) AS band,
  try_cast(nullif(regexp_extract(line, 'rssi=''?([0-9]+)', 1), '') AS DOUBLE) AS rssi,
  nullif(regexp_extract(line, 'vap=''?([0-9]+)', 1), '') AS vap
FROM ap_syslog WHERE job = 'syslog_raw'
"""

PARSE_EVENTS_SQL = f"SELECT * FROM ({PARSED_EVENTS_SQL})"

VALIDATE_EVENTS_SQL = f"""
SELECT received_ns, line,
  ("timestamp" IS NOT NULL AND ap_name IS NOT NULL AND rssi IS NOT NULL AND band IS NOT NULL) AS valid,
  CASE WHEN "timestamp" IS NULL THEN 'timestamp' WHEN ap_name IS NULL THEN 'ap_name'
       WHEN rssi IS NULL THEN 'rssi' WHEN band IS NULL THEN 'band' END AS reason
FROM ({PARSED_EVENTS_SQL})
"""
