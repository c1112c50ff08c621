"""Column expressions that pull the event fields out of one raw AP log line.

Every field is the first match anywhere in the line, or null. Java regex
classes (``\\w``, ``\\d``) are ASCII-only, which is the intended meaning of
"word character" here.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig

# Event time at the start of the line: UTC with 1 to 6 fraction digits.
TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6})\+00:00"
# Patterns of the remaining fields; each captures its value in group 1.
TYPE_PATTERN = r"type=(\w+)"
MAC_PATTERN = r"client_mac='([\w:]+)'"
IDENTITY_PATTERN = r"identity='([^']+)'"
BAND_PATTERN = r"band='?(\d+)"
RSSI_PATTERN = r"rssi='?(\d+)"
VAP_PATTERN = r"vap='?(\d+)"


def ap_pattern(site: SiteConfig = DEFAULT_SITE) -> str:
    return re.escape(site.device_prefix) + r"\w+_(ap\d+)"


def extract(line: Column, pattern: str) -> Column:
    """Group 1 of the first match, or null when there is none."""
    return F.nullif(F.regexp_extract(line, pattern, 1), F.lit(""))


def local_time(line: Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """The line's UTC event time shifted to local time; null if malformed."""
    utc = extract(line, TIME_PATTERN).try_cast("timestamp_ntz")
    return utc + F.make_dt_interval(F.lit(0), F.lit(site.local_offset_hours))


def event_fields(line: Column, site: SiteConfig = DEFAULT_SITE) -> list[Column]:
    """The eight parsed fields, named and typed."""
    return [
        local_time(line, site).alias("timestamp"),
        extract(line, ap_pattern(site)).alias("ap_name"),
        extract(line, TYPE_PATTERN).alias("type"),
        extract(line, MAC_PATTERN).alias("client_mac"),
        extract(line, IDENTITY_PATTERN).alias("identity"),
        extract(line, BAND_PATTERN).try_cast("int").alias("band"),
        extract(line, RSSI_PATTERN).try_cast("double").alias("rssi"),
        extract(line, VAP_PATTERN).alias("vap"),
    ]


def strip_realm(identity: Column) -> Column:
    """Text before the first '@', or the whole text."""
    return F.substring_index(identity, "@", 1)
