"""Raw syslog line sources: the stored line table, weekly cuts and CSV exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE, SiteConfig
from footfall.sources.csv_records import read_column

NS_PER_SECOND = 1_000_000_000
EPOCH = dt.datetime(1970, 1, 1)


def local_received_date(received_ns: Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Local calendar date of an ingest time in epoch nanoseconds."""
    whole = F.floor((received_ns - F.pmod(received_ns, F.lit(NS_PER_SECOND))) / F.lit(NS_PER_SECOND))
    seconds = whole + F.lit(site.local_offset_hours * 3600)
    return F.to_date(F.timestamp_seconds(seconds))


def local_midnight_ns(day: dt.date, site: SiteConfig = DEFAULT_SITE) -> int:
    """Epoch nanoseconds of the local midnight that starts ``day``."""
    local = dt.datetime(day.year, day.month, day.day) - dt.timedelta(hours=site.local_offset_hours)
    return int((local - EPOCH).total_seconds()) * NS_PER_SECOND


def weekly_window(lines: DataFrame, as_of: dt.date, days: int = 7, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Lines received in the ``days`` whole local days that end at the midnight starting ``as_of``.

    The cut is on the ingest time, so a late line belongs to the week it
    arrived in. The bounds are literals on ``received_ns``, which Parquet
    uses to skip row groups.
    """
    lo = local_midnight_ns(as_of - dt.timedelta(days=days), site)
    hi = local_midnight_ns(as_of, site)
    return lines.filter((F.col("received_ns") >= F.lit(lo)) & (F.col("received_ns") < F.lit(hi)))


def with_received_date(lines: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    return lines.withColumn("recv_date", local_received_date(F.col("received_ns"), site))


def write_line_table(lines: DataFrame, path: str, site: SiteConfig = DEFAULT_SITE) -> None:
    """Store lines partitioned by local ingest date; re-running replaces the dates it covers.

    Rows are range-partitioned on ``(recv_date, received_ns)`` first, so each
    task writes one contiguous slice of a day (few, large files) and a busy
    day is spread over many tasks.
    """
    (with_received_date(lines, site)
     .repartitionByRange("recv_date", "received_ns")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("recv_date").parquet(path))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from plain-text log exports, one line per row.

    Plain files carry no ingest time, so ``received_ns`` is null; the weekly
    cut then has to use the event time of the parsed lines instead.
    """
    return spark.read.text(path, wholetext=False).select(
        F.lit(None).cast("bigint").alias("received_ns"), F.col("value").alias("line"))


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from CSV exports whose header has a ``Line`` column.

    RFC 4180 quoting (doubled quotes, quoted commas and line breaks); text is
    kept exactly, and an empty field stays an empty string. Other columns are
    ignored. A large file is read by many tasks.
    """
    return read_column(spark, path, "Line").withColumnRenamed("Line", "line")


# DuckDB statements over the stored tables, stating what the jobs above return.
WEEKLY_WINDOW_SQL = """
SELECT received_ns, line, host FROM ap_syslog
WHERE job = 'syslog_raw'
  AND received_ns >= epoch_ns(TIMESTAMP '2025-12-07 00:00:00' - INTERVAL 7 DAY - INTERVAL 9 HOUR)
  AND received_ns < epoch_ns(TIMESTAMP '2025-12-07 00:00:00' - INTERVAL 9 HOUR)
"""

INGEST_SYSLOG_LINES_SQL = """
SELECT received_ns, line, host, CAST(make_timestamp(received_ns // 1000) + INTERVAL 9 HOUR AS DATE) AS recv_date
FROM ap_syslog WHERE job = 'syslog_raw'
"""
