"""Ingest jobs: stored syslog rows and exported log-store pages into line tables."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.pseudonyms import pseudonymise
from footfall.session import output_dir
from footfall.sources import loki
from footfall.sources import syslog as sl
from footfall.sources import tables


def ingest_syslog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The AP event stream written as a line table partitioned by local ingest date."""
    out = output_dir(spark, "line_table", data_dir)
    sl.write_line_table(tables.read_raw_syslog(spark, data_dir), out)
    return spark.read.parquet(out).select("received_ns", "line", "host", "recv_date")


def ingest_loki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every usable exported page; unusable pages go to quarantine."""
    marked = loki.mark_pages(tables.read_table(spark, data_dir, "loki_pages"))
    out = output_dir(spark, "loki_pages", data_dir)
    marked.write.mode("overwrite").partitionBy("usable").parquet(out)
    written = spark.read.parquet(out).withColumn("usable", F.col("usable").cast("boolean"))
    loki.quarantined_pages(written).write.mode("overwrite").parquet(output_dir(spark, "loki_quarantine", data_dir))
    return loki.page_entries(written)


def weekly_window(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 12, 7)) -> DataFrame:
    """Raw lines received in the seven local days before ``as_of``."""
    return sl.weekly_window(tables.read_raw_syslog(spark, data_dir), as_of)


def site_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secret key for a site's pseudonyms: drawn at random by the first run, and stored for later ones.

    Whoever can read it can link pseudonyms to accounts that they guess, so keep its folder from the readers of the lines.
    """
    path = output_dir(spark, "pseudonym_key", data_dir)
    spark.createDataFrame([(secrets.token_hex(32),)], "key STRING").coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def pseudonymise_lines(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All log lines with pseudonyms for accounts and devices, written as a table to hand to analysts.

    Without a ``key``, the site's stored one is used. The same key gives the same pseudonyms in every run.
    """
    secret = site_key(spark, data_dir) if key is None else spark.createDataFrame([(key,)], "key STRING")
    lines = tables.spread(tables.read_table(spark, data_dir, "ap_syslog").select("received_ns", "line", "job", "host"))
    out = output_dir(spark, "pseudonymous_lines", data_dir)
    pseudonymise(lines, secret).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
