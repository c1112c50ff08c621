"""Readers for the site's stored tables.

Each reader names the columns it needs, so Parquet scans read only those
columns, and applies the row filter that defines the input, so it reaches the
scan as a pushed filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_JOB = "syslog_raw"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when its files give fewer splits than cores.

    A large table arrives in many splits and is left alone (no shuffle). A
    table stored as a few unsplittable files would otherwise be parsed by a
    handful of tasks; it is dealt round-robin to every core first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_raw_syslog(spark: SparkSession, data_dir: str, job: str = RAW_JOB) -> DataFrame:
    """Rows of the AP event stream: ``received_ns, line, host``."""
    return spread(read_table(spark, data_dir, "ap_syslog")
                  .filter(F.col("job") == F.lit(job))
                  .select("received_ns", "line", "host"))


def read_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ap_thresholds").select("ap_name", "band", "max_outside_rssi")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_catalog").select("zone", "label", "entrance_group", "side")


def read_flow_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_archive")


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_survey")
