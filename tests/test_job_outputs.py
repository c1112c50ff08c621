"""Jobs that must write tables do so: event table and quarantines, line table, report document."""

import json
import os

from pyspark.sql import functions as F

from footfall.plans import ingest, logs, report
from footfall.session import output_dir
from footfall.sources import tables


def test_validated_events_split_into_table_and_quarantine(spark, tiny):
    marks = logs.validate_events(spark, tiny)
    root = output_dir(spark, "validated_events", tiny)
    good = spark.read.parquet(os.path.join(root, "valid=true"))
    bad = spark.read.parquet(os.path.join(root, "valid=false"))
    assert good.count() == marks.filter("valid").count()
    assert bad.count() == marks.filter(~F.col("valid")).count()
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_line_table_rerun_replaces(spark, tiny):
    first = ingest.ingest_syslog_lines(spark, tiny).count()
    second = ingest.ingest_syslog_lines(spark, tiny).count()
    assert first == second == tables.read_raw_syslog(spark, tiny).count()
    names = os.listdir(output_dir(spark, "line_table", tiny))
    assert any(n.startswith("recv_date=") for n in names)


def test_unusable_pages_are_quarantined(spark, tiny):
    ingest.ingest_loki_pages(spark, tiny).count()
    pages = tables.read_table(spark, tiny, "loki_pages")
    quarantine = spark.read.parquet(output_dir(spark, "loki_quarantine", tiny))
    assert set(quarantine.columns) == {"page_id", "status"}
    not_ok = pages.filter(F.col("status") != 200).count()
    assert quarantine.count() >= not_ok


def test_report_is_one_json_document(spark, tiny):
    row = report.publish_report_json(spark, tiny).collect()
    assert len(row) == 1
    doc = json.loads(row[0].json)
    assert len(doc) == 15 and doc["flow_count"] == tables.read_flow_archive(spark, tiny).count()
    days = {f"{r.d}" for r in tables.read_flow_archive(spark, tiny).select(F.to_date("start_time").alias("d")).collect()}
    assert set(doc["unique_users_by_date"]) == days
    files = [f for f in os.listdir(row[0].path) if f.startswith("part-")]
    assert len(files) == 1
