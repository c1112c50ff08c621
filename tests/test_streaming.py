"""Streaming jobs over made-up syslog files, stopped and restarted between arrivals."""

import os
import random

from pyspark.sql import functions as F
from footfall.operators.events import parse_events
from footfall.operators.flows import FLOW_COLUMNS
from footfall.operators.identity import identity_map
from footfall.plans.logs import LogPipeline
from footfall.streaming.congestion import congestion_table, start_ap_congestion
from footfall.streaming.zone_activity import start_zone_activity, zone_activity_table
from tests.support import RuleZones, lines_frame, log_line


def drop_file(spark, folder, name, lines, first_ns):
    rows = [(first_ns + i, text, "syslog_raw", "relay") for i, text in enumerate(lines)]
    spark.createDataFrame(rows, "received_ns BIGINT, line STRING, job STRING, host STRING") \
        .coalesce(1).write.parquet(os.path.join(folder, "_staging", name))
    staged = os.path.join(folder, "_staging", name)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.link(os.path.join(staged, f), os.path.join(folder, "in", f"{name}-{f}"))


def test_congestion_counts_on_time_rows(spark, tmp_path):
    root = str(tmp_path)
    os.makedirs(os.path.join(root, "in"))
    drop_file(spark, root, "a", [log_line(i * 60, ap=1) for i in range(30)], 0)
    start_ap_congestion(spark, os.path.join(root, "in"), os.path.join(root, "out"),
                        os.path.join(root, "ck")).awaitTermination()
    # 09:20:30 is 8.5 minutes behind the latest row (09:29) and must count;
    # 09:00:30 is 28.5 minutes behind and may be left out.
    drop_file(spark, root, "b", [log_line(1230, ap=1), log_line(30, ap=1), log_line(3600, ap=1)], 100)
    start_ap_congestion(spark, os.path.join(root, "in"), os.path.join(root, "out"),
                        os.path.join(root, "ck")).awaitTermination()
    counts = {r.window_start.strftime("%H:%M"): r.associations
              for r in congestion_table(spark, os.path.join(root, "out")).collect()}
    assert counts["09:20"] == 6 and counts["09:25"] == 5 and counts["10:00"] == 1
    assert 5 <= counts["09:00"] <= 6


def test_zone_activity_counts_people_once(spark, tmp_path):
    root = str(tmp_path)
    os.makedirs(os.path.join(root, "in"))
    macs = [f"02:00:00:00:00:0{i}" for i in range(5)]
    # Two devices of one made-up person, one device without a login, and a weak signal at the door.
    first = [log_line(0, mac=macs[0], identity="kim@example"), log_line(10, mac=macs[1], identity="kim@example"),
             log_line(20, mac=macs[0]), log_line(30, mac=macs[2]), log_line(40, mac=macs[3], rssi="12"),
             log_line(50, mac=macs[3], rssi="5"), log_line(60, mac=macs[3], rssi=None)]
    # The second file holds a new hour, and two rows that are an hour late: a known person and a new one.
    second = [log_line(3600, mac=macs[2]), log_line(70, mac=macs[1]), log_line(80, mac=macs[4])]
    id_map = identity_map(parse_events(lines_frame(spark, first + second)))
    thresholds = spark.createDataFrame([("ap4", 5, 20.0)], "ap_name STRING, band INT, max_outside_rssi DOUBLE")
    for name, lines, ns in (("a", first, 0), ("b", second, 100)):
        drop_file(spark, root, name, lines, ns)
        start_zone_activity(spark, os.path.join(root, "in"), id_map, thresholds, RuleZones(),
                            os.path.join(root, "out"), os.path.join(root, "ck")).awaitTermination()
    got = {(r.window_start.strftime("%H:%M"), r.zone): (r.events, r.people)
           for r in zone_activity_table(spark, os.path.join(root, "out")).collect()}
    assert got == {("09:00", "H"): (6, 3), ("09:00", "1"): (1, 1), ("10:00", "H"): (1, 1)}


def wandering_lines(seed, n=260):
    """Made-up lines of four devices over some hours, in time order, as (seconds, line)."""
    draw, at, made = random.Random(seed), 0.0, []
    for _ in range(n):
        at += draw.choice([0, 1, 2, 5, 8, 40, 200, 420])
        made.append((at, log_line(at, ap=draw.choice([1, 1, 2, 5]), kind=draw.choice(["association", "association", "wpa_auth"]),
                                  mac=f"02:00:00:00:00:0{draw.choice([0, 0, 0, 1, 2, 3])}", band=draw.choice(["2", "5", "5"]),
                                  rssi=draw.choice(["5", "15", "35", "60"]), vap=draw.choice("01"))))
    return made


def batch_visits(spark, parts, thresholds):
    rows = [(1000 * i + j, text) for i, part in enumerate(parts) for j, text in enumerate(part)]
    lines = spark.createDataFrame(rows, "received_ns BIGINT, line STRING")
    return LogPipeline(lines).flows(thresholds, RuleZones()).select(*FLOW_COLUMNS)
