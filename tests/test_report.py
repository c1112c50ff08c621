"""The fifteen-metric report on a small worked example (flows made up for the test)."""

import csv
import datetime as dt

from footfall.operators import archive as arc
from footfall.operators.catalog import CatalogMaps
from footfall.operators.summary import summarise
from footfall.plans.report import backfill_reports, report_json
from tests.support import log_line

CATALOG = [("1", "Door one", "Door one", "outside"), ("6", "Door six", "Door six", "outside"),
           ("L", "Lounge", "Door six", "inside"), ("A", "Area A", "other", "inside"),
           ("H", "Area H", "other", "inside")]


def flows(spark):
    rows = [("u1_flow01", "u1", dt.datetime(2025, 5, 12, 9, 0), dt.datetime(2025, 5, 12, 9, 5), "member",
             "1 → A → H → A → 1"),
            ("u1_flow02", "u1", dt.datetime(2025, 5, 13, 14, 0), dt.datetime(2025, 5, 13, 14, 1), "member", "L"),
            ("u2_flow01", "u2", dt.datetime(2025, 5, 12, 9, 50), dt.datetime(2025, 5, 12, 10, 20), "visitor",
             "1->A")]
    df = spark.createDataFrame(rows, "flow STRING, user_id STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
                                     "user_type STRING, zone_flow STRING")
    return arc.prepare(df)


def test_report(spark):
    maps = CatalogMaps.load(spark.createDataFrame(CATALOG, "zone STRING, label STRING, entrance_group STRING, "
                                                           "side STRING"))
    r = summarise(flows(spark), maps).first()
    assert r.duration_distribution == [1, 1, 0, 1]
    assert r.zone_avg_duration == {"Door one": 300.0, "Area A": 1800.0, "Lounge": 60.0}
    grid = {(x.zone, x.hour): x.flows for x in r.zone_hour_flow}
    assert grid == {("1", 9): 3, ("A", 9): 3, ("H", 9): 1, ("L", 9): 0,
                    ("1", 14): 0, ("A", 14): 0, ("H", 14): 0, ("L", 14): 1}
    assert [(x.zone, x.peak, x.peak_hour) for x in r.zone_peak_info] == \
        [("1", 3, 9), ("A", 3, 9), ("H", 1, 9), ("L", 1, 14)]
    assert r.zone_first_visits == {"Door one": 2, "Door six": 1}
    assert r.zone_last_visits == {"Door one": 1, "Door six": 1, "other": 1}
    assert [(x.path, x.flows) for x in r.top_multi_flows] == [("1 → A", 1), ("1 → A → H → A → 1", 1)]
    assert [(x.zone, x.appearances) for x in r.zone_appearance] == [("1", 3), ("A", 3), ("H", 1), ("L", 1)]
    assert [(x.zone, x.appearances) for x in r.hub_zones] == [("A", 2), ("H", 1)]
    assert [(x.subpath, x.occurrences) for x in r.subflows_2] == \
        [("1 → A", 2), ("A → 1", 1), ("A → H", 1), ("H → A", 1)]
    assert [(x.subpath, x.occurrences) for x in r.subflows_3] == \
        [("1 → A → H", 1), ("A → H → A", 1), ("H → A → 1", 1)]
    assert r.unique_users_by_date == {dt.date(2025, 5, 12): 2, dt.date(2025, 5, 13): 1}
    assert (r.avg_duration, r.max_duration, r.flow_count) == (720.0, 1800.0, 3)
    assert '"flow_count":3' in report_json(summarise(flows(spark), maps)).first().json


def test_zones_of_one_label_count_together(spark):
    twins = [(zone, "Hall" if zone in "AL" else label, group, side) for zone, label, group, side in CATALOG]
    maps = CatalogMaps.load(spark.createDataFrame(twins, "zone STRING, label STRING, entrance_group STRING, side STRING"))
    r = summarise(flows(spark), maps).first()
    assert r.zone_avg_duration == {"Door one": 300.0, "Hall": 930.0}
    assert [x.zone for x in r.zone_appearance] == ["1", "A", "H", "L"]


def test_reports_of_several_weeks_equal_those_of_each(spark):
    maps = CatalogMaps.load(spark.createDataFrame(CATALOG, "zone STRING, label STRING, entrance_group STRING, "
                                                           "side STRING"))
    weekly = flows(spark).selectExpr("*", "user_id = 'u1' as week")
    reports = {r.week: r.asDict(recursive=True) for r in summarise(weekly, maps, by=("week",)).collect()}
    assert reports.keys() == {False, True}
    for week, report in reports.items():
        alone = summarise(weekly.filter(f"week = {week}").drop("week"), maps).first().asDict(recursive=True)
        assert report == {"week": week} | alone


def test_empty_report(spark):
    maps = CatalogMaps.load(spark.createDataFrame(CATALOG, "zone STRING, label STRING, entrance_group STRING, "
                                                           "side STRING"))
    r = summarise(flows(spark).limit(0), maps).first()
    assert r.flow_count == 0 and r.avg_duration is None and r.duration_distribution == [0, 0, 0, 0]


def test_backfill_splits_a_visit_at_the_end_of_the_week(spark, tiny, tmp_path):
    midnight = 5 * 86400 + 15 * 3600  # from the first made-up line, Monday 09:00 local, to Sunday 00:00
    lines = [log_line(midnight + s) for s in range(-300, 301, 60)] + ["-- MARK --", log_line(midnight + 30 * 86400)]
    with open(tmp_path / "lines.csv", "w", newline="") as f:
        csv.writer(f).writerows([["Line"], *([text] for text in lines)])
    rows = backfill_reports(spark, str(tmp_path / "lines.csv"), tiny).orderBy("as_of").collect()
    # The lone line of a later week makes no visit, so that week has no row.
    assert [(str(r.as_of), r.flow_count, r.max_duration) for r in rows] == \
        [("2025-05-18", 1, 240.0), ("2025-05-25", 1, 300.0)]
    assert rows[0].unique_users_by_date == {"2025-05-17": 1}
