"""Hand-worked boundary cases of parsing, identity, debounce, visits, spikes and paths.

All log lines here are made up for the tests.
"""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from footfall.config import SiteConfig
from footfall.functions.formatting import duration_text, flow_id
from footfall.functions.paths import collapse_runs, path_ngrams, split_path
from footfall.operators import events as ev
from footfall.operators import identity as ident
from footfall.operators import sequences as seq
from footfall.operators.flows import build_flows
from footfall.operators.zones import classify_inout
from tests.support import BASE, lines_frame, log_line


def parse(spark, lines):
    return ev.parse_events(lines_frame(spark, lines))


def chain(spark, lines, site=SiteConfig()):
    events = parse(spark, lines)
    resolved = ident.resolve_users(ev.valid_events(events), ident.identity_map(events), site)
    return seq.flow_events(resolved, site)


def at(seconds):
    return BASE + dt.timedelta(hours=9, seconds=seconds)


def test_full_line_parses(spark):
    line = ("2025-05-12T00:00:01.250000+00:00 A_WLC_commons_1F_ap4 events type=association vap='1' "
            "client_mac='02:00:00:00:00:01' band='5' rssi='35' identity='u1@example.edu'")
    r = parse(spark, [line]).first()
    assert r.timestamp == dt.datetime(2025, 5, 12, 9, 0, 1, 250000)
    assert (r.ap_name, r.type, r.client_mac, r.identity, r.band, r.rssi, r.vap) == \
        ("ap4", "association", "02:00:00:00:00:01", "u1@example.edu", 5, 35.0, "1")


def test_signal_and_band_forms(spark):
    lines = ["2025-05-12T00:00:01.5+00:00 A_WLC_commons_1F_ap1 events type=association rssi=35 band='2.4'",
             "2025-05-12T00:00:01.5+00:00 A_WLC_commons_1F_ap1 events type=association rssi='-60' band=6"]
    rows = parse(spark, lines).orderBy("rssi").collect()
    assert [(r.rssi, r.band) for r in rows] == [(None, 6), (35.0, 2)]


@pytest.mark.parametrize("stamp", ["2025-05-12T00:00:01+00:00", "2025-05-12T00:00:01.1234567+00:00",
                                   "2025-05-12T00:00:01.5+09:00", "2025-13-12T00:00:01.5+00:00"])
def test_bad_times_are_null(spark, stamp):
    assert parse(spark, [f"{stamp} A_WLC_commons_1F_ap1 events type=association"]).first().timestamp is None


def test_time_crosses_midnight(spark):
    r = parse(spark, ["2025-05-12T15:00:00.5+00:00 A_WLC_commons_1F_ap1 events"]).first()
    assert r.timestamp == dt.datetime(2025, 5, 13, 0, 0, 0, 500000)


def test_other_site_and_empty_lines(spark):
    rows = parse(spark, [log_line(0, site="B_WLC_annex_1F"), "", "-- MARK --"]).collect()
    assert [r.ap_name for r in rows] == [None, None, None]
    marked = ev.mark_valid(parse(spark, [log_line(0, site="B_WLC_annex_1F"), ""])).collect()
    assert sorted(r.reason for r in marked) == ["ap_name", "timestamp"]


def test_user_type_from_vap(spark):
    lines = [log_line(0, vap="0", mac="a"), log_line(0, vap="00", mac="b"), log_line(0, vap=None, mac="c")]
    events = parse(spark, lines)
    got = {r.client_mac: r.user_type for r in ident.resolve_users(events, ident.identity_map(events)).collect()}
    assert got == {"a": "visitor", "b": "member", "c": "member"}


def test_inout_thresholds(spark):
    thresholds = spark.createDataFrame([("ap3", 5, 28.5), ("ap6", 6, None)],
                                       "ap_name STRING, band INT, max_outside_rssi DOUBLE")
    lines = [log_line(0, ap=3, band="5", rssi="28"), log_line(1, ap=3, band="5", rssi="29"),
             log_line(2, ap=3, band="2", rssi="10"), log_line(3, ap=5, band="6", rssi="10"),
             log_line(4, ap=6, band="6", rssi="1"), log_line(5, ap=3, band=None, rssi="10")]
    got = [r.inout for r in classify_inout(parse(spark, lines), thresholds).orderBy("received_ns").collect()]
    assert got == ["outside", "inside", "inside", "inside", "inside", None]


def test_identity_is_retroactive_and_latest_wins(spark):
    lines = [log_line(0, mac="m"), log_line(10, mac="m", kind="8021x_auth", identity="a@x"),
             log_line(20, mac="m", kind="8021x_auth", identity="b@x", rssi=None), log_line(30, mac="other")]
    events = parse(spark, lines)
    id_map = ident.identity_map(events)
    assert {r.client_mac: r.mapped_user for r in id_map.collect()} == {"m": "b"}
    got = [(r.timestamp, r.user_id) for r in ident.resolve_users(ev.valid_events(events), id_map)
           .orderBy("received_ns").collect()]
    assert got == [(at(0), "b"), (at(10), "a"), (at(30), "other")]


def test_placeholder_identity_uses_map(spark):
    lines = [log_line(0, mac="m", kind="8021x_auth", identity="anonymous"),
             log_line(5, mac="m", kind="8021x_auth", identity="real@x"),
             log_line(9, mac="m", kind="8021x_auth", identity="anonymous@campus")]
    events = parse(spark, lines)
    got = [r.user_id for r in ident.resolve_users(events, ident.identity_map(events)).orderBy("received_ns")
           .collect()]
    assert got == ["anonymous", "real", "anonymous"]


def kept_times(spark, seconds):
    out = chain(spark, [log_line(s) for s in seconds]).debounced.filter("kept").orderBy("timestamp")
    return [(r.timestamp - at(0)).total_seconds() for r in out.collect()]


def test_debounce_from_last_kept(spark):
    assert kept_times(spark, [0, 5, 10, 15, 20]) == [0, 10, 20]


def test_debounce_boundary(spark):
    assert kept_times(spark, [0, 7.5]) == [0]
    assert kept_times(spark, [0, 7.500001]) == [0, 7.500001]


def test_exact_repeat_is_dropped(spark):
    lines = [log_line(0), log_line(0)]
    frame = spark.createDataFrame([(5, lines[0]), (5, lines[1])], "received_ns BIGINT, line STRING")
    events = ev.parse_events(frame)
    flags = seq.flow_events(ident.resolve_users(events, ident.identity_map(events))).debounced.collect()
    assert sorted(r.kept for r in flags) == [False, True]


def flows_of(spark, lines, site=SiteConfig()):
    out = chain(spark, lines, site).events.orderBy("timestamp", "received_ns")
    return [((r.timestamp - at(0)).total_seconds(), r.flow, r.spike) for r in out.collect()]


@pytest.mark.parametrize("chunk", [1, 60, 900])
def test_flow_gap_is_exclusive(spark, chunk):
    got = flows_of(spark, [log_line(s) for s in (0, 600, 1200.000001)], SiteConfig(chunk_seconds=chunk))
    assert [f for _, f, _ in got] == ["02:00:00:00:00:01_flow01"] * 2 + ["02:00:00:00:00:01_flow02"]


@pytest.mark.parametrize("chunk", [1, 900])
def test_gap_runs_from_kept_association(spark, chunk):
    got = flows_of(spark, [log_line(s) for s in (0, 5, 603)], SiteConfig(chunk_seconds=chunk))
    assert [(t, f[-6:]) for t, f, _ in got] == [(0, "flow01"), (603, "flow02")]


@pytest.mark.parametrize("chunk", [1, 900])
def test_attach_is_inclusive_without_limit(spark, chunk):
    lines = [log_line(0, kind="disassociation"), log_line(10), log_line(10, kind="disassociation"),
             log_line(90010, kind="disassociation")]
    got = flows_of(spark, lines, SiteConfig(chunk_seconds=chunk))
    assert [(t, f[-6:]) for t, f, _ in got] == [(10, "flow01"), (10, "flow01"), (90010, "flow01")]


def test_event_at_new_flow_instant_joins_new_flow(spark):
    lines = [log_line(0), log_line(700, kind="wpa_auth"), log_line(700)]
    got = flows_of(spark, lines)
    assert [f[-6:] for _, f, _ in got] == ["flow01", "flow02", "flow02"]


@pytest.mark.parametrize("chunk", [1, 900])
def test_alternating_aps_flag_all_interior(spark, chunk):
    lines = [log_line(i * 30, ap=1 if i % 2 == 0 else 2) for i in range(5)]
    got = flows_of(spark, lines, SiteConfig(chunk_seconds=chunk))
    assert [s for _, _, s in got] == [False, True, True, True, False]


def test_band_jump_is_spike(spark):
    lines = [log_line(0, band="5"), log_line(30, band="2"), log_line(60, band="5")]
    assert [s for _, _, s in flows_of(spark, lines)] == [False, True, False]


def test_mac_exemption(spark):
    lines = [log_line(0, ap=1, mac="m", identity="u@x"), log_line(30, ap=2, mac="n", identity="u@x"),
             log_line(60, ap=1, mac="m", identity="u@x")]
    assert [s for _, _, s in flows_of(spark, lines)] == [False, False, False]


class FixedZones:
    """Zone = AP name, side from the inout column; made up for the tests."""

    def predict(self, features):
        return features.withColumn("zone", F.col("ap_name"))


def test_flow_summary(spark):
    thresholds = spark.createDataFrame([], "ap_name STRING, band INT, max_outside_rssi DOUBLE")
    lines = [log_line(0, ap=1, vap="0"), log_line(100, ap=1, vap="1"), log_line(200, ap=2), log_line(300, ap=2),
             log_line(400, ap=1), log_line(500, ap=1), log_line(90000 + 500, ap=1, kind="disassociation")]
    fe = chain(spark, lines).events
    zoned = classify_inout(fe.filter(~F.col("spike")), thresholds).withColumn("zone", F.col("ap_name"))
    r = build_flows(zoned).first()
    assert r.flow == "02:00:00:00:00:01_flow01"
    assert r.zone_flow == "ap1 → ap2 → ap1"
    assert r.inout_flow == "inside"
    assert r.user_type == "member"
    assert r.duration_us == 90500 * 1_000_000
    assert r.duration == "01:08:20"


def test_one_event_flows_vanish_but_keep_numbers(spark):
    thresholds = spark.createDataFrame([], "ap_name STRING, band INT, max_outside_rssi DOUBLE")
    fe = chain(spark, [log_line(0), log_line(1000), log_line(1010)]).events
    zoned = classify_inout(fe.filter(~F.col("spike")), thresholds).withColumn("zone", F.col("ap_name"))
    assert [r.flow for r in build_flows(zoned).collect()] == ["02:00:00:00:00:01_flow02"]


def test_formatting_functions(spark):
    df = spark.createDataFrame([("u", 1, 90000 * 10**6 + 3 * 10**6), ("u", 100, -10**6)],
                               "u STRING, n INT, us BIGINT")
    got = df.select(flow_id(F.col("u"), F.col("n")).alias("f"), duration_text(F.col("us")).alias("d")).collect()
    assert [(r.f, r.d) for r in got] == [("u_flow01", "01:00:03"), ("u_flow100", "23:59:59")]


def test_path_functions(spark):
    df = spark.createDataFrame([("A->H → 1",), (None,), ("",), ("  1 ->  A ",)], "z STRING")
    got = [r.zones for r in df.select(split_path(F.col("z")).alias("zones")).collect()]
    assert got == [["A", "H", "1"], [], [""], ["1", "A"]]
    arr = spark.createDataFrame([(["A", "A", None, "H", "A"],)], "a ARRAY<STRING>")
    assert arr.select(collapse_runs(F.col("a")).alias("c")).first().c == ["A", "H", "A"]


def test_runs_of_a_long_path_take_time_in_proportion(spark):
    start = time.monotonic()
    codes = F.transform(F.sequence(F.lit(0), F.lit(399_999)), lambda i: (i / 2).cast("int").cast("string"))
    long = spark.range(1).select(codes.alias("a"))
    assert long.select(F.size(collapse_runs(F.col("a")))).first()[0] == 200_000
    assert long.select(F.size(path_ngrams(F.col("a"), 3))).first()[0] == 399_998
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("site", [SiteConfig(chunk_seconds=5), SiteConfig(chunk_seconds=60)])
def test_any_chunk_width_matches_the_sequential_walk(spark, tiny, site):
    from footfall.operators.sequences import DEBOUNCE_ASSOCIATIONS_SQL, FLAG_SPIKES_SQL
    from footfall.sources import tables
    from tests.support import assert_same

    events = ev.parse_events(tables.read_raw_syslog(spark, tiny))
    resolved = ident.resolve_users(ev.valid_events(events), ident.identity_map(events), site)
    fe = seq.flow_events(resolved, site)
    assert_same(fe.debounced.select("received_ns", "line", "user_id", "timestamp", "kept"), tiny,
                DEBOUNCE_ASSOCIATIONS_SQL)
    assert_same(fe.events.select("received_ns", "line", "flow", "spike"), tiny, FLAG_SPIKES_SQL)


def test_plain_log_files_parse(spark, tmp_path):
    from footfall.sources.syslog import read_log_files

    path = tmp_path / "export.log"
    path.write_text(log_line(0) + "\n" + log_line(30, ap=2) + "\n")
    events = ev.parse_events(read_log_files(spark, str(path)))
    assert sorted(r.ap_name for r in events.collect()) == ["ap2", "ap4"]


def test_path_of_a_visit_with_very_many_events(spark):
    rows = [("u", 0, "u_flow01", at(i / 100), "member", i, "AB"[i // 2500 % 2], "inside") for i in range(10000)]
    zoned = spark.createDataFrame(rows, "user_id STRING, chunk BIGINT, flow STRING, timestamp TIMESTAMP_NTZ, "
                                        "user_type STRING, seq INT, zone STRING, inout STRING").repartition(5)
    r = build_flows(zoned).first()
    assert (r.zone_flow, r.inout_flow) == ("A → B → A → B", "inside")


def test_received_date_to_the_nanosecond(spark):
    from footfall.sources.syslog import local_midnight_ns, local_received_date

    midnight = local_midnight_ns(dt.date(2025, 12, 1))
    got = spark.createDataFrame([(midnight - 1,), (midnight,)], "ns BIGINT").select(
        local_received_date(F.col("ns")).alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2025, 11, 30), dt.date(2025, 12, 1)]


def test_store_pages_with_bad_parts(spark):
    from footfall.sources.loki import mark_pages, page_entries, quarantined_pages

    # Made-up responses: a good one, one with text behind it, one with a malformed entry beside a good one, and two that
    # only lenient readers take for JSON.
    def body(values):
        return '{"status":"success","data":{"resultType":"streams","result":[{"stream":{"job":"j"},"values":[%s]}]}}' % values

    pages = spark.createDataFrame([(1, 200, body('["1","a"]')), (2, 200, body('["2","b"]') + "<html>"),
                                   (3, 200, body('{"x":1},["3","c"]')), (4, 502, "<html>"),
                                   (5, 200, body('["5","e"]').replace('"', "'")), (6, 200, body('["6","f"],NaN'))],
                                  "page_id BIGINT, status INT, body STRING")
    marked = mark_pages(pages)
    assert {r.page_id for r in marked.filter("usable").collect()} == {1, 3}
    assert {(r.page_id, r.received_ns, r.line) for r in page_entries(marked).collect()} == {(1, 1, "a"), (3, 3, "c")}
    assert sorted(map(tuple, quarantined_pages(marked).collect())) == [(2, 200), (3, 200), (4, 502), (5, 200), (6, 200)]


def test_shared_folder_stays_the_same(spark):
    from footfall.session import output_dir, shared_dir

    assert shared_dir(spark) == shared_dir(spark)
    assert output_dir(spark, "x", "/data") == output_dir(spark, "x", "/data") != output_dir(spark, "x", "/other")


def test_outputs_of_remote_tables_do_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    from footfall.session import output_dir

    here = output_dir(spark, "x", "s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert output_dir(spark, "x", "s3a://bucket/tables") == here


def test_stages_are_removed_but_for_results(spark):
    from footfall.session import cut_lineage, temporary_stages

    outside = cut_lineage(spark.range(3), "outside")
    with temporary_stages() as keep:
        stage = cut_lineage(spark.range(5), "inside")
        result = keep(stage.filter("id > 1"))
        folders = [os.path.dirname(df.inputFiles()[0].removeprefix("file://")) for df in (outside, stage, result)]
        assert all(map(os.path.isdir, folders))
    assert [os.path.isdir(f) for f in folders] == [True, False, True]
    assert (outside.count(), result.count()) == (3, 3)


def test_ties_between_users_of_a_device_go_to_the_smallest_line(spark):
    # Two made-up logins at one instant, one of them a later copy, and a third user whose line is older.
    lines = [log_line(9, identity="b@x"), log_line(9, identity="a@x"), log_line(1, identity="c@x"),
             log_line(3, mac="02:00:00:00:00:09", identity="d@x")]
    rows = [(5, lines[0]), (5, lines[1]), (1, lines[2]), (1, lines[3])]
    events = ev.parse_events(spark.createDataFrame(rows, "received_ns BIGINT, line STRING"))
    users = {r.client_mac[-2:]: r.mapped_user for r in ident.identity_map(events).collect()}
    assert users == {"01": "a", "09": "d"}
    weekly = events.withColumn("week", F.col("timestamp") > F.lit("2025-05-12 09:00:02").cast("timestamp_ntz"))
    users = {(r.week, r.client_mac[-2:]): r.mapped_user for r in ident.identity_map(weekly, ("week",)).collect()}
    assert users == {(False, "01"): "c", (True, "01"): "a", (True, "09"): "d"}
