"""Folded live windows against counting all rows at once, over made-up lines that arrive in any order."""

import os
import random

import pytest

from footfall.operators.events import parse_events
from footfall.streaming.zone_windows import count_windows, devices_seen, fold_windows, read_windows, window_writer
from tests.support import RuleZones, lines_frame, log_line


@pytest.fixture(scope="module")
def parts(spark):
    """Made-up lines of two days in four batches; a third of the lines come a batch or more late, and one batch is empty."""
    rng = random.Random(8)
    batches = [[], [], [], []]
    for n in range(240):
        when = rng.choice([rng.random() * 3000, 86400 + rng.random() * 3000])
        device = None if n % 11 == 0 else f"02:00:00:00:00:{rng.randint(1, 6):02d}"
        slot = rng.randint(0, 3) if n % 3 == 0 else int(when > 50000)
        batches[slot].append(log_line(when, ap=rng.randint(1, 8), mac=device, rssi=str(rng.randint(5, 60))))
    batches.insert(2, ["-- MARK --"])
    return [parse_events(lines_frame(spark, lines)) for lines in batches]


@pytest.fixture(scope="module")
def limits(spark):
    return spark.createDataFrame([("ap4", 5, 35.0)], "ap_name STRING, band INT, max_outside_rssi DOUBLE")


@pytest.fixture(scope="module")
def wanted(parts, limits):
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return rows(count_windows(devices_seen(whole, limits, RuleZones())))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("fold_every", [1, 2, 99])
def test_windows_do_not_depend_on_folding(spark, tmp_path, parts, limits, wanted, fold_every):
    table = str(tmp_path)
    write = window_writer(table, limits, RuleZones(), fold_every)
    for number, part in enumerate(parts):
        write(part, number)
    assert rows(read_windows(spark, table)) == wanted
    assert len(wanted) > 30 and any(r[4] > 1 for r in wanted)
    fold_windows(spark, table)
    fold_windows(spark, table)
    final = read_windows(spark, table)
    assert rows(final) == wanted
    assert not any("/batches/" in file for file in final.inputFiles())


def test_interrupted_folds_and_batches_are_repeated(spark, tmp_path, parts, limits, wanted):
    table = str(tmp_path)
    write = window_writer(table, limits, RuleZones(), 2)
    for number in (0, 1):
        write(parts[number], number)
    before = rows(read_windows(spark, table))
    done = os.path.join(table, "folds", f"upto={1:012d}", "windows", "_SUCCESS")
    os.remove(done)  # as if the fold had stopped before its end
    assert rows(read_windows(spark, table)) == before
    write(parts[1], 1)  # the batch runs again and repeats the fold
    assert os.path.exists(done) and rows(read_windows(spark, table)) == before
    for number in (2, 3, 4):
        write(parts[number], number)
    assert rows(read_windows(spark, table)) == wanted


def test_no_batches_give_an_empty_table(spark, tmp_path):
    fold_windows(spark, str(tmp_path))
    assert read_windows(spark, str(tmp_path)).count() == 0
