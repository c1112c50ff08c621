"""The history of exported flows, with flows made up for the test."""

import datetime as dt
import os

from footfall.operators.archive import HISTORY_COLUMNS, merge_history, read_history


def exported(spark, *rows):
    """Flows of (user, day, minutes, export hour)."""
    made = []
    for user, day, minutes, hour in rows:
        start = dt.datetime(2025, 5, day, 9)
        made.append((user, start, f"{user}_flow01", start + dt.timedelta(minutes=minutes), "member", "A", "inside", "",
                     dt.datetime(2025, 6, 1, hour)))
    return spark.createDataFrame(made, "user_id STRING, start_time TIMESTAMP_NTZ, flow STRING, end_time TIMESTAMP_NTZ, "
                                       "user_type STRING, zone_flow STRING, inout_flow STRING, duration STRING, "
                                       "exported_at TIMESTAMP").select(*HISTORY_COLUMNS)


def minutes(spark, history):
    return sorted((r.user_id, r.start_time.day, (r.end_time - r.start_time).seconds // 60)
                  for r in read_history(spark, history).collect())


def test_merge_rewrites_only_touched_dates(spark, tmp_path):
    history = str(tmp_path / "history")
    merge_history(spark, history, exported(spark, ("u", 1, 5, 1), ("v", 1, 7, 1), ("u", 2, 9, 1)))
    revised = exported(spark, ("u", 2, 20, 2), ("u", 2, 3, 0), ("w", 3, 1, 2))
    merge_history(spark, history, revised)
    want = [("u", 1, 5), ("u", 2, 20), ("v", 1, 7), ("w", 3, 1)]
    assert minutes(spark, history) == want
    dates = {d for d in os.listdir(os.path.join(history, "merge=000001")) if d.startswith("start_date=")}
    assert dates == {"start_date=2025-05-02", "start_date=2025-05-03"}
    merge_history(spark, history, revised)
    merge_history(spark, history, revised.limit(0))
    assert minutes(spark, history) == want


def test_unfinished_merge_is_ignored(spark, tmp_path):
    history = str(tmp_path / "history")
    merge_history(spark, history, exported(spark, ("u", 1, 5, 1)))
    merge_history(spark, history, exported(spark, ("u", 1, 50, 2)))
    os.remove(os.path.join(history, "merge=000001", "_SUCCESS"))
    assert minutes(spark, history) == [("u", 1, 5)]
    merge_history(spark, history, exported(spark, ("u", 1, 6, 2)))
    assert minutes(spark, history) == [("u", 1, 6)]


def test_history_of_nothing_is_empty(spark, tmp_path):
    history = str(tmp_path / "history")
    merge_history(spark, history, exported(spark, ("u", 1, 5, 1)).limit(0))
    found = read_history(spark, history)
    assert found.count() == 0 and found.dtypes == exported(spark, ("u", 1, 5, 1)).dtypes
