"""CSV exports in small splits, against Python's own reader. All texts are made up for the test."""

import csv
import random

import pytest

from footfall.sources.syslog import read_log_csv


def texts(breaks):
    rng = random.Random(7)
    parts = ["a", ",", '"', '""', " ", "é", "日本", "x" * 30, *(["\n", "\r\n", "\n\n", "\r"] if breaks else [])]
    return ["", *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(400)), " padded ", '"']


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1",
             "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("breaks", [False, True])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_in_many_splits(spark, small_splits, tmp_path, breaks, end):
    want = []
    for name in ("a", "b"):
        rows = texts(breaks)[::1 if name == "a" else -1]
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerow(["n", "Line", "more"])
            writer.writerows([i, text, text[:5]] for i, text in enumerate(rows))
        want += rows
    found = read_log_csv(spark, str(tmp_path))
    assert found.columns == ["line"] and found.rdd.getNumPartitions() > 20
    assert sorted(r.line for r in found.collect()) == sorted(want)


def test_long_fields_cover_whole_splits(spark, small_splits, tmp_path):
    want = ["first", "\n".join(f"row {i}" for i in range(300)), "between", "\n" * 900, "last"]
    with open(tmp_path / "long.csv", "w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([["Line"], *([text] for text in want)])
    assert sorted(r.line for r in read_log_csv(spark, str(tmp_path)).collect()) == sorted(want)
