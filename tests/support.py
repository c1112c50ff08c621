"""Helpers shared by the tests: DuckDB comparison and made-up log lines."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SITE

TABLES = ["ap_syslog", "loki_pages", "zone_survey", "flow_archive", "zone_catalog", "ap_thresholds"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    return v


def as_multiset(rows, cols=None):
    if cols is None:
        return collections.Counter(tuple(norm(x) for x in r) for r in rows)
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    got = as_multiset(df.select(*cols).collect(), cols)
    want = as_multiset(expected)
    assert sum(got.values()) == sum(want.values()), (sum(got.values()), sum(want.values()))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


# Made-up AP log lines for the tests; the base instant is arbitrary.
BASE = dt.datetime(2025, 5, 12, 0, 0, 0)


def log_line(seconds: float, ap: int = 4, kind: str = "association", mac: str | None = "02:00:00:00:00:01",
             band: str | None = "5", rssi: str | None = "35", identity: str | None = None, vap: str | None = "1",
             site: str = "A_WLC_commons_1F") -> str:
    t = BASE + dt.timedelta(seconds=seconds)
    parts = [t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00", f"{site}_ap{ap}", "events", f"type={kind}"]
    if vap is not None:
        parts.append(f"vap='{vap}'")
    if mac is not None:
        parts.append(f"client_mac='{mac}'")
    if band is not None:
        parts.append(f"band='{band}'")
    if rssi is not None:
        parts.append(f"rssi='{rssi}'")
    if identity is not None:
        parts.append(f"identity='{identity}'")
    return " ".join(parts)


def lines_frame(spark, lines: list[str]):
    rows = [(1_000_000 + i, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "received_ns BIGINT, line STRING")


class RuleZones:
    """A deterministic zone rule from the AP number and signal.

    Outside rows go to door ``1`` for APs 1-4 and door ``6`` otherwise; inside
    rows take one of ten inside zones by AP number, shifted by one for strong
    signals. It stands in for the trained forests where results must be exact.
    """

    inside_zones = ("A", "C", "E", "H", "I", "J", "K", "L", "M", "N")

    def zone(self) -> Column:
        a = F.regexp_extract(F.col("ap_name"), r"(\d+)$", 1).cast("int")
        outside = F.when(a <= 4, F.lit("1")).otherwise(F.lit("6"))
        shift = F.when(F.col("rssi") >= 45, 1).otherwise(0)
        inside = F.element_at(F.array(*[F.lit(z) for z in self.inside_zones]),
                              (F.pmod(a - 1 + shift, F.lit(len(self.inside_zones))) + 1).cast("int"))
        return F.when(F.col("inout") == DEFAULT_SITE.outside, outside).otherwise(inside)

    def predict(self, features: DataFrame) -> DataFrame:
        return features.withColumn("zone", self.zone())
