"""Zone dwell time against a direct computation over the same zoned events."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.config import SiteConfig
from footfall.operators.flows import zone_dwell
from footfall.plans.logs import LogPipeline
from footfall.sources import tables
from tests.support import RuleZones


@pytest.mark.parametrize("chunk", [60, 900])
def test_dwell_matches_per_visit_windows(spark, tiny, chunk):
    p = LogPipeline.from_tables(spark, tiny, SiteConfig(chunk_seconds=chunk))
    zoned = p.zoned(tables.read_thresholds(spark, tiny), RuleZones()).cache()
    got = {r.zone: (round(r.dwell_seconds, 6), r.visits, r.events) for r in zone_dwell(zoned).collect()}
    w = Window.partitionBy("flow").orderBy("chunk", "seq")
    direct = (zoned.withColumn("d", F.coalesce(F.lead("us").over(w) - F.col("us"), F.lit(0)) / 1e6)
              .groupBy("zone").agg(F.sum("d").alias("s"), F.count_distinct("flow").alias("v"),
                                   F.count(F.lit(1)).alias("n")))
    want = {r.zone: (round(r.s, 6), r.v, r.n) for r in direct.collect()}
    assert got == want
