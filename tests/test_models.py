"""Class balancing, zone forests and the model bundle on a small made-up survey."""

import os

import pytest
from pyspark.sql import functions as F
from footfall.plans.logs import model_bundle

# A made-up survey: each zone is heard on its own AP, with clearly separated signal.
SIZES = {"1": (1, 30), "6": (6, 12), "A": (2, 40), "C": (3, 15), "E": (4, 7)}


@pytest.fixture(scope="module")
def survey(spark):
    rows, rid = [], 0
    for zone, (ap, n) in SIZES.items():
        for i in range(n):
            rid += 1
            rows.append((rid, zone, f"ap{ap}", [2, 5, 6][i % 3], 20.0 + ap * 10 + (i % 5),
                         "outside" if zone in ("1", "6") else "inside"))
    return spark.createDataFrame(rows, "reading_id BIGINT, zone STRING, ap_name STRING, band INT, rssi DOUBLE, "
                                       "side STRING").cache()


def counts(df):
    return {r.zone: r["count"] for r in df.groupBy("zone").count().collect()}


def test_a_changed_survey_gets_its_own_bundle(spark, survey):
    bundle = model_bundle(spark, "/data", survey)
    assert bundle == model_bundle(spark, "/data", survey.repartition(3))
    assert bundle != model_bundle(spark, "/data", survey.withColumn("rssi", F.col("rssi") + (F.col("reading_id") == 1).cast("int")))
