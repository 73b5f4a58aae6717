"""With no side table small enough to broadcast, shuffle joins give the same results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adsight.operators.dimensions import app_name_resolve
from adsight.plans import geo, profiles, reports
from adsight.schema import OTHER
from tests.helpers import spark_rows

JOBS = [reports.app_kpi_report, reports.app_name_resolve, profiles.device_profile_build,
        profiles.event_tags_person, geo.business_area_lookup, geo.area_cache_misses]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_shuffle_path_matches_broadcast_path(spark, sf001, job):
    expected = spark_rows(job(spark, sf001))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, sf001)
        assert spark_rows(df) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_without_a_lookup_are_spread(spark):
    # 2,000 events from 40 input partitions, of which every tenth needs the dictionary.
    events = spark.range(0, 2000, 1, 40).select(F.concat(F.lit("a"), F.col("id") % 50).alias("appid"),
                                                F.when(F.col("id") % 10 == 0, OTHER).otherwise("named").alias("appname"))
    names = spark.createDataFrame([(f"a{i}", f"name {i}") for i in range(50)], "appid string, app_name string")
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for key, value in off.items():
        spark.conf.set(key, value)
    try:
        rows = app_name_resolve(events, names).select("appid", "appname", "app_name", F.spark_partition_id().alias("task")).collect()
    finally:
        for key in off:
            spark.conf.unset(key)
    assert all(r.app_name == (f"name {r.appid[1:]}" if r.appname == OTHER else "named") for r in rows) and len(rows) == 2000
    assert max(Counter(r.task for r in rows).values()) < 800
