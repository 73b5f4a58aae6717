"""People brought up to date day by day, and erased on request, on rows made up for the test."""

import random

from pyspark.sql import functions as F

from adsight.operators.identity import identity_components, with_all_ids
from adsight.operators.people import ids_to_erase, update_people
from adsight.plans import profiles
from adsight.schema import EVENT_SCHEMA
from adsight.sources.sinks import read_current

NAMES = [f.name for f in EVENT_SCHEMA.fields]


def events(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows], EVENT_SCHEMA)


def test_ten_daily_updates_equal_one_full_run(spark):
    rng = random.Random(5)
    pick = lambda n: str(rng.randrange(n)) if rng.random() < .6 else None
    days = [[dict(imei=pick(60), mac=pick(60), idfa=pick(60)) for _ in range(rng.randrange(8))] for _ in range(9)] + [[]]
    stored = spark.createDataFrame([], "user_id string, person_id string")
    for day in days:
        updated = update_people(stored, events(spark, day)).collect()
        assert all(r.old_person_id is None or r.person_id <= r.old_person_id for r in updated)
        stored = spark.createDataFrame([(r.user_id, r.person_id) for r in updated], "user_id string, person_id string")
    whole = identity_components(events(spark, [row for day in days for row in day]))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, whole.collect()))


def test_erasure_follows_links_but_not_placeholders(spark):
    zero = "000000000000000"
    made = events(spark, [dict(imei="a", mac="b"), dict(mac="b", idfa="c"), dict(imei=zero, idfa="c"), dict(imei=zero, mac="z"), dict(imei=" ")])
    asked = spark.createDataFrame([("IM: a",), (f"IM: {zero}",), ("OD: never seen",), (None,)], "user_id string")
    assert sorted(r.user_id for r in ids_to_erase(made, asked).collect()) == ["ID: c", "IM: a", "MC: b", "OD: never seen"]


def test_new_versions_hold_no_erased_id(spark, sf001, scratch):
    device = spark.read.parquet(f"{sf001}/profile_cells.parquet").where("user_id not like '%000000000'").agg(F.max("user_id")).first()[0]
    spark.createDataFrame([(device,)], "user_id string").write.parquet(f"{scratch}/requests")
    report = profiles.person_data_erase(spark, sf001, f"{scratch}/requests", store_root=f"{scratch}/store").collect()
    erased, gone = {r.user_id for r in report}, {"profile_cells": sum(r.cells for r in report), "profile_days": sum(r.days for r in report)}
    assert device in erased and gone["profile_cells"] > 0
    for name, rows in gone.items():
        left = read_current(spark, f"{scratch}/store/{name}")
        assert left.count() == spark.read.parquet(f"{sf001}/{name}.parquet").count() - rows
        assert not left.where(F.col("user_id").isin(*erased)).count()
    kept = with_all_ids(read_current(spark, f"{scratch}/store/ad_events"))
    assert not kept.where(F.arrays_overlap("ids", F.array(*map(F.lit, erased)))).count()
