"""Audiences, shared IDs, load audits and spend totals on small hand-built rows."""

import os

from pyspark.sql import functions as F

from adsight.functions.text import is_double, is_int
from adsight.operators.audience import advertiser_reach, click_lift, select_audience, shared_ids
from adsight.plans import audience, reports, streams
from adsight.schema import EVENT_SCHEMA, N_FIELDS

NAMES = [f.name for f in EVENT_SCHEMA.fields]


def events(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows], EVENT_SCHEMA)


def test_reach_counts_a_person_once(spark):
    seen, click = dict(requestmode=2, iseffective=1), dict(requestmode=3, iseffective=1)
    made = events(spark, [dict(advertisersid=1, imei="a", **seen), dict(advertisersid=1, mac="b", **seen), dict(advertisersid=1, **seen),
                          dict(advertisersid=1, mac="c", **click), dict(advertisersid=0, **click), dict(advertisersid=2, requestmode=1, iseffective=1)])
    labels = spark.createDataFrame([("IM: a", "p"), ("MC: b", "p"), ("MC: c", "q")], "user_id string, person_id string")
    assert sorted(map(tuple, advertiser_reach(made, labels).collect())) == [(0, 0, 1, 0, 0), (1, 3, 1, 1, 1)]


def test_audience_needs_all_wanted_and_no_barred_tags(spark):
    cells = spark.createDataFrame([("p", "x", 3), ("p", "y", 1), ("p", "IM: 1", 0), ("q", "x", 1), ("r", "IM: 4", 0)], "person_id string, tag string, weight bigint")
    labels = spark.createDataFrame([("IM: 1", "p"), ("IM: 2", "p"), ("IM: 3", "q"), ("IM: 4", "r")], "user_id string, person_id string")
    chosen = lambda all_of, none_of: sorted(r.user_id for r in select_audience(cells, labels, all_of, none_of).collect())
    assert chosen(["x", "x"], []) == ["IM: 1", "IM: 2", "IM: 3"]
    assert chosen(["y", "x"], []) == ["IM: 1", "IM: 2"]
    assert chosen(["x"], ["y"]) == ["IM: 3"]
    assert chosen([], ["IM: 1"]) == ["IM: 3", "IM: 4"]
    assert chosen([], []) == ["IM: 1", "IM: 2", "IM: 3", "IM: 4"]


def test_shared_ids_have_several_partners_of_one_kind(spark):
    made = events(spark, [dict(imei="0", mac="a"), dict(imei="0", mac="b"), dict(imei="0", mac="b"), dict(imei="1", mac="c", idfa="d"), dict(imei=" ")])
    assert [tuple(r) for r in shared_ids(made).collect()] == [("IM: 0", 2, 3)]


def test_shared_ids_count_all_their_events(spark):
    alone, both = dict(mac="m"), dict(imei="i", mac="m")
    made = events(spark, [alone, alone, both, dict(imei="j", mac="m", idfa="x"), dict(mac="m", idfa="y"), dict(idfa="y"), dict(imei="", mac=None), dict(imei="k", idfa="x"), {}])
    # "m" is also seen alone, first and last in its event; "x" and "m" each have two partners of kind IM.
    assert sorted(map(tuple, shared_ids(made).collect())) == [("ID: x", 2, 2), ("MC: m", 2, 5)]
    assert shared_ids(events(spark, [])).collect() == []


def test_shared_ids_read_events_once(spark, sf001):
    found = audience.shared_id_report(spark, sf001)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_click_lift_without_clicks_is_null(spark):
    cells = spark.createDataFrame([("IM: a", "t", 1), ("IM: b", "t", 2), ("IM: a", "u", 1)], "user_id string, tag string, weight bigint")
    quiet = [dict(imei="a", requestmode=1), dict(imei="b", requestmode=3, iseffective=0)]
    assert sorted(map(tuple, click_lift(cells, events(spark, quiet)).collect())) == [("t", 2, 0, None), ("u", 1, 0, None)]
    clicked = [*quiet, dict(imei="a", requestmode=3, iseffective=1)]
    assert sorted(map(tuple, click_lift(cells, events(spark, clicked)).collect())) == [("t", 2, 1, 1.0), ("u", 1, 1, 2.0)]


def test_number_texts(spark):
    texts = ["12", "+7", "-0", " 12", "1e3", "2147483648", "0x10", "0x1p3", "1.5d", ".5", "5.", ".", "NaN", "nan", "-Infinity", "inf", "12\n", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_int(F.col("t")).alias("i"), is_double(F.col("t")).alias("d")).collect()
    assert [r.t for r in rows if r.i] == ["12", "+7", "-0"]
    assert [r.t for r in rows if r.d] == ["12", "+7", "-0", " 12", "1e3", "2147483648", "0x1p3", "1.5d", ".5", "5.", "NaN", "-Infinity", "12\n"]


def test_rejected_lines_are_set_aside(spark, scratch):
    good = ",".join(["s", "x", "", *["1"] * (N_FIELDS - 3)])
    spark.createDataFrame([(good,), ("short,line",), ("",), (None,), ("," * (N_FIELDS - 1),)], "line string").write.parquet(f"{scratch}/bid_log.parquet")
    found = {r.column_name: (r.empty, r.malformed) for r in reports.log_load_audit(spark, scratch, quarantine=f"{scratch}/rejected").collect()}
    assert found["advertisersid"] == (0, 1) and found["adorderid"] == (1, 0) and found["winprice"] == (0, 0)
    assert {r.line for r in spark.read.parquet(f"{scratch}/rejected").collect()} == {"short,line", "", None, "," * (N_FIELDS - 1)}


def test_spend_goes_on_after_a_restart(spark, sf001, scratch):
    rows = lambda root: sorted(map(tuple, streams.stream_advertiser_spend(spark, sf001, state_root=root).collect()))
    first = rows(os.path.join(scratch, "state"))
    assert first and first == rows(os.path.join(scratch, "state"))
