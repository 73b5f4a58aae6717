"""Bounding box, geohash cells, the area cache and irregular geocode JSON."""

import datetime

from pyspark.sql import functions as F

from adsight.functions.geocode import is_json_object
from adsight.functions.geohash import in_china_box, with_geohash
from adsight.operators import geo as G

# Invented reverse-geocode responses covering odd shapes: string and numeric
# status, empty arrays and numbers inside arrays, a failed status and broken JSON.
RESPONSES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]},'
    '"pois":[{"businessarea":"A","type":"x;y"},{"businessarea":[],"type":"x"}]}}',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]},"pois":[{"businessarea":[],"type":"x"}]}}',
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[],{"name":"C"}]},'
    '"pois":[7,{"businessarea":"A","type":"z"}]}}',
    '{"status":"0"}',
    '{bad',
]


def responses(spark):
    t = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame([(f"cell{i}", r, t) for i, r in enumerate(RESPONSES)],
                                 "geohash string, response string, fetched_at timestamp_ntz")


def test_geohash_vectors(spark):
    pts = [(39.9, 116.4, "wx4fbxxf"), (3.0, 73.0, "t8ecj4hu"), (54.0, 135.0, "z1850n2h"), (45.0, 90.0, "y0000000"),
           (57.64911, 10.40744, "u4pruydq")]
    df = spark.createDataFrame([(lat, lon) for lat, lon, _ in pts], "lat double, lon double")
    got = [r.geohash for r in with_geohash(df, F.col("lon"), F.col("lat")).collect()]
    assert got == [p[2] for p in pts]


def test_bbox_text_vectors(spark):
    pts = [("116.4", "39.9", True), ("73", "3", True), ("135", "54", True), ("", "39", False), ("0", "0", False),
           ("abc", "39", False), (None, None, False), (" 116.4 ", "39.9", True), ("NaN", "39", False),
           ("10.4", "57.6", False), ("1.164e2", "39.9", True)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "long string, lat string")
    assert [r[0] for r in df.select(in_china_box(F.col("long"), F.col("lat"))).collect()] == [p[2] for p in pts]


def test_response_vectors(spark):
    r = responses(spark)
    areas = {x.geohash: x.areas for x in G.business_area_extract(r).collect()}
    assert areas == {"cell0": ["A", "B"], "cell1": [], "cell2": ["C"], "cell3": [], "cell4": []}
    v = {x.geohash: (x.is_json, x.valid_areas, x.valid_pois) for x in G.geocode_validate(r).collect()}
    assert v["cell4"] == (False, False, False) and v["cell3"] == (True, False, False)
    assert v["cell1"] == (True, True, True)
    assert sorted(tuple(x) for x in G.poi_first_area_report(r).collect()) == [("A", 1), ("A", 2)]
    assert sorted(tuple(x) for x in G.poi_type_report(r).collect()) == [("BUSS:x", 3), ("BUSS:y", 1), ("BUSS:z", 1)]
    pois = sorted((x.geohash, x.pos, x.businessarea, x.type) for x in G.poi_flatten(r).collect())
    assert pois == [("cell0", 0, "A", "x;y"), ("cell0", 1, "[]", "x"), ("cell1", 0, "[]", "x"), ("cell2", 1, "A", "z")]


def test_text_after_an_object_is_no_json_object(spark):
    texts = {'{"a":1}': True, ' {} \n': True, '{"a":1}]': False, '{"a":1}] x': False, '{"a":1}}': False, '{"a":1} {"b":2}': False, '[{"a":1}]': False, '7': False, '"{}"': False, '': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_backfill_uses_earliest_usable_response(spark):
    ev = spark.createDataFrame([("116.4", "39.9"), ("116.4", "39.9"), ("73", "3"), ("135", "54")],
                               "long string, lat string")
    cache = spark.createDataFrame([("z1850n2h", ["Old"])], "geohash string, areas array<string>")
    misses = sorted(tuple(r) for r in G.area_cache_misses(ev, cache).collect())
    assert misses == [("t8ecj4hu", 73.0, 3.0, 1), ("wx4fbxxf", 116.4, 39.9, 2)]
    t1, t2 = datetime.datetime(2026, 3, 1), datetime.datetime(2026, 3, 2)
    resp = spark.createDataFrame([
        ("wx4fbxxf", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Late"}]}}}', t2),
        ("wx4fbxxf", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"a,b"}]}}}', t1),
        ("wx4fbxxf", '{"status":"0"}', datetime.datetime(2026, 2, 1)),
        ("t8ecj4hu", '{"status":"0","regeocode":{"x":1}}', t1),
    ], "geohash string, response string, fetched_at timestamp_ntz")
    merged = sorted(tuple(r) for r in G.business_area_backfill(ev, cache, resp).collect())
    assert merged == [("wx4fbxxf", ["a,b"]), ("z1850n2h", ["Old"])]


def test_type_tokens_and_empty_successes(spark):
    t = datetime.datetime(2026, 3, 1)
    # Invented responses: a POI without type, empty type tokens, and an empty area list.
    r = spark.createDataFrame([
        ("c1", '{"status":"1","regeocode":{"pois":[{"businessarea":"A"},{"type":"a;;b;"},{"type":""}]}}', t),
        ("c2", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[]},"pois":[]}}', t),
    ], "geohash string, response string, fetched_at timestamp_ntz")
    assert sorted(tuple(x) for x in G.poi_type_report(r).collect()) == [("BUSS:a", 1), ("BUSS:b", 1)]
    cells = spark.createDataFrame([("c2",), ("c3",)], "geohash string")
    resolved = sorted(tuple(x) for x in G.resolve_cells(cells, r).collect())
    assert resolved == [("c2", [])]


def test_odd_responses_are_not_valid(spark):
    # Made-up responses: text after the object, strings that hold JSON, and POI types that are no strings.
    good = '{"status":1,"regeocode":{"pois":[{"type":"a;b"},{"type":5},{"type":["q"]},"{\\"type\\":\\"c\\"}"]}}'
    odd = [good + " x", '{"status":1,"regeocode":"{\\"pois\\":[{\\"type\\":\\"d\\"}]}"}', '{"status":1,"regeocode":{"pois":"[{}]"}}']
    rows = spark.createDataFrame([("g", r, None) for r in [good, *odd]], "geohash string, response string, fetched_at timestamp_ntz")
    assert sorted(tuple(r) for r in G.poi_type_report(rows).collect()) == [("BUSS:a", 1), ("BUSS:b", 1)]
    assert G.poi_flatten(rows).count() == 3
