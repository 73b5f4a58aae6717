"""Tag vectors, device profiles, profile strings and cell upserts."""

from pyspark.sql import functions as F

from adsight.operators import profiles as P
from adsight.operators.tags import ALL_TAGGERS, DEVICE_TAGGERS, Tagger, tag_events
from adsight.schema import EVENT_SCHEMA

NAMES = [f.name for f in EVENT_SCHEMA.fields]


def events(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows], EVENT_SCHEMA)


def side(spark):
    d = spark.createDataFrame([("app7", "dict-name")], "appid string, app_name string")
    stop = spark.createDataFrame([("电视剧",), ("TV版",)], "word string")
    return d, stop


def tags_of(spark, rows, names, **kw):
    d, stop = side(spark)
    df = tag_events(events(spark, rows), [ALL_TAGGERS[n] for n in names], ["sessionid"],
                    app_dict=d, stop_words=stop, **kw)
    return sorted(r.tag for r in df.collect())


def test_ad_slot_vectors(spark):
    rows = [dict(sessionid=str(i), adspacetype=t, adspacetypename=n)
            for i, (t, n) in enumerate([(0, " "), (9, "banner"), (10, None), (123, ""), (-1, "x")])]
    assert tags_of(spark, rows, ["tag_ad_slot"]) == ["LC09", "LC10", "LC123", "LNbanner", "LNx"]


def test_keyword_vectors(spark):
    rows = [dict(sessionid="a", keywords="ab|abc|abcdefgh|abcdefghi"),
            dict(sessionid="b", keywords="cars|cars||TV版|电视剧"),
            dict(sessionid="c", keywords="\U0001F600\U0001F601"),
            dict(sessionid="d", keywords=None)]
    # Stop words (TV版, 电视剧) and words outside 3-8 UTF-16 units give nothing; repeats count.
    assert tags_of(spark, rows, ["tag_keywords"]) == sorted(
        ["Kabc", "Kabcdefgh", "Kcars", "Kcars", "K\U0001F600\U0001F601"])


def test_network_carrier_os_channel(spark):
    rows = [dict(sessionid="a", networkmannername="Wifi", ispname="移动", client=1, adplatformproviderid=0),
            dict(sessionid="b", networkmannername=" wifi", ispname="未知", client=None, adplatformproviderid=-5),
            dict(sessionid="c", networkmannername="　", ispname=None, client=7, adplatformproviderid=None)]
    got = tags_of(spark, rows, ["tag_network", "tag_carrier", "tag_os", "tag_channel"])
    assert got == sorted(["D00020001", "D00030001", "D00010001", "D00020005", "D00030004", "D00010004",
                          "CN-5", "D00010004"])


def test_app_names_resolve_generic_only(spark):
    rows = [dict(sessionid="a", appid="app7", appname="其他"), dict(sessionid="b", appid="nope", appname="其他"),
            dict(sessionid="c", appid="app7", appname=""), dict(sessionid="d", appid="app7", appname=None)]
    assert tags_of(spark, rows, ["tag_app"]) == sorted(["APPdict-name", "APP其他", "APP", "APP"])


def test_profile_sums_the_tags_of_all_events_of_a_device(spark):
    # Made-up events: three of one device, one of another, one without an ID.
    rows = [dict(openudid="x1", adspacetype=12, adspacetypename="video", appid="app7", appname="其他", client=2, keywords="cars|travel"),
            dict(openudid="x1", adspacetype=12, adspacetypename="", appid="app7", appname="其他", client=2, keywords="cars"),
            dict(openudid="x1", idfa="y", adspacetype=3, appname="Maps", client=9, networkmannername="4g", ispname="电信", provincename="上海市"),
            dict(idfa="y", client=1, appname="Maps", adplatformproviderid=7), dict(client=1, appname="Maps")]
    d, stop = side(spark)
    found = {}
    for r in P.device_profiles(events(spark, rows), d, stop).collect():
        found.setdefault(r.user_id, {})[r.tag] = r.weight
    assert found == {"OD: x1": {"LC12": 2, "LC03": 1, "LNvideo": 1, "APPdict-name": 2, "APPMaps": 1, "D00010002": 2, "D00010004": 1, "Kcars": 2, "Ktravel": 1,
                                "D00020002": 1, "D00030003": 1, "ZP上海市": 1},
                     "ID: y": {"APPMaps": 1, "D00010001": 1, "CN7": 1}}


def test_primary_id_priority_and_whitespace_only_ids(spark):
    d, stop = side(spark)
    rows = [dict(sessionid="a", idfa="a", openudid="b", client=1), dict(sessionid="b", mac=" ", client=1)]
    prof = P.device_profiles(events(spark, rows), d, stop, [ALL_TAGGERS["tag_os"]]).collect()
    assert [(r.user_id, r.tag, r.weight) for r in prof] == [("OD: b", "D00010001", 1)]


def test_custom_tagger(spark):
    rule = Tagger("title_len", lambda: F.array(F.struct(F.lit("TITLE").alias("tag"),
                                                         F.length("title").cast("long").alias("weight"))),
                  ("title",))
    df = tag_events(events(spark, [dict(sessionid="a", title="abcd")]), DEVICE_TAGGERS[:1] + [rule], ["sessionid"],
                    app_dict=side(spark)[0], stop_words=side(spark)[1])
    assert [(r.tag, r.weight) for r in df.collect()] == [("TITLE", 4)]


def test_serialize_map_and_upsert(spark):
    cells = spark.createDataFrame([("u", "b", 2), ("u", "a", 1), ("v", "IM: 1", 0)], "user_id string, tag string, weight bigint")
    assert sorted(tuple(r) for r in P.profile_serialize(cells).collect()) == [("u", "a:1,b:2"), ("v", "IM: 1:0")]
    assert {r.user_id: r.tags for r in P.profile_map(cells).collect()} == {"u": {"a": 1, "b": 2}, "v": {"IM: 1": 0}}
    fresh = spark.createDataFrame([("u", "a", 5), ("w", "c", 1), (" ", "x", 9)], "user_id string, tag string, weight bigint")
    merged = sorted(tuple(r) for r in P.profile_cell_upsert(cells, fresh).collect())
    assert merged == [("u", "a", 5), ("u", "b", 2), ("v", "IM: 1", 0), ("w", "c", 1)]


def test_device_and_person_weights_agree(spark, sf001):
    """With the same taggers, person profiles carry the device weights plus weight-0 ID tags."""
    from adsight.operators.identity import identity_components
    from adsight.plans.reports import app_dictionary, stop_words
    from adsight.sources.tables import load_events, read_table
    ev = load_events(spark, sf001)
    d, stop, cache = app_dictionary(spark, sf001), stop_words(spark, sf001), read_table(spark, sf001, "area_cache")
    taggers = [ALL_TAGGERS[n] for n in ("tag_ad_slot", "tag_os", "tag_keywords")]
    dev = P.device_profiles(ev, d, stop, taggers).agg(F.sum("weight")).first()[0]
    per = P.person_profiles(ev, identity_components(ev), d, stop, cache, taggers).agg(F.sum("weight")).first()[0]
    assert dev == per and dev > 0


def test_repeated_keyword_in_one_event_sums(spark):
    d, stop = side(spark)
    row = dict(sessionid="a", imei="i1", keywords="cars|cars|TV版")
    prof = P.device_profiles(events(spark, [row]), d, stop, [ALL_TAGGERS["tag_keywords"]]).collect()
    assert [(r.user_id, r.tag, r.weight) for r in prof] == [("IM: i1", "Kcars", 2)]
