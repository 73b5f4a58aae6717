"""Person profiles on hand-built events against a brute-force Python version."""

from collections import Counter

from adsight.operators.identity import identity_components, person_members
from adsight.operators.profiles import person_profiles
from adsight.operators.tags import ALL_TAGGERS
from adsight.schema import EVENT_SCHEMA, ID_COLUMNS

NAMES = [f.name for f in EVENT_SCHEMA.fields]

# Made-up events: a shared all-zero placeholder ID, whitespace-only IDs, a repeated row,
# a digest-only device and an event with no usable ID.
EVENTS = [
    dict(sessionid="1", imei="000000000000000", mac="m1", client=1),
    dict(sessionid="2", imei="000000000000000", idfa="x2", client=2),
    dict(sessionid="3", mac="m1", openudid="o3", client=3),
    dict(sessionid="3", mac="m1", openudid="o3", client=3),
    dict(sessionid="4", imeimd5="d4", client=1),
    dict(sessionid="5", mac=" ", idfa="　", client=2),
    dict(sessionid="6", androididsha1="s6", imeimd5="d4", client=4),
    dict(sessionid="7", idfa="x7", client=1),
]


def ids_of(e):
    out = []
    for col, prefix in ID_COLUMNS:
        v = e.get(col)
        if v is not None and v.strip(" \t\n　") != "":
            out.append(f"{prefix}: {v}")
    return out


def brute_force():
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for e in EVENTS:
        ids = ids_of(e)
        for i in ids:
            ra, rb = find(ids[0]), find(i)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    person = {x: find(x) for x in list(parent)}
    os_tag = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
    weights = Counter()
    for e in EVENTS:
        ids = ids_of(e)
        if ids:
            weights[(person[ids[0]], os_tag.get(e.get("client"), "D00010004"))] += 1
    for uid, p in person.items():
        weights[(p, uid)] += 0
    return person, dict(weights)


def test_person_profiles_match_brute_force(spark):
    ev = spark.createDataFrame([tuple(e.get(n) for n in NAMES) for e in EVENTS], EVENT_SCHEMA)
    labels = identity_components(ev)
    person, weights = brute_force()
    assert {r.user_id: r.person_id for r in labels.collect()} == person
    d = spark.createDataFrame([], "appid string, app_name string")
    stop = spark.createDataFrame([], "word string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    got = person_profiles(ev, labels, d, stop, cache, [ALL_TAGGERS["tag_os"]])
    assert {(r.person_id, r.tag): r.weight for r in got.collect()} == weights
    members = {r.person_id: (list(r.members), r.n_events) for r in person_members(ev, labels).collect()}
    placeholder = person["IM: 000000000000000"]
    assert members[placeholder][1] == 4 and "MC: m1" in members[placeholder][0]
