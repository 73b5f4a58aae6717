"""Bridge IDs against taking every ID out in turn, on random events made up for the test and on whole tables."""

import os
import random

import pytest

from adsight.functions.ids import all_user_ids
from adsight.operators.bridges import bridge_ids
from adsight.plans import profiles
from adsight.schema import EVENT_SCHEMA
from adsight.sources.tables import load_events

NAMES = [f.name for f in EVENT_SCHEMA.fields]


def groups(sets, without=None):
    """Sets of IDs that stay together."""
    top = {}
    def root(x):
        while top.setdefault(x, x) != x:
            top[x] = top[top[x]]
            x = top[x]
        return x
    for ids in sets:
        left = [i for i in ids if i != without]
        for i in left:
            top[root(i)] = root(left[0])
    found = {}
    for i in top:
        found.setdefault(root(i), set()).add(i)
    return list(found.values())


def plain(sets):
    out = []
    for person in groups(sets):
        own = [s for s in sets if s[0] in person]
        for x in person:
            parts = groups(own, x)
            if len(parts) > 1:
                out.append((x, min(person), len(parts), len(person) - 1 - max(map(len, parts))))
    return sorted(out)


def test_random_people(spark):
    rng = random.Random(8)
    rows = []
    # Sparse and dense people, a chain, and an ID that many share.
    for block, width, n in [(0, 6, 9), (1, 12, 14), (2, 30, 30), (3, 5, 12), (4, 40, 36)]:
        pick = lambda: f"{block}-{rng.randrange(width)}" if rng.random() < .6 else None
        rows += [dict(imei=pick(), mac=pick(), idfa=pick(), openudid=pick() if rng.random() < .3 else None) for _ in range(n)]
    rows += [dict(imei=f"c{i // 2}", mac=f"c{(i + 1) // 2}") for i in range(24)] + [dict(imei="0", mac=f"m{i}") for i in range(30)] + [dict(imei=" ")]
    events = spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows + rows[:5]], EVENT_SCHEMA)
    sets = [r.ids for r in events.select(all_user_ids().alias("ids")).collect() if r.ids]
    want = plain(sets)
    assert len(want) > 20 and sorted(map(tuple, bridge_ids(events).collect())) == want
    assert bridge_ids(events.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    sets = {tuple(r.ids) for r in load_events(spark, data).select(all_user_ids().alias("ids")).collect() if r.ids}
    assert sorted(map(tuple, profiles.person_bridge_ids(spark, data).collect())) == plain(sets)
