"""Device sessions, whatever the batches and the order in which records arrive."""

import random
from datetime import datetime, timedelta

from adsight.operators.sessions import merge_sessions, session_pieces
from adsight.schema import EVENT_SCHEMA

SCHEMA = "timestamp timestamp_ntz, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in EVENT_SCHEMA)


def events(spark, rows):
    """(minutes, imei, clicked) rows as events, made up for the test."""
    row = lambda m, imei, click: {"imei": imei, "requestmode": 3 if click else 2, "iseffective": 1}
    return spark.createDataFrame([(datetime(2026, 3, 1) + timedelta(minutes=m), *[row(m, i, c).get(f.name) for f in EVENT_SCHEMA]) for m, i, c in rows], SCHEMA)


def plain(rows, gap):
    out = []
    for device in {i for _, i, _ in rows if i.strip()}:
        current = None
        for m, _, click in sorted(r for r in rows if r[1] == device):
            if current is None or m - current[2] > gap:
                current = [f"IM: {device}", m, m, 0, 0]
                out.append(current)
            current[2], current[3], current[4] = m, current[3] + 1, current[4] + click
    return sorted(map(tuple, out))


def found(df):
    minutes = lambda t: (t - datetime(2026, 3, 1)).total_seconds() / 60
    return sorted((r.user_id, minutes(r.started_at), minutes(r.ended_at), r.events, r.clicks) for r in df.collect())


def test_sessions_do_not_depend_on_batches(spark):
    rng = random.Random(4)
    rows = [(rng.choice([rng.randrange(3000), rng.randrange(0, 3000, 30)]), rng.choice(["a", "b", "0", "0", " "]), rng.random() < .3) for _ in range(400)]
    want = plain(rows, 30)
    assert found(merge_sessions(session_pieces(events(spark, rows), 1800), 1800)) == want
    pieces = [session_pieces(events(spark, rows[i::5]), 1800) for i in range(5)]
    assert found(merge_sessions(pieces[3].union(pieces[0]).union(pieces[4]).union(pieces[1]).union(pieces[2]), 1800)) == want


def test_a_late_event_joins_two_sessions_and_the_gap_itself_does_not_part_them(spark):
    rows = [(0, "a", 0), (60, "a", 1), (60, "b", 0), (91, "b", 0)]
    sessions = lambda rows: [r[1:] for r in found(merge_sessions(session_pieces(events(spark, rows), 1800), 1800))]
    assert sessions(rows) == [(0, 0, 1, 0), (60, 60, 1, 1), (60, 60, 1, 0), (91, 91, 1, 0)]
    assert sessions([*rows, (30, "a", 0)]) == [(0, 60, 3, 1), (60, 60, 1, 0), (91, 91, 1, 0)]
