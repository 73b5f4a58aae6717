"""The prefix trie against a dictionary of all openings."""

from hashlib import sha256

import numpy as np

from adsight.llm import prefix_trie
from adsight.llm.prefix_trie import PerfectSlots, prefix_nodes

# Chat turns made up for the test.
TURNS = [
    *[(c, 0, "user", "hi") for c in range(1, 60)], *[(c, 1, "bot", "hello" if c % 3 else "héllo") for c in range(1, 60)],
    *[(c, 2, "user", f"question {c % 7}") for c in range(1, 60, 2)], *[(7, t, "bot", f"step {t}") for t in range(3, 400)], *[(9, t, "bot", f"step {t}") for t in range(3, 300)],
    (70, None, None, None), (71, None, "", ""), (72, 0, "", ""), (72, 0, "", ""), (73, 5, "user", "b"), (73, 5, "user", "a"), (74, 1, "user", "a"), (74, 2, "user", "b"),
    (75, 0, "user", "long " * 100_000), (76, 0, "user", "long " * 100_000), (77, 0, "us", "erhi"), (None, 0, "user", "hi"),
]


def plain(turns, more=()):
    paths = {c: [] for c in more}
    for conv, turn, role, text in turns:
        if conv is not None:
            paths.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(ts)) for c, ts in paths.items()}
    members, children = {}, {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
    for node in members:
        children.setdefault(node[:-1], []).append(node) if node else None
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n], saved[n], sha256(ends(n).encode()).hexdigest())
                   for n, m in members.items()), key=str)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, shard string")


def test_nodes_equal_a_plain_search(spark, monkeypatch):
    assert sorted(map(tuple, prefix_nodes(table(spark, TURNS)).collect()), key=str) == plain(TURNS)
    monkeypatch.setattr(prefix_trie, "LISTED", 4)
    ids = spark.createDataFrame([(i,) for i in (1, 500, 501, 501, None)], "conv_id long")
    assert sorted(map(tuple, prefix_nodes(table(spark, TURNS), ids).collect()), key=str) == plain(TURNS, [500, 501])


def test_empty_tables(spark):
    assert prefix_nodes(table(spark, [])).collect() == []
    ids = spark.createDataFrame([(4,)], "conv_id long")
    assert [tuple(r)[:7] for r in prefix_nodes(table(spark, []), ids).collect()] == [(4, 0, None, 1, 0, 1, 0)]


def test_slots_are_minimal_and_verified():
    a, b = np.random.default_rng(2).integers(-2 ** 62, 2 ** 62, (2, 10_000))
    slots = PerfectSlots(a, b)
    assert sorted(slots.of(a, b).tolist()) == list(range(10_000))
    assert (slots.of(a, b + 1) == -1).all()
