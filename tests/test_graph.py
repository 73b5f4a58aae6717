"""Connected components: the demo graph, edge cases, long chains and a union-find check."""

import random

from adsight.operators.components import connected_components
from adsight.operators.graph import graph_component_listing, graph_vertex_set

DEMO_EDGES = [(3, 70), (4, 70), (70, 71), (71, 12), (8, 90), (15, 90)]


def union_find(n_ids, edges):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def labels(spark, vertices, edges, kind="bigint"):
    v = spark.createDataFrame([(x,) for x in vertices], f"id {kind}")
    e = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r.id: r.component for r in connected_components(v, e).collect()}


def test_demo_graph(spark):
    v = spark.createDataFrame([(i, f"n{i}", 20 + i) for i in (3, 4, 8, 12, 15, 30, 70, 71, 90)],
                              "id bigint, name string, age int")
    e = spark.createDataFrame([(a, b, 0) for a, b in DEMO_EDGES], "src bigint, dst bigint, attr int")
    listing = {r.component: [m.id for m in r.members] for r in graph_component_listing(v, e).collect()}
    assert listing == {3: [3, 4, 12, 70, 71], 8: [8, 15, 90], 30: [30]}


def test_edge_cases(spark):
    assert labels(spark, [], []) == {}
    assert labels(spark, [3], [(4, 4)]) == {3: 3, 4: 4}
    assert labels(spark, [], [(5, 6), (6, 7), (7, 5), (6, 5)]) == {5: 5, 6: 5, 7: 5}
    v = spark.createDataFrame([(1, "a", 1)], "id bigint, name string, age int")
    e = spark.createDataFrame([(1, 2, 0)], "src bigint, dst bigint, attr int")
    assert sorted(tuple(r) for r in graph_vertex_set(v, e).collect()) == [(1, "a", 1), (2, None, None)]


def test_long_chain(spark):
    n = 1000
    order = list(range(n))
    random.Random(7).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(n - 1)]
    got = labels(spark, [], edges)
    assert len(got) == n and set(got.values()) == {0}


def test_ids_compare_as_text(spark):
    # 'IM: Aa' and 'IM: BB' share a 32-bit string hash; they must stay apart.
    got = labels(spark, ["IM: Aa", "IM: BB"], [("IM: Aa", "MC: 1"), ("IM: BB", "MC: 2")], kind="string")
    assert got == {"IM: Aa": "IM: Aa", "MC: 1": "IM: Aa", "IM: BB": "IM: BB", "MC: 2": "IM: BB"}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(11)
    for _ in range(3):
        n = rng.randint(20, 120)
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(0, n))]
        hub = rng.randrange(n)
        edges += [(hub, rng.randrange(n)) for _ in range(n // 5)]
        assert labels(spark, list(range(n)), edges) == union_find(range(n), edges)
