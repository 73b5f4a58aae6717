"""Connected components with alternating large-star and small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Edges are kept canonical as (lo, hi) with lo < hi.  Each round is a handful
of aggregations and joins over the edge table, so the work spreads over the
cluster; no vertex's neighbour list is gathered in one place (minimums are
partial aggregates, checkpointed before their joins so that adaptive execution
splits a hub's partition).  The number of rounds grows with the logarithm of the
component diameter, so long chains finish in few rounds.

The loop stops when the edges form a star forest (every `hi` has exactly one
edge and no `lo` is also a `hi`), which is exactly the fixed point of the two
steps.  Every round's edges are stored in the shared checkpoint folder,
which cuts lineage and lets a lost executor recompute only one round.

String vertex ids are first numbered in sorted order, so the rounds shuffle
longs and the smallest number is still the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.session import cut_lineage, stored, unbroadcast

DEFAULT_MAX_ROUNDS = 64


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as (lo, hi) with lo < hi; self-loops and repeats removed."""
    return (edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
            .where(F.col("lo") != F.col("hi")).distinct())


def _smaller_min(e: DataFrame) -> DataFrame:
    """(node, m): the smallest neighbour of each node that has a smaller neighbour.

    Checkpointed: adaptive execution splits a hub's partition only if nothing
    is aggregated between the shuffle and the join.
    """
    return unbroadcast(cut_lineage(e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id of its closed neighbourhood.

    The smallest id around `lo` is `lo` itself unless `lo` has a smaller
    neighbour, so only the per-`hi` minimum is needed.
    """
    mins = _smaller_min(e)
    return (e.join(mins, e["lo"] == mins["node"], "left")
            .select(F.coalesce(F.col("m"), F.col("lo")).alias("lo"), F.col("hi")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    mins = _smaller_min(e)
    linked = e.join(mins, e["hi"] == mins["node"]).select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
    own = mins.select(F.col("m").alias("lo"), F.col("node").alias("hi"))
    return linked.unionByName(own).where(F.col("lo") != F.col("hi")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every `hi` has one edge and no `lo` also appears as a `hi`."""
    roles = (e.select(F.col("lo").alias("node"), F.lit(0).alias("leaf"))
             .unionByName(e.select(F.col("hi").alias("node"), F.lit(1).alias("leaf"))))
    per_node = roles.groupBy("node").agg(F.sum("leaf").alias("leaf_edges"), F.min("leaf").alias("min_role"))
    bad = per_node.where((F.col("leaf_edges") > 1) | ((F.col("leaf_edges") >= 1) & (F.col("min_role") == 0)))
    return bad.isEmpty()


def _label_numbers(vertex_ids: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """(id, component) over a single orderable id column `id` and canonicalised input edges."""
    e = unbroadcast(cut_lineage(edges))
    rounds = 0
    while not _is_star_forest(e):
        if rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        e = unbroadcast(stored(_small_star(unbroadcast(cut_lineage(_large_star(e))))))
        rounds += 1
    leaves = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return unbroadcast(vertex_ids.join(leaves, "id", "left")
                       .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")))


def connected_components(vertices: DataFrame, edges: DataFrame, *, id_col: str = "id",
                         src: str = "src", dst: str = "dst",
                         max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """(id, component) for every vertex id and edge endpoint; component is the smallest reachable id."""
    edges = unbroadcast(cut_lineage(edges.select(src, dst)))
    all_ids = (vertices.select(F.col(id_col).alias("id"))
               .unionByName(edges.select(F.col(src).alias("id")))
               .unionByName(edges.select(F.col(dst).alias("id"))).distinct())
    if isinstance(all_ids.schema["id"].dataType, T.StringType):
        return _components_of_text_ids(all_ids, edges.select(F.col(src).alias("a"), F.col(dst).alias("b")),
                                       max_rounds)
    return _label_numbers(all_ids, _canonical(edges, src, dst), max_rounds)


def _components_of_text_ids(all_ids: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """Number text ids in sorted (binary) order, run the rounds on numbers, map back.

    The numbering comes from a range-partitioned sort: ids are increasing
    within and across partitions, so the smallest number is the smallest id.
    It is checkpointed at once, so recomputation can never renumber.
    """
    numbered = unbroadcast(cut_lineage(all_ids.orderBy("id").withColumn("n", F.monotonically_increasing_id())))
    src = numbered.select(F.col("id").alias("a"), F.col("n").alias("na"))
    dst = numbered.select(F.col("id").alias("b"), F.col("n").alias("nb"))
    num_edges = _canonical(edges.join(src, "a").join(dst, "b"), "na", "nb")
    labels = _label_numbers(numbered.select(F.col("n").alias("id")), num_edges, max_rounds)
    names = numbered.select(F.col("n").alias("component"), F.col("id").alias("component_id"))
    return unbroadcast(numbered.join(labels.withColumnRenamed("id", "n"), "n")
                       .join(names, "component")
                       .select("id", F.col("component_id").alias("component")))
