"""Graph tables: vertex set, component labels and component listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.operators.components import connected_components


def graph_vertex_set(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex row plus edge endpoints without a row (null attributes)."""
    endpoints = (edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
                 .distinct())
    missing = endpoints.join(vertices.select("id"), "id", "left_anti")
    return vertices.select("id", "name", "age").unionByName(
        missing.select("id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("age")))


def graph_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(vertices.select("id"), edges.select("src", "dst"))


def graph_component_listing(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per component with its members (id, name, age) sorted by id."""
    labels = graph_components(vertices, edges)
    full = graph_vertex_set(vertices, edges).join(labels, "id")
    return full.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("id", "name", "age"))).alias("members"))
