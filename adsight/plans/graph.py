"""People-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsight.operators import graph as GR
from adsight.sources.tables import read_table


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "graph_vertices"), read_table(spark, data_dir, "graph_edges")


def graph_vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.graph_vertex_set(*_graph(spark, data_dir))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.graph_components(*_graph(spark, data_dir))


def graph_component_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.graph_component_listing(*_graph(spark, data_dir))


GRAPH_VERTEX_SET_SQL = """
SELECT id, name, age FROM graph_vertices
UNION ALL
SELECT DISTINCT x AS id, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS INTEGER) AS age
FROM (SELECT src AS x FROM graph_edges UNION SELECT dst FROM graph_edges)
WHERE x NOT IN (SELECT id FROM graph_vertices)"""

# Connected components by reachability closure: each vertex's label is the smallest reachable id.
GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE v AS ({GRAPH_VERTEX_SET_SQL}),
und AS (SELECT src AS a, dst AS b FROM graph_edges UNION SELECT dst, src FROM graph_edges),
reach(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, u.b FROM reach r JOIN und u ON r.b = u.a)
SELECT a AS id, min(b) AS component FROM reach GROUP BY a"""

GRAPH_COMPONENT_LISTING_SQL = f"""
WITH labels AS ({GRAPH_COMPONENTS_SQL}), v AS ({GRAPH_VERTEX_SET_SQL})
SELECT l.component, list({{'id': v.id, 'name': v.name, 'age': v.age}} ORDER BY v.id) AS members
FROM labels l JOIN v ON v.id = l.id GROUP BY l.component"""
