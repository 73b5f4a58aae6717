"""Location and reverse-geocode jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.plans import sqltext as Q
from adsight.operators import geo as G
from adsight.operators.nearest import nearest_cells
from adsight.sources.sinks import read_current, write_version
from adsight.sources.tables import load_events, read_table
from adsight.session import cut_lineage, scratch_path


def geo_bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.with_in_box(load_events(spark, data_dir).select("sessionid", "long", "lat")).select("sessionid", "in_box")


def geo_cell_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.located_events(load_events(spark, data_dir).select("sessionid", "long", "lat")).select(
        "sessionid", "geohash")


def business_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    located = G.located_events(load_events(spark, data_dir).select("sessionid", "long", "lat"))
    return G.attach_areas(located, read_table(spark, data_dir, "area_cache")).select("sessionid", "geohash", "areas")


def area_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.area_cache_misses(load_events(spark, data_dir), read_table(spark, data_dir, "area_cache"))


def business_area_backfill(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Resolve missing cells from the responses and store the merged cache as a new version."""
    root = store_root or scratch_path(spark, "area_cache")
    cache = read_current(spark, root)
    if cache is None:
        cache = read_table(spark, data_dir, "area_cache")
    merged = G.business_area_backfill(load_events(spark, data_dir), cache, read_table(spark, data_dir, "geo_responses"))
    return spark.read.parquet(write_version(merged, root))


def geocode_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geocode_validate(read_table(spark, data_dir, "geo_responses"))


def business_area_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.business_area_extract(read_table(spark, data_dir, "geo_responses"))


def poi_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.poi_flatten(read_table(spark, data_dir, "geo_responses"))


def poi_first_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.poi_first_area_report(read_table(spark, data_dir, "geo_responses"))


def poi_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.poi_type_report(read_table(spark, data_dir, "geo_responses"))


def area_nearest_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of events that the area cache lacks, with the areas of the nearest cached cell that has any."""
    cached = read_table(spark, data_dir, "area_cache").where(F.size("areas") > 0)
    found = nearest_cells(cut_lineage(area_cache_misses(spark, data_dir)), cached)
    return (found.join(cached.select(F.col("geohash").alias("nearest_geohash"), "areas"), "nearest_geohash")
            .select("geohash", "nearest_geohash", "distance_m", "areas"))


# Reference SQL (DuckDB, over views named like the tables) that the tests compare the jobs with.

GEO_BBOX_FILTER_SQL = f"SELECT sessionid, coalesce({Q.IN_BOX}, false) AS in_box FROM ad_events"

GEO_CELL_ASSIGN_SQL = f"SELECT sessionid, {Q.geohash()} AS geohash FROM ad_events WHERE {Q.IN_BOX}"

BUSINESS_AREA_LOOKUP_SQL = f"""
SELECT e.sessionid, e.geohash, c.areas FROM ({GEO_CELL_ASSIGN_SQL}) e LEFT JOIN area_cache c ON c.geohash = e.geohash"""

AREA_CACHE_MISSES_SQL = f"""
SELECT geohash, arg_min(lon, (lon, lat)) AS long, arg_min(lat, (lon, lat)) AS lat, CAST(count(*) AS BIGINT) AS events
FROM (SELECT {Q.LON} AS lon, {Q.LAT} AS lat, {Q.geohash()} AS geohash FROM ad_events WHERE {Q.IN_BOX})
WHERE geohash NOT IN (SELECT geohash FROM area_cache) GROUP BY geohash"""

# Responses parsed in SQL: `j` is the text when it is one JSON object, else null;
# the flags restate the usability rules independently of the DataFrame parser.
_AREAS_PATH = "'$.regeocode.addressComponent.businessAreas'"
_POIS_PATH = "'$.regeocode.pois'"
_PARSED_RESPONSES = f"""(
SELECT geohash, response, fetched_at, j, j IS NOT NULL AS is_json,
  coalesce(regexp_matches(json_extract_string(j, '$.status'), '^[+-]?[0-9]+$')
           AND try_cast(json_extract_string(j, '$.status') AS BIGINT) <> 0, false)
  AND coalesce(json_type(j, '$.regeocode') = 'OBJECT' AND len(json_keys(j, '$.regeocode')) > 0, false) AS ok,
  coalesce(json_type(j, {_AREAS_PATH}) = 'ARRAY' AND json_array_length(j, {_AREAS_PATH}) > 0, false) AS has_areas,
  coalesce(json_type(j, {_POIS_PATH}) = 'ARRAY' AND json_array_length(j, {_POIS_PATH}) > 0, false) AS has_pois
FROM (SELECT *, CASE WHEN json_valid(response) AND json_type(response) = 'OBJECT' THEN response END AS j
      FROM geo_responses))"""

_AREA_NAMES = (f"list_transform(list_filter(coalesce(json_extract(j, '$.regeocode.addressComponent.businessAreas[*]'), []),"
               " lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.name') <> 'NULL', false)),"
               " lambda x: json_extract_string(x, '$.name'))")


def _json_text(x: str, field: str) -> str:
    """A field as text: strings as they are, other values as compact JSON, null when missing."""
    return (f"CASE json_type({x}, '$.{field}') WHEN 'VARCHAR' THEN json_extract_string({x}, '$.{field}') "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({x}, '$.{field}') AS VARCHAR) END")


GEOCODE_VALIDATE_SQL = f"""
SELECT geohash, fetched_at, is_json, ok AND has_areas AS valid_areas, ok AND has_pois AS valid_pois
FROM {_PARSED_RESPONSES}"""

BUSINESS_AREA_EXTRACT_SQL = f"""
SELECT geohash, fetched_at, CASE WHEN ok AND has_areas THEN {_AREA_NAMES} ELSE [] END AS areas
FROM {_PARSED_RESPONSES}"""

POI_FLATTEN_SQL = f"""
SELECT geohash, fetched_at, CAST(i - 1 AS INTEGER) AS pos, {_json_text('p[i]', 'businessarea')} AS businessarea,
  {_json_text('p[i]', 'type')} AS type
FROM (SELECT geohash, fetched_at, p, unnest(range(1, len(p) + 1)) AS i
      FROM (SELECT geohash, fetched_at, json_extract(j, '$.regeocode.pois[*]') AS p
            FROM {_PARSED_RESPONSES} WHERE ok AND has_pois))
WHERE json_type(p[i]) = 'OBJECT'"""

POI_FIRST_AREA_REPORT_SQL = f"""
SELECT area, n FROM (
  SELECT {_json_text('objs[1]', 'businessarea')} AS area, CAST(len(objs) AS BIGINT) AS n
  FROM (SELECT list_filter(json_extract(j, '$.regeocode.pois[*]'), lambda x: json_type(x) = 'OBJECT') AS objs
        FROM {_PARSED_RESPONSES} WHERE ok AND has_pois)
  WHERE len(objs) > 0)
WHERE area IS NOT NULL AND NOT contains(area, '[]')"""

POI_TYPE_REPORT_SQL = f"""
SELECT 'BUSS:' || t AS tag, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(type, ';')) AS t FROM ({POI_FLATTEN_SQL}) WHERE type IS NOT NULL)
WHERE t <> '' GROUP BY 1"""

BUSINESS_AREA_BACKFILL_SQL = f"""
WITH misses AS (SELECT DISTINCT geohash FROM ({GEO_CELL_ASSIGN_SQL})
                WHERE geohash NOT IN (SELECT geohash FROM area_cache)),
best AS (SELECT geohash, j, row_number() OVER (PARTITION BY geohash ORDER BY fetched_at, response) AS rn
         FROM {_PARSED_RESPONSES} WHERE ok AND geohash IN (SELECT geohash FROM misses))
SELECT geohash, areas FROM area_cache
UNION ALL
SELECT geohash, {_AREA_NAMES} AS areas FROM best WHERE rn = 1"""

# Cell midpoints bit by bit; a character's odd and even bits belong to longitude and latitude in turn.
_BITS = "[(instr('0123456789bcdefghjkmnpqrstuvwxyz', geohash[i // 5 + 1]) - 1 >> (4 - i % 5)) & 1 FOR i IN range(40)]"
_MIDPOINTS = f"""SELECT *, (list_sum([bits[2 * i + 1] << (19 - i) FOR i IN range(20)]) + 0.5) / 1048576 * 360 - 180 AS lon,
  (list_sum([bits[2 * i + 2] << (19 - i) FOR i IN range(20)]) + 0.5) / 1048576 * 180 - 90 AS lat FROM (SELECT *, {_BITS} AS bits FROM """

AREA_NEAREST_FILL_SQL = f"""
WITH missing AS ({_MIDPOINTS} (SELECT geohash FROM ({AREA_CACHE_MISSES_SQL})))),
sources AS ({_MIDPOINTS} area_cache WHERE len(areas) > 0 AND regexp_full_match(geohash, '[0-9b-hjkmnp-z]{{8}}'))),
pairs AS (SELECT m.geohash, s.geohash AS nearest_geohash, s.areas, 2 * 6371000 * asin(sqrt(pow(sin(radians(m.lat - s.lat) / 2), 2)
            + cos(radians(m.lat)) * cos(radians(s.lat)) * pow(sin(radians(m.lon - s.lon) / 2), 2))) AS distance_m FROM missing m, sources s),
least AS (SELECT geohash, min(distance_m) AS least FROM pairs GROUP BY geohash)
SELECT p.geohash, min(nearest_geohash) AS nearest_geohash, arg_min(distance_m, nearest_geohash) AS distance_m, arg_min(areas, nearest_geohash) AS areas
FROM pairs p JOIN least l ON l.geohash = p.geohash AND p.distance_m <= l.least + 0.001 GROUP BY p.geohash"""
