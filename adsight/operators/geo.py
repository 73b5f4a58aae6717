"""Located events, geohash cells and the business-area cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions import geocode as G
from adsight.functions.geohash import in_china_box, parse_coordinate, with_geohash
from adsight.operators.lookup import lookup_key, spread_key


def with_in_box(events: DataFrame) -> DataFrame:
    return events.withColumn("in_box", in_china_box(F.col("long"), F.col("lat")))


def located_events(events: DataFrame) -> DataFrame:
    """Events inside the box, with parsed coordinates `lon`, `lat_d` and their `geohash` cell."""
    lon, lat = parse_coordinate(F.col("long")), parse_coordinate(F.col("lat"))
    located = (events.where(in_china_box(F.col("long"), F.col("lat")))
               .withColumn("lon_d", lon).withColumn("lat_d", lat))
    return with_geohash(located, F.col("lon_d"), F.col("lat_d"))


def with_cell(events: DataFrame) -> DataFrame:
    """Add `geohash`: the event's cell when it is inside the box, else null."""
    lon, lat = parse_coordinate(F.col("long")), parse_coordinate(F.col("lat"))
    return with_geohash(events, lon, lat, when=in_china_box(F.col("long"), F.col("lat")))


def attach_areas(located: DataFrame, area_cache: DataFrame) -> DataFrame:
    """Add `areas`: the cached array of the event's cell, or null when not cached.

    Events without a cell never match.
    """
    cache = area_cache.select(lookup_key(F.col("geohash")).alias("_cell"), "areas")
    return (located.withColumn("_lookup", spread_key(F.col("geohash"), F.col("geohash").isNotNull()))
            .join(cache, F.col("_lookup") == F.col("_cell"), "left").drop("_lookup", "_cell"))


def area_cache_misses(events: DataFrame, area_cache: DataFrame) -> DataFrame:
    """Cells of located events absent from the cache, with the smallest (long, lat) point and event count.

    Events are reduced to one row per cell (partial aggregation) before the
    anti-join with the cache.
    """
    cells = (located_events(events.select("long", "lat"))
             .groupBy("geohash")
             .agg(F.min(F.struct(F.col("lon_d").alias("long"), F.col("lat_d").alias("lat"))).alias("pt"),
                  F.count(F.lit(1)).alias("events")))
    missing = cells.join(area_cache.select("geohash"), "geohash", "left_anti")
    return missing.select("geohash", F.col("pt.long").alias("long"), F.col("pt.lat").alias("lat"), "events")


def resolve_cells(cells: DataFrame, responses: DataFrame) -> DataFrame:
    """Areas of each cell from its earliest usable response (ties: smallest text).

    A usable response is a JSON object with a non-zero status and a non-empty
    regeocode object; it may list no areas, which is cached as an empty array.
    Cells without a usable response are left out, so failures are retried later.
    """
    parsed = (responses.join(cells.select("geohash"), "geohash", "left_semi")
              .withColumn("p", G.parse_response(F.col("response")))
              .where(G.response_ok(F.col("p"))))
    best = parsed.groupBy("geohash").agg(
        F.min_by(F.col("response"), F.struct("fetched_at", "response")).alias("response"))
    return best.select("geohash", G.area_names(G.parse_response(F.col("response")).getField("areas")).alias("areas"))


def business_area_backfill(events: DataFrame, area_cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The cache plus one row per missing cell resolved from the supplied responses."""
    misses = area_cache_misses(events, area_cache)
    resolved = resolve_cells(misses, responses)
    return area_cache.select("geohash", "areas").unionByName(resolved)


def geocode_validate(responses: DataFrame) -> DataFrame:
    p = G.parse_response(F.col("response"))
    return responses.select("geohash", "fetched_at", p.alias("p")).select(
        "geohash", "fetched_at",
        F.col("p.is_json").alias("is_json"),
        G.valid_for_areas(F.col("p")).alias("valid_areas"),
        G.valid_for_pois(F.col("p")).alias("valid_pois"))


def business_area_extract(responses: DataFrame) -> DataFrame:
    """Area names of each response valid for areas; other responses get an empty array."""
    p = F.col("p")
    return responses.select("geohash", "fetched_at", G.parse_response(F.col("response")).alias("p")).select(
        "geohash", "fetched_at",
        F.when(G.valid_for_areas(p), G.area_names(p.getField("areas")))
        .otherwise(F.array().cast("array<string>")).alias("areas"))


def _object_pois(responses: DataFrame) -> DataFrame:
    """(geohash, fetched_at, pos, elem): the JSON text of every POI that is an object, in responses valid for POIs."""
    p = F.col("p")
    valid = (responses.select("geohash", "fetched_at", G.parse_response(F.col("response")).alias("p"))
             .where(G.valid_for_pois(p)))
    return (valid.select("geohash", "fetched_at", F.posexplode(p.getField("pois")).alias("pos", "elem"))
            .where(G.is_json_object(F.col("elem"))))


def poi_flatten(responses: DataFrame) -> DataFrame:
    """One row per JSON-object POI of responses valid for POIs, with its position in the array."""
    poi = F.from_json(F.col("elem"), "businessarea string, type string")
    return _object_pois(responses).select("geohash", "fetched_at", F.col("pos").cast("int").alias("pos"),
                                          poi.getField("businessarea").alias("businessarea"), poi.getField("type").alias("type"))


def poi_first_area_report(responses: DataFrame) -> DataFrame:
    """Per valid response: the first object POI's area and the number of object POIs.

    No sum across responses; rows whose area is missing or contains '[]' are dropped.
    """
    p = F.col("p")
    objs = G.object_elements(p.getField("pois"))
    rows = (responses.select(G.parse_response(F.col("response")).alias("p"))
            .where(G.valid_for_pois(p))
            .select(F.get(objs, 0).alias("first"), F.size(objs).cast("long").alias("n"))
            .where(F.col("n") > 0)
            .select(F.from_json(F.col("first"), "businessarea string").getField("businessarea").alias("area"), "n"))
    return rows.where(F.col("area").isNotNull() & ~F.col("area").contains("[]"))


def poi_type_report(responses: DataFrame) -> DataFrame:
    """Occurrences of 'BUSS:' + each non-empty ';'-separated token of POI types that are strings."""
    pois = (_object_pois(responses).where(G.json_type(F.col("elem"), "$.type") == "STRING")
            .select(F.from_json("elem", "type string")["type"].alias("type")))
    tokens = pois.select(F.explode(F.split(F.col("type"), ";", -1)).alias("t")).where(F.col("t") != "")
    return tokens.groupBy(F.concat(F.lit("BUSS:"), F.col("t")).alias("tag")).agg(F.count(F.lit(1)).alias("n"))
