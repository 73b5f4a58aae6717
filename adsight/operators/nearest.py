"""The nearest of many cells, searched in growing squares of tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.geohash import IS_CELL, cell_indexes
from adsight.session import cut_lineage

EARTH_METRES = 6_371_000.0
# Distances that differ by no more than this count as equal.
TOLERANCE = 0.001
INDEX_BITS = 20
# Tiles are 2 ** 6 cells wide at first, about 2.4 km at the equator, and eight times wider in each round.
FIRST_SHIFT, SHIFT_STEP = 6, 3


def distance_metres(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Along the great circle between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    return F.asin(F.sqrt(F.least(F.lit(1.0), half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)))) * (2 * EARTH_METRES)


def _placed(cells: DataFrame) -> DataFrame:
    """Add the indexes qx, qy of each cell and its midpoint lon, lat."""
    qx, qy = cell_indexes(F.col("geohash"))
    size = float(1 << INDEX_BITS)
    return (cells.withColumn("qx", qx).withColumn("qy", qy)
            .withColumn("lon", (F.col("qx") + 0.5) / size * 360 - 180).withColumn("lat", (F.col("qy") + 0.5) / size * 180 - 90))


def _certain_metres(shift: int) -> Column:
    """No source outside the 3 x 3 tiles around a cell's own is nearer than this."""
    tiles = 1 << INDEX_BITS - shift
    if tiles <= 2:
        return F.lit(math.inf)
    # The next meridian not searched is a great circle, to which the shortest way is known.
    aside = F.asin(F.cos(F.radians("lat")) * math.sin(math.radians(min(90.0, 360 / tiles)))) * EARTH_METRES
    return F.least(aside, F.lit(math.radians(180 / tiles) * EARTH_METRES))


def nearest_cells(missing: DataFrame, sources: DataFrame) -> DataFrame:
    """(geohash, nearest_geohash, distance_m) for each distinct cell of `missing`, by the distance of midpoints.

    Of equally near sources the smallest geohash is taken.  A cell is settled as soon as
    nothing outside the tiles searched can be nearer, so crowded places are settled
    while tiles are small, and only cells far from all sources see large ones.
    Geohashes that are no 8-character cells are passed over.  Without sources there are no rows.
    """
    of_cells = lambda df: _placed(df.select("geohash").where(F.col("geohash").rlike(IS_CELL)).distinct())
    left, known, settled = cut_lineage(of_cells(missing)), cut_lineage(of_cells(sources)), []
    if known.isEmpty():
        return left.select("geohash", F.col("geohash").alias("nearest_geohash"), F.lit(0.0).alias("distance_m")).limit(0)
    for shift in [*range(FIRST_SHIFT, INDEX_BITS, SHIFT_STEP), INDEX_BITS]:
        tiles = 1 << INDEX_BITS - shift
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        around = lambda q: F.array_distinct(F.transform(steps, lambda step: F.pmod(F.shiftright(q, shift) + step, F.lit(tiles))))
        asked = left.withColumn("tx", F.explode(around(F.col("qx")))).withColumn("ty", F.explode(around(F.col("qy"))))
        there = known.select(F.shiftright("qx", shift).alias("tx"), F.shiftright("qy", shift).alias("ty"), F.col("geohash").alias("nearest_geohash"),
                             F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"))
        pairs = (asked.join(there, ["tx", "ty"])
                 .select("geohash", "lat", "nearest_geohash", distance_metres(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat")).alias("distance_m")))
        closest = pairs.groupBy("geohash").agg(F.min("distance_m").alias("least"))
        best = (pairs.join(closest, "geohash").where((F.col("distance_m") <= F.col("least") + TOLERANCE) & (F.col("least") + TOLERANCE < _certain_metres(shift)))
                .groupBy("geohash").agg(F.min(F.struct("nearest_geohash", "distance_m")).alias("best")))
        settled.append(cut_lineage(best.select("geohash", "best.*")))
        left = cut_lineage(left.join(settled[-1], "geohash", "left_anti"))
        if left.isEmpty():
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out
