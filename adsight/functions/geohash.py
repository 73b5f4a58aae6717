"""Coordinates: the China bounding box and 8-character geohash cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.text import lenient_double

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Longitude and latitude bounds of the box that gates business-area tagging.
LONG_MIN, LONG_MAX, LAT_MIN, LAT_MAX = 73.0, 135.0, 3.0, 54.0

_BITS = 20
_MAX_Q = (1 << _BITS) - 1


def parse_coordinate(c: Column) -> Column:
    return lenient_double(c)


def in_china_box(long_c: Column, lat_c: Column) -> Column:
    """True when parsed coordinates fall inside the bounding box, bounds included.

    NaN compares false, so it never passes.
    """
    lon, lat = parse_coordinate(long_c), parse_coordinate(lat_c)
    return F.coalesce(lon.between(LONG_MIN, LONG_MAX) & lat.between(LAT_MIN, LAT_MAX), F.lit(False))


def _quantise(x: Column, offset: float, span: float) -> Column:
    q = F.floor((x + offset) / span * float(1 << _BITS))
    return F.least(F.greatest(q, F.lit(0)), F.lit(_MAX_Q)).cast("long")


def _spread(x: Column) -> Column:
    """Move bit b of a 20-bit value to bit 2b (Morton spreading)."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x.bitwiseOR(F.shiftleft(x, shift))).bitwiseAND(F.lit(mask))
    return x


def geohash_code(qx: Column, qy: Column) -> Column:
    """40-bit interleave of two 20-bit cell indexes, longitude bits first."""
    return F.shiftleft(_spread(qx), 1).bitwiseOR(_spread(qy))


def geohash_text(code: Column) -> Column:
    """Base-32 text of a 40-bit code, five bits per character, high bits first."""
    return F.concat(*[
        F.substring(F.lit(GEOHASH_ALPHABET), (F.shiftright(code, 35 - 5 * i).bitwiseAND(F.lit(31)) + 1).cast("int"), 1)
        for i in range(8)
    ])


def with_geohash(df: DataFrame, lon: Column, lat: Column, out: str = "geohash",
                 when: Column | None = None) -> DataFrame:
    """Add the 8-character geohash of numeric coordinates as column `out`.

    The cell indexes and the interleaved code are separate projections, so
    each is computed once per row (the bit spreading reads its input many
    times and would otherwise repeat the whole coordinate expression).
    With `when`, rows where it is false get a null cell.
    """
    qx, qy, code = f"_{out}_qx", f"_{out}_qy", f"_{out}_code"
    staged = (df.withColumn(qx, _quantise(lon, 180.0, 360.0)).withColumn(qy, _quantise(lat, 90.0, 180.0))
              .withColumn(code, geohash_code(F.col(qx), F.col(qy))))
    text = geohash_text(F.col(code))
    if when is not None:
        text = F.when(when, text)
    return staged.withColumn(out, text).drop(qx, qy, code)


IS_CELL = rf"^[{GEOHASH_ALPHABET}]{{8}}\z"


def cell_indexes(geohash: Column) -> tuple[Column, Column]:
    """The longitude and latitude indexes, of 20 bits each, of an 8-character cell.

    A character has five bits, of which the first, third and fifth belong to longitude in
    even places and to latitude in odd ones; the other two belong to the other index.
    """
    digits = range(32)
    outer = F.translate(geohash, GEOHASH_ALPHABET, "".join(str((d >> 4 & 1) << 2 | (d >> 2 & 1) << 1 | d & 1) for d in digits))
    inner = F.translate(geohash, GEOHASH_ALPHABET, "".join(str((d >> 3 & 1) << 1 | d >> 1 & 1) for d in digits))
    at = lambda text, i: F.substring(text, i + 1, 1).cast("long")
    lon = sum((at(outer, i) * 4 + at(inner, i + 1)) * (1 << 15 - 5 * i // 2) for i in range(0, 8, 2))
    lat = sum((at(inner, i) * 8 + at(outer, i + 1)) * (1 << 15 - 5 * i // 2) for i in range(0, 8, 2))
    return lon, lat
