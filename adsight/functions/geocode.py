"""Reverse-geocode responses: JSON parsing that keeps types apart and tolerates odd elements.

Values of the wrong type, such as a string that holds JSON where an object
belongs, count as missing.  Array elements are handed on as their own JSON
text, so a number or stray array among them cannot null the whole array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    # Text after the first value would be ignored.  Within an array it is an error unless it closes the
    # array, and within an object unless it closes the object; it cannot do both.
    within = lambda opens, closes, kind: F.from_json(F.concat(F.lit(opens), text, F.lit(closes)), kind)
    alone = (F.size(within("[", "]", "array<string>")) == 1) & within('{"v":', "}", "v string").getField("v").isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def json_type(text: Column, path: str) -> Column:
    """Type of the value at `path` of a JSON text, such as STRING or OBJECT<...>; null if absent."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), path, "variant"))


def _elements(text: Column, path: str) -> Column:
    """The elements of the array at `path` as JSON texts; null when there is no array."""
    return F.transform(F.try_variant_get(F.try_parse_json(text), path, "array<variant>"), lambda e: F.to_json(e))


def parse_response(text: Column) -> Column:
    """A struct of the fields needed downstream.

    Fields: is_json, status_ok, regeocode_ok, areas (array<string> of the
    businessAreas elements as JSON text, null when not an array) and pois
    (the same for regeocode.pois).
    """
    status = F.from_json(text, "status string").getField("status")
    status_ok = F.coalesce(F.when(status.rlike(_INT_TEXT), status.try_cast("long")), F.lit(0)) != 0
    return F.struct(
        is_json_object(text).alias("is_json"),
        F.coalesce(status_ok, F.lit(False)).alias("status_ok"),
        F.coalesce(json_type(text, "$.regeocode").rlike("^OBJECT<.+>"), F.lit(False)).alias("regeocode_ok"),
        _elements(text, "$.regeocode.addressComponent.businessAreas").alias("areas"),
        _elements(text, "$.regeocode.pois").alias("pois"),
    )


def response_ok(parsed: Column) -> Column:
    """A JSON object with a non-zero integer status and a non-empty regeocode object."""
    return parsed.getField("is_json") & parsed.getField("status_ok") & parsed.getField("regeocode_ok")


def non_empty(arr: Column) -> Column:
    return F.coalesce(F.size(arr) > 0, F.lit(False))


def valid_for_areas(parsed: Column) -> Column:
    return response_ok(parsed) & non_empty(parsed.getField("areas"))


def valid_for_pois(parsed: Column) -> Column:
    return response_ok(parsed) & non_empty(parsed.getField("pois"))


def object_elements(arr: Column) -> Column:
    """Only the elements of a JSON-text array that are JSON objects."""
    return F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda e: is_json_object(e))


def area_names(arr: Column) -> Column:
    """Names of the object elements in order; objects without a name are skipped."""
    names = F.transform(object_elements(arr), lambda e: F.from_json(e, "name string").getField("name"))
    return F.filter(names, lambda n: n.isNotNull())
