"""Event taggers and the one-pass tag table.

A tagger turns an event row into an array of (tag, weight, keyword) structs.
`tag_events` evaluates any list of taggers in a single pass over the events:
side tables join first, all tag arrays are
concatenated and exploded once, and keyword tags that equal a stop word are
removed with one anti-join.  A caller can add a rule with `Tagger`, giving a
Column of `array<struct<tag string, weight bigint>>`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.text import not_blank, utf16_length
from adsight.operators.dimensions import app_name_resolve
from adsight.operators.geo import attach_areas, with_cell
from adsight.operators.lookup import lookup_key, spread_key

_TAG_ARRAY = "array<struct<tag:string,weight:bigint,kw:boolean>>"


def _empty() -> Column:
    return F.array().cast(_TAG_ARRAY)


APP_DICT, AREAS = "app_dict", "area_cache"


def _one(tag: Column, when: Column | None = None, kw: bool = False) -> Column:
    """A zero- or one-element tag array."""
    item = F.array(F.struct(tag.alias("tag"), F.lit(1).cast("long").alias("weight"), F.lit(kw).alias("kw")))
    if when is None:
        return item
    return F.when(when, item).otherwise(_empty())


@dataclass(frozen=True)
class Tagger:
    """A named tagging rule.

    `build` returns an array column of structs (tag, weight[, kw]); `needs`
    names side tables the rule reads (`app_dict`, `area_cache`) and
    `inputs` the event columns it reads.  Built-in rules already produce
    (tag string, weight bigint, kw boolean); other rules are normalised to it.
    """
    name: str
    build: Callable[[], Column]
    inputs: tuple[str, ...]
    needs: frozenset[str] = field(default_factory=frozenset)
    canonical: bool = False

    def column(self) -> Column:
        arr = self.build()
        if self.canonical:
            return arr
        return F.transform(arr, lambda s: F.struct(
            s.getField("tag").cast("string").alias("tag"), s.getField("weight").cast("long").alias("weight"),
            F.lit(False).alias("kw")))


def _ad_slot() -> Column:
    t, name = F.col("adspacetype"), F.col("adspacetypename")
    lc = _one(F.format_string("LC%02d", t), F.coalesce(t >= 1, F.lit(False)))
    ln = _one(F.concat(F.lit("LN"), name), not_blank(name))
    return F.concat(lc, ln)


def _app() -> Column:
    return _one(F.concat(F.lit("APP"), F.coalesce(F.col("app_name"), F.lit(""))))


def _channel() -> Column:
    p = F.col("adplatformproviderid")
    return _one(F.concat(F.lit("CN"), p.cast("string")), F.coalesce(p != 0, F.lit(False)))


def _os() -> Column:
    c = F.col("client")
    code = (F.when(c == 1, "D00010001").when(c == 2, "D00010002").when(c == 3, "D00010003")
            .otherwise("D00010004"))
    return _one(code)


def _network() -> Column:
    n = F.col("networkmannername")
    u = F.upper(n)
    code = (F.when(u == "WIFI", "D00020001").when(u == "4G", "D00020002").when(u == "3G", "D00020003")
            .when(u == "2G", "D00020004").otherwise("D00020005"))
    return _one(code, not_blank(n))


# Carrier names (China Mobile, China Unicom, China Telecom) and their tag codes.
CARRIER_CODES = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]


def _carrier() -> Column:
    n = F.col("ispname")
    code = F.lit("D00030004")
    for name, tag in reversed(CARRIER_CODES):
        code = F.when(n == name, tag).otherwise(code)
    return _one(code, not_blank(n))


def _keywords() -> Column:
    words = F.coalesce(F.split(F.col("keywords"), r"\|", -1), F.array().cast("array<string>"))
    kept = F.filter(words, lambda w: utf16_length(w).between(3, 8))
    return F.transform(kept, lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"),
                                                F.lit(1).cast("long").alias("weight"), F.lit(True).alias("kw")))


def _region() -> Column:
    p, c = F.col("provincename"), F.col("cityname")
    return F.concat(_one(F.concat(F.lit("ZP"), p), not_blank(p)), _one(F.concat(F.lit("ZC"), c), not_blank(c)))


def _business_area() -> Column:
    areas = F.coalesce(F.col("areas"), F.array().cast("array<string>"))
    return F.transform(areas, lambda a: F.struct(a.alias("tag"), F.lit(1).cast("long").alias("weight"),
                                                 F.lit(False).alias("kw")))


TAG_AD_SLOT = Tagger("tag_ad_slot", _ad_slot, ("adspacetype", "adspacetypename"), canonical=True)
TAG_APP = Tagger("tag_app", _app, ("appid", "appname"), frozenset({APP_DICT}), canonical=True)
TAG_CHANNEL = Tagger("tag_channel", _channel, ("adplatformproviderid",), canonical=True)
TAG_OS = Tagger("tag_os", _os, ("client",), canonical=True)
TAG_NETWORK = Tagger("tag_network", _network, ("networkmannername",), canonical=True)
TAG_CARRIER = Tagger("tag_carrier", _carrier, ("ispname",), canonical=True)
TAG_KEYWORDS = Tagger("tag_keywords", _keywords, ("keywords",), canonical=True)
TAG_REGION = Tagger("tag_region", _region, ("provincename", "cityname"), canonical=True)
TAG_BUSINESS_AREA = Tagger("tag_business_area", _business_area, ("long", "lat"), frozenset({AREAS}), canonical=True)

ALL_TAGGERS = {t.name: t for t in [TAG_AD_SLOT, TAG_APP, TAG_CHANNEL, TAG_OS, TAG_NETWORK, TAG_CARRIER,
                                   TAG_KEYWORDS, TAG_REGION, TAG_BUSINESS_AREA]}

# Device profiles use every tagger but business areas; person profiles every one but the channel.
DEVICE_TAGGERS = [TAG_AD_SLOT, TAG_APP, TAG_CHANNEL, TAG_OS, TAG_NETWORK, TAG_CARRIER, TAG_KEYWORDS, TAG_REGION]
PERSON_TAGGERS = [TAG_AD_SLOT, TAG_APP, TAG_OS, TAG_NETWORK, TAG_CARRIER, TAG_KEYWORDS, TAG_REGION,
                  TAG_BUSINESS_AREA]


def tag_events(events: DataFrame, taggers: list[Tagger], carry: list[str], *,
               app_dict: DataFrame | None = None, stop_words: DataFrame | None = None,
               area_cache: DataFrame | None = None) -> DataFrame:
    """One row (carry..., tag, weight) per tag that the taggers yield for each event row.

    Repeated event rows yield repeated tags; summing is left to the caller.
    """
    needs = set().union(*[t.needs for t in taggers]) if taggers else set()
    inputs = {c for t in taggers for c in t.inputs}
    base = events.select(*dict.fromkeys(list(carry) + sorted(inputs)))
    if APP_DICT in needs:
        if app_dict is None:
            raise ValueError("the app tagger needs app_dict")
        base = app_name_resolve(base, app_dict)
    if AREAS in needs:
        if area_cache is None:
            raise ValueError("the business-area tagger needs area_cache")
        base = attach_areas(with_cell(base), area_cache).drop("geohash")
    tags = F.concat(*[t.column() for t in taggers]) if taggers else _empty()
    rows = base.select(*carry, F.inline(tags))
    uses_keywords = any(t.name == "tag_keywords" for t in taggers)
    if uses_keywords and stop_words is not None:
        stop = stop_words.select(lookup_key(F.concat(F.lit("K"), F.col("word"))).alias("_stop"))
        rows = rows.withColumn("_lookup", spread_key(F.col("tag"), F.col("kw"))).join(stop, F.col("_lookup") == F.col("_stop"), "left_anti")
    return rows.select(*carry, "tag", "weight")
