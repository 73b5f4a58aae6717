"""App-name resolution and dictionary maintenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.operators.lookup import lookup_key, spread_key
from adsight.schema import OTHER


def needs_lookup(appname: Column) -> Column:
    """Only the generic name is replaced from the dictionary."""
    return F.coalesce(appname == OTHER, F.lit(False))


def resolved_name(appname: Column, dict_name: Column) -> Column:
    """The event's name, or for the generic name the dictionary name (generic if absent)."""
    return F.when(needs_lookup(appname), F.coalesce(dict_name, F.lit(OTHER))).otherwise(
        F.coalesce(appname, F.lit("")))


def app_name_resolve(events: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Add column `app_name`: appname unless it is the generic name, then the dictionary name.

    Only events holding the generic name look it up; other rows never match.
    """
    d = app_dict.select(lookup_key(F.col("appid")).alias("_dict_appid"), F.col("app_name").alias("_dict_name"))
    key = spread_key(F.col("appid"), needs_lookup(F.col("appname")))
    joined = events.withColumn("_lookup", key).join(d, F.col("_lookup") == F.col("_dict_appid"), "left")
    return joined.withColumn("app_name", resolved_name(F.col("appname"), F.col("_dict_name"))).drop(
        "_lookup", "_dict_appid", "_dict_name")


def dictionary_upsert(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merge a loaded dictionary into the stored one: loaded names win, other ids stay."""
    keep = stored.join(loaded.select("appid"), "appid", "left_anti")
    return keep.select("appid", "app_name").unionByName(loaded.select("appid", "app_name"))
