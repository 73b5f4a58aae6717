"""Device identity: prefixed IDs per event, the ID co-occurrence graph and people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.ids import all_user_ids, has_device_id, primary_user_id
from adsight.operators.components import connected_components
from adsight.schema import ID_COLUMNS

_ID_NAMES = [n for n, _ in ID_COLUMNS]


def with_primary_id(events: DataFrame) -> DataFrame:
    """Events with a non-blank device ID, with `user_id`: the first in priority order."""
    return events.where(has_device_id()).withColumn("user_id", primary_user_id())


def with_all_ids(events: DataFrame) -> DataFrame:
    """Events with a non-blank device ID, with `ids`: all of them in priority order."""
    return events.where(has_device_id()).withColumn("ids", all_user_ids())


def identity_vertices(events: DataFrame) -> DataFrame:
    """One record per (event, ID); only the first ID carries the event's tags."""
    return (with_all_ids(events.select("sessionid", *_ID_NAMES))
            .select("sessionid", F.posexplode("ids").alias("pos", "user_id"))
            .select("sessionid", F.col("pos").cast("int").alias("pos"), "user_id",
                    (F.col("pos") == 0).alias("carries_tags")))


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct edges from each event's first ID to each of its IDs (itself included)."""
    return (with_all_ids(events.select(*_ID_NAMES))
            .select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst"))
            .distinct())


def identity_components(events: DataFrame) -> DataFrame:
    """(user_id, person_id): person_id is the smallest ID (binary order) of the ID's component.

    IDs are compared as exact prefixed text, never hashed, so unrelated IDs
    cannot merge by collision.
    """
    edges = identity_edges(events)
    vertices = edges.select(F.col("dst").alias("id"))
    labels = connected_components(vertices, edges)
    return labels.select(F.col("id").alias("user_id"), F.col("component").alias("person_id"))


def person_members(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Per person: sorted distinct member IDs, their number and the events of its primary IDs."""
    per_primary = (with_primary_id(events.select(*_ID_NAMES)).groupBy("user_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    event_counts = (per_primary.join(labels, "user_id").groupBy("person_id")
                    .agg(F.sum("n").cast("long").alias("n_events")))
    members = labels.groupBy("person_id").agg(F.sort_array(F.collect_list("user_id")).alias("members"))
    return (members.join(event_counts, "person_id", "left")
            .select("person_id", "members", F.size("members").cast("long").alias("n_ids"),
                    F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events")))
