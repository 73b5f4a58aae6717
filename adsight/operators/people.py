"""Keeping resolved people up to date: one day's new links, and requests to be forgotten."""

from __future__ import annotations

from hashlib import md5, sha1

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.ids import all_user_ids
from adsight.operators.components import connected_components
from adsight.operators.identity import identity_edges
from adsight.operators.lookup import lookup_key, spread_key
from adsight.session import cut_lineage, unbroadcast

# What devices without an ID report in its place, as it is or digested.
_ZERO = ("000000000000000", "00000000-0000-0000-0000-000000000000")
PLACEHOLDERS = [*_ZERO, *[digest(z.encode()).hexdigest() for z in _ZERO for digest in (md5, sha1)]]


def update_people(stored: DataFrame, events: DataFrame) -> DataFrame:
    """(user_id, person_id, old_person_id): the stored people after the links of some new events.

    `stored` has (user_id, person_id), with a person's smallest ID as person_id.  Only
    the people whom the events mention are linked anew, each as one vertex, so the work
    on the graph grows with the events and not with the store.
    """
    edges = unbroadcast(cut_lineage(identity_edges(events)))
    # Every ID of an event is the end of an edge, also the first one.
    ids = edges.select(F.col("dst").alias("user_id")).distinct().join(stored, "user_id", "left")
    known = unbroadcast(cut_lineage(ids.select("user_id", "person_id", F.coalesce("person_id", "user_id").alias("vertex"))))
    end = lambda name: known.select(F.col("user_id").alias(name), F.col("vertex").alias(f"{name}_vertex"))
    links = edges.join(end("src"), "src").join(end("dst"), "dst").select("src_vertex", "dst_vertex").distinct()
    merged = unbroadcast(cut_lineage(connected_components(known.select("vertex").distinct(), links, id_col="vertex", src="src_vertex", dst="dst_vertex")))
    old = (stored.join(merged, stored["person_id"] == merged["id"], "left")
           .select("user_id", F.coalesce("component", "person_id").alias("person_id"), F.col("person_id").alias("old_person_id")))
    new = known.where("person_id is null").join(merged, F.col("vertex") == F.col("id")).select("user_id", F.col("component").alias("person_id"), F.lit(None).cast("string").alias("old_person_id"))
    return old.unionByName(new)


def is_placeholder(user_id: Column) -> Column:
    """True for a prefixed ID that stands for no device."""
    return F.substring_index(user_id, ": ", -1).isin(PLACEHOLDERS)


def own_ids() -> Column:
    """An event's IDs without placeholders: all of one person."""
    return F.filter(all_user_ids(), lambda i: ~is_placeholder(i))


def ids_to_erase(events: DataFrame, requested: DataFrame) -> DataFrame:
    """(user_id): the requested IDs and all others of the same people; never a placeholder."""
    wanted = requested.select("user_id").where(F.col("user_id").isNotNull() & ~is_placeholder(F.col("user_id"))).distinct()
    linked = events.select(own_ids().alias("ids")).where(F.size("ids") > 0).distinct()
    edges = linked.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()
    people = unbroadcast(cut_lineage(connected_components(wanted.withColumnRenamed("user_id", "id"), edges)))
    asked = people.join(wanted, F.col("id") == F.col("user_id"), "left_semi").select("component").distinct()
    return people.join(asked, "component", "left_semi").select(F.col("id").alias("user_id"))


def without_people(events: DataFrame, erased: DataFrame) -> DataFrame:
    """The events that hold no erased ID.  An event's own IDs are all of one person, so its first one decides."""
    first = F.get(own_ids(), 0)
    keyed = events.withColumn("_owner", first)
    gone = erased.select(lookup_key(F.col("user_id")).alias("_gone"))
    return (keyed.withColumn("_owner", spread_key(F.col("_owner"), F.col("_owner").isNotNull()))
            .join(gone, F.col("_owner") == F.col("_gone"), "left_anti").drop("_owner"))


def erasure_report(erased: DataFrame, events: DataFrame, cells: DataFrame, days: DataFrame) -> DataFrame:
    """(user_id, events, cells, days): how many rows of each table hold each erased ID."""
    held = events.select(F.explode(own_ids()).alias("user_id"))
    counts = [unbroadcast(rows.groupBy("user_id").agg(F.count("*").alias(name))) for name, rows in (("events", held), ("cells", cells), ("days", days))]
    for count in counts:
        erased = erased.join(count, "user_id", "left")
    return erased.fillna(0, ["events", "cells", "days"])
