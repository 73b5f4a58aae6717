"""Device and person tag profiles, their map and string forms, and cell upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.functions.text import not_blank
from adsight.operators.identity import with_primary_id
from adsight.operators.tags import DEVICE_TAGGERS, PERSON_TAGGERS, Tagger, tag_events


def sum_tags(tag_rows: DataFrame, key: str) -> DataFrame:
    """(key, tag, weight) summed; partial sums combine before the shuffle."""
    return tag_rows.groupBy(key, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def device_profiles(events: DataFrame, app_dict: DataFrame, stop_words: DataFrame,
                    taggers: list[Tagger] | None = None) -> DataFrame:
    """(user_id, tag, weight): tags summed over all events of each primary device ID.

    Events whose IDs are all blank are dropped.  Grouping on (user, tag)
    spreads a heavy device over many tasks.
    """
    keyed = with_primary_id(events)
    rows = tag_events(keyed, taggers or DEVICE_TAGGERS, ["user_id"], app_dict=app_dict, stop_words=stop_words)
    return sum_tags(rows, "user_id")


def person_profiles(events: DataFrame, labels: DataFrame, app_dict: DataFrame, stop_words: DataFrame,
                    area_cache: DataFrame, taggers: list[Tagger] | None = None) -> DataFrame:
    """(person_id, tag, weight): event tags summed per person, plus each member ID as a weight-0 tag.

    An event's tags count once, under its first ID.  Tags are first summed per
    primary ID, so the join with the component labels sees one row per
    (device, tag) rather than per event.
    """
    keyed = with_primary_id(events)
    rows = tag_events(keyed, taggers or PERSON_TAGGERS, ["user_id"], app_dict=app_dict,
                      stop_words=stop_words, area_cache=area_cache)
    per_device = sum_tags(rows, "user_id")
    per_person = per_device.join(labels, "user_id").select("person_id", "tag", "weight")
    id_tags = labels.select("person_id", F.col("user_id").alias("tag"), F.lit(0).cast("long").alias("weight"))
    return sum_tags(per_person.unionByName(id_tags), "person_id")


def profile_map(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """One map from tag to weight per key (tags are unique per key after summing)."""
    return profiles.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags"))


def profile_serialize(cells: DataFrame, key: str = "user_id") -> DataFrame:
    """One 'tag:weight,...' string per key, sorted by tag in binary order; for export only."""
    entries = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(F.transform(entries, lambda s: F.concat(s["tag"], F.lit(":"), s["weight"].cast("string"))), ",")
    return cells.groupBy(key).agg(text.alias("tags"))


def profile_history(days: DataFrame, day: str, keep: float) -> DataFrame:
    """(user_id, tag, weight, last_day): the daily profiles up to `day` as one, in which older days weigh less.

    A weight counts `keep` times as much for each stored day that followed, whether
    or not the device was seen on it.  Items are read as in `profile_changes`.
    """
    known = days.where(F.col("day") <= day)
    # One row for each stored day, so this window is small.
    ages = known.select("day").distinct().select("day", (F.row_number().over(Window.orderBy(F.col("day").desc())) - 1).alias("age"))
    part = lambda n: F.regexp_extract_all("tags", F.lit(r"([\s\S]*?):([0-9]+)(?:,|\z)"), F.lit(n))
    items = known.join(ages, "day").select("user_id", "day", "age", F.explode(F.arrays_zip(part(1).alias("tag"), part(2).alias("weight"))).alias("item"))
    weight = F.col("item.weight").cast("double") * F.pow(F.lit(float(keep)), F.col("age"))
    return items.groupBy("user_id", F.col("item.tag").alias("tag")).agg(F.sum(weight).alias("weight"), F.max("day").alias("last_day"))


def profile_changes(days: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """(user_id, tag, change): tags that a device has on one of two stored days only, 'gained' or 'lost'.

    `tags` holds 'tag:weight' items joined by commas.  Tags may hold commas and
    colons themselves, so an item ends at its first colon that digits and then
    a comma or the end of the text follow.
    """
    items = F.regexp_extract_all("tags", F.lit(r"([\s\S]*?):[0-9]+(?:,|\z)"), F.lit(1))
    tags = days.where(F.col("day").isin(from_day, to_day)).select("user_id", "day", F.explode(items).alias("tag"))
    found = tags.groupBy("user_id", "tag").agg(F.bool_or(F.col("day") == from_day).alias("before"), F.bool_or(F.col("day") == to_day).alias("after"))
    return (found.where(F.col("before") != F.col("after"))
            .select("user_id", "tag", F.when(F.col("after"), "gained").otherwise("lost").alias("change")))


def profile_cell_upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh cells replace stored cells with the same (user_id, tag); others stay.

    Fresh cells with a blank user key are skipped.
    """
    # A maximum of numbers, unlike one of structs, is aggregated by hashing: fresh weights are told apart by being there.
    both = (stored.select("user_id", "tag", "weight", F.lit(None).cast("long").alias("fresh"))
            .unionByName(fresh.where(not_blank(F.col("user_id"))).select("user_id", "tag", F.lit(None).cast("long").alias("weight"), F.col("weight").alias("fresh"))))
    return both.groupBy("user_id", "tag").agg(F.coalesce(F.max("fresh"), F.max("weight")).alias("weight"))
