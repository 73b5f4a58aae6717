"""Reach, audiences and tags that go with clicks, counted over devices and people."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.ids import primary_user_id
from adsight.functions.measures import measure_conditions
from adsight.operators.identity import with_all_ids, with_primary_id
from adsight.schema import ID_COLUMNS
from adsight.session import cut_lineage, unbroadcast

_ID_NAMES = [n for n, _ in ID_COLUMNS]
_ID_KINDS = [kind for _, kind in ID_COLUMNS]
_FLAGS = ["requestmode", "iseffective"]


def advertiser_reach(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Impressions and clicks per advertiser, and the number of different people behind them.

    `labels` maps IDs (user_id) to people (person_id).  Events without an ID
    count as impressions and clicks, but reach nobody.  Events are summed per
    device before the join and per person after it, so no set of people is
    gathered in one place.
    """
    is_ = measure_conditions()
    seen = events.where(is_["impressions"] | is_["clicks"]).withColumn("user_id", primary_user_id())
    per_device = seen.groupBy("advertisersid", "user_id").agg(*[F.count_if(is_[m]).alias(m) for m in ("impressions", "clicks")])
    per_person = (per_device.join(labels, "user_id", "left").groupBy("advertisersid", "person_id")
                  .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    people = lambda m: F.count_if(F.col("person_id").isNotNull() & (F.col(m) > 0))
    return per_person.groupBy("advertisersid").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        people("impressions").alias("people_reached"), people("clicks").alias("people_clicked"))


def select_audience(profiles: DataFrame, labels: DataFrame, all_of: Sequence[str], none_of: Sequence[str]) -> DataFrame:
    """(user_id, person_id): every ID of the people who have all tags of `all_of` and none of `none_of`.

    `profiles` has one row per person and tag.  Only rows with a tag of either
    list are read from it.
    """
    wanted, barred = sorted(set(all_of)), sorted(set(none_of))
    # Stored: a person with very many IDs can then be split in the join.
    fit = unbroadcast(cut_lineage(profiles.where(F.col("tag").isin(*wanted, *barred)).groupBy("person_id")
                      .agg(F.count_if(F.col("tag").isin(*wanted)).alias("has"), F.count_if(F.col("tag").isin(*barred)).alias("bars"))))
    return (labels.join(fit, "person_id", "left")
            .where((F.coalesce("has", F.lit(0)) == len(wanted)) & (F.coalesce("bars", F.lit(0)) == 0))
            .select("user_id", "person_id"))


def shared_ids(events: DataFrame) -> DataFrame:
    """(user_id, max_partners, events): IDs that occur with two or more different IDs of one other kind.

    A device has one ID of each kind, so such an ID belongs to several devices.
    Events with the same IDs are counted together first.  IDs come in the order of
    their kinds, so two IDs seen together are the same pair in every event and are
    handed on once for both.
    """
    sets = with_all_ids(events.select(*_ID_NAMES)).groupBy("ids").agg(F.count("*").alias("events"))
    each = sets.select(F.posexplode("ids").alias("at", "id"), "ids", "events")
    # The pairs of a set's first ID, also the one with itself, carry the events of the other ID.
    first = F.col("at") == 0
    others = F.slice("ids", F.when(first, 1).otherwise(F.col("at") + 2), F.size("ids"))
    pairs = (each.select("id", F.explode(others).alias("other"), F.when(first, F.col("events")).otherwise(0).alias("events"))
             .groupBy("id", "other").agg(F.sum("events").alias("events")))
    both = pairs.select(F.stack(F.lit(2), "other", "id", "events", "id", "other", F.lit(0).cast("long")).alias("user_id", "partner", "events"))
    kind = F.when(F.col("partner") != F.col("user_id"), F.substring_index("partner", ":", 1))
    # One count for each kind of partner, so that an ID's counts and events come together in one shuffle.
    counts = (both.select("user_id", kind.alias("kind"), "events").groupBy("user_id")
              .agg(F.sum("events").alias("events"), *[F.count_if(F.col("kind") == k).alias(k) for k in _ID_KINDS]))
    return counts.select("user_id", F.greatest(*_ID_KINDS).alias("max_partners"), "events").where("max_partners >= 2")


def click_lift(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """(tag, devices, clickers, lift): how much more common clickers are among devices with a tag than among all.

    `profiles` has one row per device and tag, for the devices of `events`.
    The lift is null if no device clicked.
    """
    devices = cut_lineage(with_primary_id(events.select(*_ID_NAMES, *_FLAGS)).groupBy("user_id")
                          .agg(F.bool_or(measure_conditions()["clicks"]).alias("clicked")))
    total = devices.agg(F.count("*").cast("double").alias("devices"), F.count_if("clicked").cast("double").alias("clickers")).first()
    tags = profiles.join(devices, "user_id").groupBy("tag").agg(F.count("*").alias("devices"), F.count_if("clicked").alias("clickers"))
    return tags.withColumn("lift", F.try_divide(F.col("clickers") * F.lit(total["devices"]), F.col("devices") * F.lit(total["clickers"])))
