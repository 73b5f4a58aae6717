"""Which ad a click goes back to, and how many devices ads reach over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.functions.ids import primary_user_id
from adsight.functions.measures import measure_conditions
from adsight.functions.text import real_time
from adsight.operators.identity import with_primary_id
from adsight.operators.sessions import local_seconds

# Stretches of time, in seconds, that are searched apart from each other.
SLOT = 3600
# 2 ** 14 registers in a sketch: a standard error of 0.8 %, in 16 KB at most.
SKETCH_BITS = 14


def attribute_clicks(events: DataFrame) -> DataFrame:
    """One row for each click row, with the last ad of the same advertiser that the device saw before.

    (sessionid, user_id, advertisersid, clicked_at, seen_at, adcreativeid); the last
    two are null if there was none.  An ad shown in the second of the click
    counts, and of several in one second the greatest adcreativeid.

    Clicks and ads meet within one hour of a device and advertiser, together with the last
    ad of the hours before.  An ID that very many devices share is therefore spread over all its hours.
    """
    is_, time = measure_conditions(), real_time(F.col("requestdate"))
    seen = (with_primary_id(events.where(is_["impressions"] | is_["clicks"]))
            .select("sessionid", "user_id", "advertisersid", "adcreativeid", time.alias("at"), is_["clicks"].alias("click"))
            .where(F.col("at").isNotNull()).withColumn("slot", F.floor(local_seconds(F.col("at")) / SLOT)))
    pair, none = ["user_id", "advertisersid"], F.lit(None)
    shown = (seen.where(~F.col("click")).groupBy(*pair, "slot", "at").agg(F.max("adcreativeid").alias("adcreativeid"))
             .select(*pair, "slot", "at", F.struct("at", "adcreativeid").alias("ad")))
    ad_type = shown.schema["ad"].dataType
    clicks = seen.where("click").select(*pair, "slot", "at", none.cast(ad_type).alias("ad"), "sessionid")
    # The last ad of all earlier slots opens each slot.
    last = shown.select(*pair, "slot", "ad").unionByName(clicks.select(*pair, "slot", "ad")).groupBy(*pair, "slot").agg(F.max("ad").alias("ad"))
    earlier = Window.partitionBy(*pair).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    opening = last.withColumn("ad", F.max("ad").over(earlier)).where("ad is not null").select(*pair, "slot", none.cast("timestamp_ntz").alias("at"), "ad")
    rows = (shown.unionByName(opening).withColumn("click", F.lit(False)).withColumn("sessionid", none.cast("string"))
            .unionByName(clicks.withColumn("click", F.lit(True))))
    so_far = Window.partitionBy(*pair, "slot").orderBy(F.col("at").asc_nulls_first(), "click").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("ad", F.max("ad").over(so_far)).where("click")
            .select("sessionid", *pair, F.col("at").alias("clicked_at"), F.col("ad.at").alias("seen_at"), "ad.adcreativeid"))


def reach_summaries(events: DataFrame) -> DataFrame:
    """(advertisersid, day, impressions, devices): one summary for each advertiser and day; `devices` is a mergeable sketch."""
    shown = events.where(measure_conditions()["impressions"]).select("advertisersid", F.to_date(real_time(F.col("requestdate"))).alias("day"), primary_user_id().alias("user_id"))
    return shown.where("day is not null").groupBy("advertisersid", "day").agg(
        F.count("*").alias("impressions"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("devices"))


def rolling_reach(summaries: DataFrame, days: int) -> DataFrame:
    """(advertisersid, day, impressions, reach): the `days` days up to each day on which the advertiser has a summary.

    Summaries that were made apart from each other, such as those of a day's late
    events, add up.
    """
    spread = summaries.select("advertisersid", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("after"), "day", "impressions", "devices")
    return (spread.groupBy("advertisersid", F.date_add("day", F.col("after")).alias("day"))
            .agg(F.sum("impressions").alias("impressions"), F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("reach"), F.min("after").alias("nearest"))
            .where("nearest = 0").drop("nearest"))
