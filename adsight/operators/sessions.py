"""Sessions: stretches of a device's events that are never further apart than a gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsight.functions.measures import measure_conditions
from adsight.operators.identity import with_primary_id

_SUMS = ["events", "clicks"]


def local_seconds(t: Column) -> Column:
    """Seconds since 1970 on the local clock, whatever the session's time zone."""
    return F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def _by_slot(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Pieces that start in the same stretch of `gap_seconds` on the clock belong together, so they are one."""
    slot = F.floor(local_seconds(F.col("started_at")) / gap_seconds).alias("slot")
    return pieces.groupBy("user_id", slot).agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in _SUMS])


def session_pieces(events: DataFrame, gap_seconds: int, time_col: str = "timestamp") -> DataFrame:
    """(user_id, started_at, ended_at, events, clicks): events merged as far as needs no look at their neighbours.

    A device has at most one piece for each gap on the clock, however many
    events it has, and those of several batches merge to the same sessions in any order.
    """
    seen = with_primary_id(events).select("user_id", F.col(time_col).alias("started_at"), F.col(time_col).alias("ended_at"),
                                          F.lit(1).cast("long").alias("events"), measure_conditions()["clicks"].cast("long").alias("clicks"))
    return _by_slot(seen, gap_seconds).drop("slot")


def merge_sessions(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """(user_id, started_at, ended_at, events, clicks): whole sessions from the pieces of all batches."""
    in_order = Window.partitionBy("user_id").orderBy("started_at")
    earlier, so_far = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, 0)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    opens = F.coalesce(F.col("started_at") > F.max("ended_at").over(earlier) + gap, F.lit(True))
    return (_by_slot(pieces, gap_seconds).withColumn("opens", opens).withColumn("session", F.count_if("opens").over(so_far))
            .groupBy("user_id", "session").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in _SUMS])
            .drop("session"))
