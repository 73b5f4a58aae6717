"""Funnel and money reports: the nine measures by any key."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.measures import MEASURES, measure_aggregates, measure_columns, measure_conditions, resum
from adsight.functions.text import text_or_empty
from adsight.operators.dimensions import app_name_resolve, needs_lookup, resolved_name
from adsight.schema import OTHER, UNKNOWN

_MEASURE_INPUTS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid",
                   "iswin", "adorderid", "winprice", "adpayment"]


def event_measures(events: DataFrame, id_col: str = "sessionid") -> DataFrame:
    """One row per event: its id and the nine measures (counts 0 or 1)."""
    return events.select(F.col(id_col), *measure_columns())


def kpi_report(events: DataFrame, keys: list[str], divide: bool = True) -> DataFrame:
    """The nine measures summed per key; null key text is reported as ''.

    A single hash aggregate: partial sums are combined before the shuffle, so
    a heavy key never moves more than one partial row per task.  With
    `divide=False` money stays in thousandths, for totals summed again later.
    """
    keyed = events.select(*[text_or_empty(F.col(k)).alias(k) for k in keys], *_MEASURE_INPUTS)
    return keyed.groupBy(*keys).agg(*measure_aggregates(divide))


def kpi_total(events: DataFrame) -> DataFrame:
    """The nine measures over the whole table: exactly one row, also when empty."""
    return events.select(*_MEASURE_INPUTS).agg(*measure_aggregates())


def normalize_network(events: DataFrame) -> DataFrame:
    """The unknown network name is reported as the generic 'other' name."""
    name = F.col("networkmannername")
    return events.withColumn("networkmannername", F.when(name == UNKNOWN, F.lit(OTHER)).otherwise(name))


def kpi_by_network(events: DataFrame, divide: bool = True) -> DataFrame:
    return kpi_report(normalize_network(events), ["networkmannername"], divide)


def kpi_by_region(events: DataFrame) -> DataFrame:
    return kpi_report(events, ["provincename", "cityname"])


def kpi_by_channel(events: DataFrame) -> DataFrame:
    return kpi_report(events, ["channelid"])


def kpi_by_carrier(events: DataFrame) -> DataFrame:
    return kpi_report(events, ["ispname"])


def kpi_by_app(events: DataFrame, app_dict: DataFrame) -> DataFrame:
    """The nine measures per resolved app name; ids sharing a name merge.

    Events are first summed per (appname, appid of generic-name events), which
    shrinks the table to one row per app before the dictionary join; the
    resolved names are then summed again.
    """
    lookup_id = F.when(needs_lookup(F.col("appname")), F.col("appid"))
    partial = (events
               .select(text_or_empty(F.col("appname")).alias("appname"), lookup_id.alias("appid"), *_MEASURE_INPUTS)
               .groupBy("appname", "appid").agg(*measure_aggregates(divide=False)))
    d = app_dict.select(F.col("appid"), F.col("app_name").alias("_dict_name"))
    named = partial.join(d, "appid", "left").select(
        resolved_name(F.col("appname"), F.col("_dict_name")).alias("app_name"), *MEASURES)
    return named.groupBy("app_name").agg(*resum())


def kpi_by_app_rowwise(events: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Same report, resolving every event first (kept for comparison and tests)."""
    return kpi_report(app_name_resolve(events, app_dict), ["app_name"])


# The original network report printed its last six values under shifted labels:
# (label, expression over the correct report).
def legacy_layout() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("raw_requests", c("raw_requests")),
        ("valid_requests", c("valid_requests")),
        ("ad_requests", c("ad_requests")),
        ("bids", c("impressions") + c("clicks")),
        ("wins", F.lit(0)),
        ("ad_spend", c("bids")),
        ("ad_cost", c("wins")),
        ("impressions", c("ad_spend")),
        ("clicks", c("ad_cost")),
    ]


def kpi_legacy_layout(report: DataFrame, key: str = "networkmannername") -> DataFrame:
    """Re-label a correct report in the original mislabelled layout, all as doubles."""
    return report.select(F.col(key), *[c.cast("double").alias(n) for n, c in legacy_layout()])


def spend_by_hour(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """(advertisersid, hour, wins, ad_spend): billed wins by the full hour of `time_col`; money stays in thousandths."""
    is_, t = measure_conditions(), F.col(time_col)
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))
    return (events.where(is_["ad_spend"]).groupBy("advertisersid", hour.alias("hour"))
            .agg(F.count_if(is_["wins"]).alias("wins"), F.sum(F.coalesce("winprice", F.lit(0.0))).alias("ad_spend")))


def region_counts(events: DataFrame) -> DataFrame:
    """Events per (province, city), empty names included."""
    keyed = events.select(text_or_empty(F.col("provincename")).alias("provincename"),
                          text_or_empty(F.col("cityname")).alias("cityname"))
    return keyed.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct")).select(
        "ct", "provincename", "cityname")


def region_counts_sql(events: DataFrame, view: str | None = None) -> DataFrame:
    """Events per (province, city) through a temporary SQL view and `spark.sql`.

    Only the two key columns are exposed in the view, so the scan reads just
    those; Catalyst plans the statement like the DataFrame form.
    """
    name = view or f"region_events_{uuid.uuid4().hex}"
    events.select("provincename", "cityname").createOrReplaceTempView(name)
    report = events.sparkSession.sql(
        "SELECT count(*) AS ct, coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname "
        f"FROM {name} GROUP BY coalesce(provincename, ''), coalesce(cityname, '')")
    if view is None:
        # The report is planned already and needs the name no more.
        events.sparkSession.catalog.dropTempView(name)
    return report


def preview(report: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """A repeatable first page: the first `n` rows ordered by key (a top-n, not a full sort)."""
    return report.orderBy(*keys).limit(n)
