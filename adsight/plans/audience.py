"""Audience jobs: reach, target groups, shared IDs and tags that go with clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.functions.measures import measure_conditions
from adsight.operators import audience as A
from adsight.operators.attribution import attribute_clicks, reach_summaries, rolling_reach
from adsight.operators.identity import identity_components, with_primary_id
from adsight.operators.lookalike import lookalikes
from adsight.operators.profiles import person_profiles
from adsight.plans import profiles as P
from adsight.plans import reports
from adsight.plans import sqltext as Q
from adsight.session import cut_lineage, scratch_path, unbroadcast
from adsight.sources.sinks import write_version
from adsight.sources.tables import load_events, read_table

ALL_OF = ("D00010001", "D00020001")
NONE_OF = ("D00030003",)


def advertiser_reach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different people saw and clicked each advertiser's ads, whichever of their IDs was logged."""
    events = load_events(spark, data_dir)
    return A.advertiser_reach(events, identity_components(events))


def audience_select(spark: SparkSession, data_dir: str, all_of: Sequence[str] | str = ALL_OF, none_of: Sequence[str] | str = NONE_OF) -> DataFrame:
    """All device IDs of the people whose profiles have every tag of `all_of` and none of `none_of`.

    A string lists tags separated by commas; tags that hold commas need a sequence.
    """
    tags = lambda given: [t for t in given.split(",") if t] if isinstance(given, str) else given
    events = load_events(spark, data_dir)
    labels = unbroadcast(cut_lineage(identity_components(events)))
    cells = person_profiles(events, labels, reports.app_dictionary(spark, data_dir), reports.stop_words(spark, data_dir),
                            read_table(spark, data_dir, "area_cache"))
    return A.select_audience(cells, labels, tags(all_of), tags(none_of))


def shared_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device IDs that several devices share and that would join strangers into one person."""
    return A.shared_ids(load_events(spark, data_dir))


def tag_click_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tags by how much more common clickers are among their devices than among all devices."""
    return A.click_lift(P.device_profile_build(spark, data_dir), load_events(spark, data_dir))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad that each click goes back to: the last one of its advertiser that the device saw before."""
    return attribute_clicks(load_events(spark, data_dir))


def advertiser_rolling_reach(spark: SparkSession, data_dir: str, days: int | str = 3, store_root: str | None = None) -> DataFrame:
    """Devices that each advertiser reached in the `days` days up to each day, from stored daily summaries."""
    root = store_root or scratch_path(spark, "reach_summaries")
    stored = spark.read.parquet(write_version(reach_summaries(load_events(spark, data_dir)), root))
    return rolling_reach(stored, int(days))


def audience_lookalike(spark: SparkSession, data_dir: str, advertisersid: int | str = 1, min_likeness: float | str = 0.5) -> DataFrame:
    """Devices whose profiles resemble those of devices that clicked the advertiser's ads."""
    clicks = load_events(spark, data_dir).where((F.col("advertisersid") == int(advertisersid)) & measure_conditions()["clicks"])
    return lookalikes(cut_lineage(P.device_profile_build(spark, data_dir)), with_primary_id(clicks).select("user_id").distinct(), float(min_likeness))


# Reference SQL (DuckDB, over views named like the tables) that the tests compare the jobs with.

_CLICKED = "requestmode = 3 AND iseffective = 1"

ADVERTISER_REACH_REPORT_SQL = f"""
WITH labels AS ({P.IDENTITY_COMPONENTS_SQL}),
e AS (SELECT *, {Q.primary_id()} AS user_id FROM ad_events WHERE iseffective = 1 AND requestmode IN (2, 3))
SELECT e.advertisersid, count_if(requestmode = 2)::BIGINT AS impressions, count_if(requestmode = 3)::BIGINT AS clicks,
  count(DISTINCT CASE WHEN requestmode = 2 THEN person_id END) AS people_reached,
  count(DISTINCT CASE WHEN requestmode = 3 THEN person_id END) AS people_clicked
FROM e LEFT JOIN labels l ON l.user_id = e.user_id GROUP BY e.advertisersid"""

AUDIENCE_SELECT_SQL = f"""
WITH cells AS ({P.PERSON_PROFILE_BUILD_SQL}), people AS ({P.IDENTITY_COMPONENTS_SQL})
SELECT user_id, person_id FROM people
WHERE person_id IN (SELECT person_id FROM cells WHERE tag = '{ALL_OF[0]}')
  AND person_id IN (SELECT person_id FROM cells WHERE tag = '{ALL_OF[1]}')
  AND person_id NOT IN (SELECT person_id FROM cells WHERE tag = '{NONE_OF[0]}')"""

SHARED_ID_REPORT_SQL = f"""
WITH e AS (SELECT ids, unnest(ids) AS user_id FROM ({P.ALL_USER_IDS_SQL})),
pairs AS (SELECT user_id, unnest(ids) AS partner FROM e),
counts AS (SELECT user_id, split_part(partner, ': ', 1) AS kind, count(DISTINCT partner) AS n FROM pairs
           WHERE split_part(partner, ': ', 1) <> split_part(user_id, ': ', 1) GROUP BY 1, 2)
SELECT c.user_id, max(c.n) AS max_partners, (SELECT count(*) FROM e WHERE e.user_id = c.user_id) AS events
FROM counts c GROUP BY c.user_id HAVING max(c.n) >= 2"""

TAG_CLICK_LIFT_SQL = f"""
WITH cells AS ({P.DEVICE_PROFILE_BUILD_SQL}),
clickers AS (SELECT DISTINCT {Q.primary_id()} AS user_id FROM ad_events WHERE {Q.has_id()} AND {_CLICKED}),
total AS (SELECT count(DISTINCT c.user_id) AS devices, count(DISTINCT k.user_id) AS clickers FROM cells c LEFT JOIN clickers k ON k.user_id = c.user_id)
SELECT tag, count(*) AS devices, count(k.user_id) AS clickers,
  CASE WHEN any_value(total.clickers) > 0 THEN (count(k.user_id) / count(*)) / any_value(total.clickers / total.devices) END AS lift
FROM cells c LEFT JOIN clickers k ON k.user_id = c.user_id, total GROUP BY tag"""

_TIME = "CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(requestdate AS TIMESTAMP) END"

CLICK_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT sessionid, {Q.primary_id()} AS user_id, advertisersid, adcreativeid, {_TIME} AS t, requestmode FROM ad_events
           WHERE {Q.has_id()} AND iseffective = 1 AND requestmode IN (2, 3)),
clicks AS (SELECT *, row_number() OVER () AS n FROM e WHERE requestmode = 3 AND t IS NOT NULL),
ads AS (SELECT c.n, i.t, i.adcreativeid, row_number() OVER (PARTITION BY c.n ORDER BY i.t DESC, i.adcreativeid DESC) AS place
        FROM clicks c JOIN e i ON i.requestmode = 2 AND i.user_id = c.user_id AND i.advertisersid = c.advertisersid AND i.t <= c.t)
SELECT c.sessionid, c.user_id, c.advertisersid, c.t AS clicked_at, a.t AS seen_at, a.adcreativeid
FROM clicks c LEFT JOIN ads a ON a.n = c.n AND a.place = 1"""

# Exact; the job estimates `reach` within a few percent.
ADVERTISER_ROLLING_REACH_SQL = f"""
WITH e AS (SELECT advertisersid, CAST({_TIME} AS DATE) AS day, {Q.primary_id()} AS user_id FROM ad_events WHERE requestmode = 2 AND iseffective = 1)
SELECT d.advertisersid, d.day, count(*) AS impressions, count(DISTINCT e.user_id)::DOUBLE AS reach
FROM (SELECT DISTINCT advertisersid, day FROM e WHERE day IS NOT NULL) d
JOIN e ON e.advertisersid = d.advertisersid AND e.day BETWEEN d.day - 2 AND d.day GROUP BY 1, 2"""

# Every pair that is alike enough; the job names one seed for each device.
AUDIENCE_LOOKALIKE_SQL = f"""
WITH cells AS (SELECT user_id, list(tag) AS tags FROM ({P.DEVICE_PROFILE_BUILD_SQL}) GROUP BY user_id),
seeds AS (SELECT DISTINCT {Q.primary_id()} AS user_id FROM ad_events WHERE {Q.has_id()} AND {_CLICKED} AND advertisersid = 1),
pairs AS (SELECT d.user_id, s.user_id AS seed_id, len(list_intersect(d.tags, s.tags)) AS common, len(d.tags) + len(s.tags) AS total
          FROM cells d, cells s WHERE s.user_id IN (FROM seeds) AND d.user_id NOT IN (FROM seeds))
SELECT user_id, seed_id, common / (total - common) AS likeness FROM pairs WHERE common / (total - common) >= 0.5"""
