"""Tagging, identity and profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.plans import sqltext as Q
from adsight.functions.ids import all_user_ids, has_device_id, primary_user_id
from adsight.operators import identity as I
from adsight.operators.bridges import bridge_ids
from adsight.operators import profiles as P
from adsight.operators.people import erasure_report, ids_to_erase, update_people, without_people
from adsight.operators.tags import ALL_TAGGERS, DEVICE_TAGGERS, PERSON_TAGGERS, Tagger, tag_events
from adsight.plans.reports import app_dictionary, stop_words
from adsight.sources.sinks import read_current, read_days, write_day, write_version
from adsight.sources.tables import load_events, read_table
from adsight.session import cut_lineage, scratch_path, unbroadcast


def event_tag_rows(spark: SparkSession, data_dir: str, taggers: list[Tagger]) -> DataFrame:
    """(sessionid, tag, weight) for every tag the taggers yield, over all event rows."""
    return tag_events(load_events(spark, data_dir), taggers, ["sessionid"],
                      app_dict=app_dictionary(spark, data_dir), stop_words=stop_words(spark, data_dir),
                      area_cache=read_table(spark, data_dir, "area_cache"))


def tagger_job(name: str):
    """A job yielding (sessionid, tag) rows of one named tagger."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return event_tag_rows(spark, data_dir, [ALL_TAGGERS[name]]).select("sessionid", "tag")
    job.__name__ = name
    job.__doc__ = f"(sessionid, tag) rows of {name}."
    return job


tag_ad_slot = tagger_job("tag_ad_slot")
tag_app = tagger_job("tag_app")
tag_channel = tagger_job("tag_channel")
tag_os = tagger_job("tag_os")
tag_network = tagger_job("tag_network")
tag_carrier = tagger_job("tag_carrier")
tag_keywords = tagger_job("tag_keywords")
tag_region = tagger_job("tag_region")
tag_business_area = tagger_job("tag_business_area")


def event_tags(spark: SparkSession, data_dir: str, taggers: list[Tagger] | None = None) -> DataFrame:
    """Tags of the device taggers (or a given list), one row per tag with weight 1."""
    return event_tag_rows(spark, data_dir, taggers or DEVICE_TAGGERS)


def event_tags_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_tag_rows(spark, data_dir, PERSON_TAGGERS)


def primary_user_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load_events(spark, data_dir)
    return events.where(has_device_id()).select("sessionid", primary_user_id().alias("user_id"))


def all_user_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load_events(spark, data_dir)
    return events.where(has_device_id()).select("sessionid", all_user_ids().alias("ids"))


def device_profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.device_profiles(load_events(spark, data_dir), app_dictionary(spark, data_dir),
                             stop_words(spark, data_dir))


def device_profile_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_map(device_profile_build(spark, data_dir))


DAILY_DEVICE_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                                    T.StructField("tags", T.StringType()),
                                    T.StructField("day", T.StringType())])
DAILY_PERSON_SCHEMA = T.StructType([T.StructField("person_id", T.StringType()),
                                    T.StructField("tags", T.StringType()),
                                    T.StructField("day", T.StringType())])


def device_profile_daily_export(spark: SparkSession, data_dir: str, day: str = "2026-03-08",
                                store_root: str | None = None) -> DataFrame:
    """Store each device's serialized profile under the day label and return that day's rows."""
    root = store_root or scratch_path(spark, "device_profiles_daily")
    write_day(P.profile_serialize(device_profile_build(spark, data_dir), "user_id"), root, day)
    return read_days(spark, root, DAILY_DEVICE_SCHEMA).where(F.col("day") == day)


def profile_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_serialize(read_table(spark, data_dir, "profile_cells"), "user_id")


def profile_cell_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert fresh device profiles into the stored cells and store the merge as a new version."""
    root = store_root or scratch_path(spark, "profile_cells")
    stored = read_current(spark, root)
    if stored is None:
        stored = read_table(spark, data_dir, "profile_cells")
    merged = P.profile_cell_upsert(stored, device_profile_build(spark, data_dir))
    return spark.read.parquet(write_version(merged, root))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.identity_vertices(load_events(spark, data_dir))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.identity_edges(load_events(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.identity_components(load_events(spark, data_dir))


def person_members(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load_events(spark, data_dir)
    return I.person_members(events, unbroadcast(cut_lineage(I.identity_components(events))))


def device_profile_daily_diff(spark: SparkSession, data_dir: str, from_day: str = "2026-03-06", to_day: str = "2026-03-07") -> DataFrame:
    """Tags that each device gained and lost between two stored days."""
    return P.profile_changes(read_table(spark, data_dir, "profile_days"), from_day, to_day)


def profile_history_merge(spark: SparkSession, data_dir: str, day: str = "2026-03-07", keep: float | str = 0.8) -> DataFrame:
    """Each device's stored daily profiles as one current profile in which older days weigh less."""
    return P.profile_history(read_table(spark, data_dir, "profile_days"), day, float(keep))


def person_daily_update(spark: SparkSession, data_dir: str, day: str = "2026-03-07", store_root: str | None = None) -> DataFrame:
    """Link one day's events into the people stored under `store_root`, and store the result as a new version.

    (user_id, person_id, old_person_id).  A store that does not exist yet is empty.
    """
    root = store_root or scratch_path(spark, "people")
    stored = read_current(spark, root)
    if stored is None:
        stored = spark.createDataFrame([], "user_id string, person_id string")
    of_day = load_events(spark, data_dir).where(F.substring("requestdate", 1, 10) == day)
    updated = unbroadcast(cut_lineage(update_people(stored, of_day)))
    write_version(updated.drop("old_person_id"), root)
    return updated


def person_bridge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs that alone hold a person together, and so may have joined strangers."""
    return bridge_ids(load_events(spark, data_dir))


def person_data_erase(spark: SparkSession, data_dir: str, requests: str | DataFrame, store_root: str | None = None) -> DataFrame:
    """Erase the people who ask: write new versions of the events, profile cells and daily profiles without them.

    `requests` is a table, or the path of one, with the `user_id` of each request.  Returns every
    erased ID with the number of rows of each table that held it.
    """
    root = (store_root or scratch_path(spark, "erasure")).rstrip("/")
    asked = spark.read.parquet(requests) if isinstance(requests, str) else requests
    events, cells, days = load_events(spark, data_dir), read_table(spark, data_dir, "profile_cells"), read_table(spark, data_dir, "profile_days")
    erased = unbroadcast(cut_lineage(ids_to_erase(events, asked)))
    write_version(without_people(events, erased), f"{root}/ad_events")
    for name, table in (("profile_cells", cells), ("profile_days", days)):
        write_version(table.join(erased, "user_id", "left_anti").select(*table.columns), f"{root}/{name}")
    return erasure_report(erased, events, cells, days)


def person_profile_build(spark: SparkSession, data_dir: str, day: str = "2026-03-08", store_root: str | None = None) -> DataFrame:
    """Build person profiles, store one row per person under the day label, and return the profiles' cells."""
    cells = cut_lineage(_person_cells(spark, data_dir))
    write_day(P.profile_serialize(cells, "person_id"), store_root or scratch_path(spark, "person_profiles_daily"), day)
    return cells


def _person_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load_events(spark, data_dir)
    labels = unbroadcast(cut_lineage(I.identity_components(events)))
    return P.person_profiles(events, labels, app_dictionary(spark, data_dir), stop_words(spark, data_dir),
                             read_table(spark, data_dir, "area_cache"))


def person_profile_store(spark: SparkSession, data_dir: str, day: str = "2026-03-08",
                         store_root: str | None = None) -> DataFrame:
    """Store one serialized profile per person under the day label; return that day's rows."""
    root = store_root or scratch_path(spark, "person_profiles_daily")
    write_day(P.profile_serialize(_person_cells(spark, data_dir), "person_id"), root, day)
    return read_days(spark, root, DAILY_PERSON_SCHEMA).where(F.col("day") == day)


# Reference SQL (DuckDB, over views named like the tables) that the tests compare the jobs with.

PRIMARY_USER_ID_SQL = f"SELECT sessionid, {Q.primary_id()} AS user_id FROM ad_events WHERE {Q.has_id()}"

ALL_USER_IDS_SQL = f"SELECT sessionid, {Q.ids_list()} AS ids FROM ad_events WHERE {Q.has_id()}"


def _tagger_sql(name: str) -> str:
    return Q.tag_union("e.sessionid", "ad_events", [name])


TAG_AD_SLOT_SQL = _tagger_sql("tag_ad_slot")
TAG_APP_SQL = _tagger_sql("tag_app")
TAG_CHANNEL_SQL = _tagger_sql("tag_channel")
TAG_OS_SQL = _tagger_sql("tag_os")
TAG_NETWORK_SQL = _tagger_sql("tag_network")
TAG_CARRIER_SQL = _tagger_sql("tag_carrier")
TAG_KEYWORDS_SQL = _tagger_sql("tag_keywords")
TAG_REGION_SQL = _tagger_sql("tag_region")
TAG_BUSINESS_AREA_SQL = _tagger_sql("tag_business_area")

EVENT_TAGS_SQL = (f"SELECT sessionid, tag, CAST(1 AS BIGINT) AS weight FROM (\n"
                  f"{Q.tag_union('e.sessionid', 'ad_events', Q.DEVICE_TAGGER_NAMES)})")

EVENT_TAGS_PERSON_SQL = (f"SELECT sessionid, tag, CAST(1 AS BIGINT) AS weight FROM (\n"
                         f"{Q.tag_union('e.sessionid', 'ad_events', Q.PERSON_TAGGER_NAMES)})")

_KEYED_EVENTS = f"(SELECT *, {Q.primary_id()} AS user_id FROM ad_events WHERE {Q.has_id()})"

DEVICE_PROFILE_BUILD_SQL = f"""
SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM (
{Q.tag_union('e.user_id', _KEYED_EVENTS, Q.DEVICE_TAGGER_NAMES)}
) GROUP BY user_id, tag"""

DEVICE_PROFILE_MAP_SQL = f"""
SELECT user_id, map_from_entries(list(struct_pack(k := tag, v := weight))) AS tags
FROM ({DEVICE_PROFILE_BUILD_SQL}) GROUP BY user_id"""

DEVICE_PROFILE_DAILY_EXPORT_SQL = (f"SELECT user_id, tags, '2026-03-08' AS day FROM "
                                   f"({Q.serialize('user_id', '(' + DEVICE_PROFILE_BUILD_SQL + ')')})")

PROFILE_SERIALIZE_SQL = Q.serialize("user_id", "profile_cells")

PROFILE_CELL_UPSERT_SQL = f"""
WITH fresh AS (SELECT * FROM ({DEVICE_PROFILE_BUILD_SQL}) WHERE {Q.nb('user_id')})
SELECT p.user_id, p.tag, p.weight FROM profile_cells p
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.user_id = p.user_id AND f.tag = p.tag)
UNION ALL SELECT user_id, tag, weight FROM fresh"""

IDENTITY_VERTICES_SQL = f"""
SELECT sessionid, CAST(pos - 1 AS INTEGER) AS pos, ids[pos] AS user_id, pos = 1 AS carries_tags
FROM (SELECT sessionid, ids, unnest(range(1, len(ids) + 1)) AS pos FROM ({ALL_USER_IDS_SQL}))"""

IDENTITY_EDGES_SQL = f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({ALL_USER_IDS_SQL})"

# Connected components by reachability closure: each ID's label is the smallest reachable ID.
IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE edges AS ({IDENTITY_EDGES_SQL}),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(a, b) AS (SELECT a, a FROM und UNION SELECT r.a, u.b FROM reach r JOIN und u ON r.b = u.a)
SELECT a AS user_id, min(b) AS person_id FROM reach GROUP BY a"""

PERSON_MEMBERS_SQL = f"""
WITH labels AS ({IDENTITY_COMPONENTS_SQL}),
ev AS (SELECT l.person_id, count(*) AS n FROM ({PRIMARY_USER_ID_SQL}) p JOIN labels l ON l.user_id = p.user_id
       GROUP BY l.person_id)
SELECT l.person_id, list_sort(list(l.user_id)) AS members, CAST(count(*) AS BIGINT) AS n_ids,
       CAST(coalesce(any_value(ev.n), 0) AS BIGINT) AS n_events
FROM labels l LEFT JOIN ev ON ev.person_id = l.person_id GROUP BY l.person_id"""

PERSON_PROFILE_BUILD_SQL = f"""
WITH labels AS ({IDENTITY_COMPONENTS_SQL}),
tags AS ({Q.tag_union('e.user_id', _KEYED_EVENTS, Q.PERSON_TAGGER_NAMES)})
SELECT person_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (
  SELECT l.person_id, t.tag, 1 AS weight FROM tags t JOIN labels l ON l.user_id = t.user_id
  UNION ALL SELECT person_id, user_id, 0 FROM labels
) GROUP BY person_id, tag"""

PERSON_PROFILE_STORE_SQL = (f"SELECT person_id, tags, '2026-03-08' AS day FROM "
                            f"({Q.serialize('person_id', '(' + PERSON_PROFILE_BUILD_SQL + ')')})")

_ITEMS = "regexp_extract_all(tags, '(?s)(.*?):([0-9]+)(?:,|\\z)', {})"

PROFILE_HISTORY_MERGE_SQL = f"""
WITH d AS (SELECT *, dense_rank() OVER (ORDER BY day DESC) - 1 AS age FROM profile_days WHERE day <= '2026-03-07'),
items AS (SELECT user_id, day, age, unnest({_ITEMS.format(1)}) AS tag, unnest({_ITEMS.format(2)}) AS weight FROM d)
SELECT user_id, tag, sum(CAST(weight AS DOUBLE) * pow(0.8, age)) AS weight, max(day) AS last_day FROM items GROUP BY user_id, tag"""
