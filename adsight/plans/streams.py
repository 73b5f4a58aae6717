"""Stream jobs: consume the record table as a stream until it is drained."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.operators.reports import spend_by_hour
from adsight.operators.sessions import merge_sessions, session_pieces
from adsight.plans import sqltext as Q
from adsight.sources.logtext import ingest_log
from adsight.sources.tables import read_table, table_path
from adsight.session import scratch_path
from adsight.streaming.consumer import LedgerConsumer
from adsight.streaming.sources import capped_records, cut_batches, file_records

DEFAULT_GROUP = "report-loader"
KPI_GROUP = "network-kpi"
SPEND_GROUP = "advertiser-spend"
SESSION_GROUP = "device-sessions"


def _drain(spark: SparkSession, data_dir: str, job: str, group_id: str, topics: str | None, state_root: str | None,
           capped: bool = False, **kept) -> LedgerConsumer:
    """Read what is new in the record table.  With a `state_root` the next call of the same job and group goes on from there.

    With `capped`, batches hold at most 100 records of each partition for every one of their 3 seconds.
    """
    root = f"{(state_root or scratch_path(spark, 'stream')).rstrip('/')}/{job}/{quote(group_id, safe='')}"
    consumer = LedgerConsumer(root, group_id, read_table(spark, data_dir, "offset_ledger"), small_batches=capped, **kept)
    # A glob, so the file source can watch a single table file as well as a folder.
    records = file_records(spark, table_path(data_dir, "stream_records").rstrip("/")[:-1] + "[t]")
    if topics:
        records = records.where(F.col("topic").isin(topics.split(",")))
    if capped:
        cut_batches(records, f"{root}/landed", f"{root}/landed-checkpoint", availableNow=True).awaitTermination()
        records = capped_records(spark, f"{root}/landed")
    consumer.start(records, f"{root}/checkpoint", availableNow=True).awaitTermination()
    return consumer


def stream_log_ingest(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP, topics: str | None = None,
                      state_root: str | None = None) -> DataFrame:
    """Each record at or after the group's saved offsets, once: (topic, partition, offset, key, value).

    `topics` is a comma-separated list, all topics by default.
    """
    return _drain(spark, data_dir, "log-ingest", group_id, topics, state_root, capped=True).output(spark)


def stream_offset_ledger(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP, topics: str | None = None,
                         state_root: str | None = None) -> DataFrame:
    """The ledger after consuming the whole stream; other groups' rows unchanged."""
    return _drain(spark, data_dir, "offset-ledger", group_id, topics, state_root, capped=True).ledger(spark)


def stream_typed_events(spark: SparkSession, data_dir: str, group_id: str = KPI_GROUP, topics: str | None = None,
                        state_root: str | None = None) -> DataFrame:
    """Typed events parsed from every record of the stream, each (topic, partition, offset) once."""
    consumer = _drain(spark, data_dir, "typed-events", group_id, topics, state_root)
    return ingest_log(consumer.output(spark).select(F.col("value").alias("line")))


def stream_kpi_by_network(spark: SparkSession, data_dir: str, group_id: str = KPI_GROUP, topics: str | None = None,
                          state_root: str | None = None) -> DataFrame:
    """Network report over every record of the stream, kept as running totals."""
    return _drain(spark, data_dir, "network-kpi", group_id, topics, state_root, with_kpi=True).totals(spark)


def stream_advertiser_spend(spark: SparkSession, data_dir: str, group_id: str = SPEND_GROUP, topics: str | None = None,
                            state_root: str | None = None) -> DataFrame:
    """Auctions won and money spent per advertiser and hour; late records count in their own hour."""
    consumer = _drain(spark, data_dir, "advertiser-spend", group_id, topics, state_root, summaries={"spend": spend_by_hour})
    return (consumer.summary(spark, "spend").groupBy("advertisersid", "hour")
            .agg(F.sum("wins").alias("wins"), (F.sum("ad_spend") / 1000.0).alias("ad_spend")))


def stream_device_sessions(spark: SparkSession, data_dir: str, gap_seconds: int | str = 1800, group_id: str = SESSION_GROUP, topics: str | None = None,
                           state_root: str | None = None) -> DataFrame:
    """Each device's sessions: stretches of events no further than the gap apart, however late their records arrive."""
    gap = int(gap_seconds)
    consumer = _drain(spark, data_dir, f"device-sessions-{gap}", group_id, topics, state_root,
                      summaries={"sessions": lambda events: session_pieces(events, gap)})
    return merge_sessions(consumer.summary(spark, "sessions"), gap)


_LEDGER = "(SELECT topic, \"partition\", next_offset FROM offset_ledger WHERE group_id = '{g}')"

STREAM_LOG_INGEST_SQL = f"""
SELECT DISTINCT r.topic, r."partition", r."offset", r.key, r.value FROM stream_records r
LEFT JOIN {_LEDGER.format(g=DEFAULT_GROUP)} l ON l.topic = r.topic AND l."partition" = r."partition"
WHERE l.next_offset IS NULL OR r."offset" >= l.next_offset"""

STREAM_OFFSET_LEDGER_SQL = f"""
WITH consumed AS ({STREAM_LOG_INGEST_SQL})
SELECT group_id, topic, "partition", max(next_offset) AS next_offset FROM (
  SELECT group_id, topic, "partition", next_offset FROM offset_ledger
  UNION ALL
  SELECT '{DEFAULT_GROUP}', topic, "partition", max("offset") + 1 FROM consumed GROUP BY topic, "partition"
) GROUP BY group_id, topic, "partition" """


STREAM_TYPED_EVENTS_SQL = Q.typed_events_sql(
    '(SELECT DISTINCT topic, "partition", "offset", value AS line FROM stream_records)')

STREAM_KPI_BY_NETWORK_SQL = f"""
SELECT {Q.NETWORK_KEY} AS networkmannername,
  {Q.measure_aggs()}
FROM ({Q.typed_events_sql('(SELECT DISTINCT topic, "partition", "offset", value AS line FROM stream_records)')})
GROUP BY 1"""

STREAM_ADVERTISER_SPEND_SQL = f"""
SELECT advertisersid, hour, CAST(count_if(adorderid <> 0) AS BIGINT) AS wins, sum(winprice) / 1000 AS ad_spend
FROM ({Q.typed_events_sql('(SELECT DISTINCT topic, "partition", "offset", "timestamp", value AS line FROM stream_records)', "date_trunc('hour', \"timestamp\") AS hour")})
WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 GROUP BY advertisersid, hour"""

_RECORD_EVENTS = Q.typed_events_sql('(SELECT DISTINCT topic, "partition", "offset", "timestamp" AS t, value AS line FROM stream_records)', "t")

STREAM_DEVICE_SESSIONS_SQL = f"""
WITH e AS (SELECT {Q.primary_id()} AS user_id, t, requestmode = 3 AND iseffective = 1 AS click FROM ({_RECORD_EVENTS}) WHERE {Q.has_id()}),
opened AS (SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM e WINDOW w AS (PARTITION BY user_id ORDER BY t)),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM opened)
SELECT user_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS events, count_if(click)::BIGINT AS clicks
FROM numbered GROUP BY user_id, session"""
