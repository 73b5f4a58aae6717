"""Report jobs over the typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.plans import sqltext as Q
from adsight.operators import reports as R
from adsight.operators.dimensions import app_name_resolve as _resolve
from adsight.operators.dimensions import dictionary_upsert
from adsight.sources import dictionaries as D
from adsight.sources.logtext import log_line_split as _split, ingest_log, number_faults, rejected_lines, scan_log_text
from adsight.sources.sinks import sink_jdbc, sink_json_partitioned, write_version, read_current
from adsight.sources.tables import load_events, read_table
from adsight.session import scratch_path


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.app_dict_load(read_table(spark, data_dir, "app_dict_lines"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.stopwords_load(read_table(spark, data_dir, "stop_words"))


def log_line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(read_table(spark, data_dir, "bid_log"))


def log_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events from the raw log text files in the folder (or glob) `data_dir`."""
    return ingest_log(scan_log_text(spark, data_dir))


def app_dict_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the app dictionary text files in the folder (or glob) `data_dir`, as the table app_dict_lines has them."""
    return D.app_dict_lines_from_files(spark, data_dir)


def stop_word_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the stop-word text files in the folder (or glob) `data_dir`, as the table stop_words has them."""
    return D.stopwords_from_files(spark, data_dir)


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bid log lines to the typed 85-column event table."""
    return ingest_log(read_table(spark, data_dir, "bid_log"))


def log_load_audit(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per number column, how many loaded fields are empty or malformed and so become 0.

    Lines that are not loaded are written unchanged to the new folder `quarantine`.
    """
    lines = read_table(spark, data_dir, "bid_log")
    rejected_lines(lines).write.parquet(quarantine or scratch_path(spark, "rejected_lines"))
    return number_faults(_split(lines))


def event_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.event_measures(load_events(spark, data_dir))


def network_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_by_network(load_events(spark, data_dir))


def network_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview(network_kpi_report(spark, data_dir), ["networkmannername"])


def app_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_by_app(load_events(spark, data_dir), app_dictionary(spark, data_dir))


def app_name_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load_events(spark, data_dir).select("sessionid", "appid", "appname")
    return _resolve(events, app_dictionary(spark, data_dir)).select("sessionid", "appid", "app_name")


def kpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_by_region(load_events(spark, data_dir))


def kpi_by_app_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures per raw app id, with whether the dictionary knows the id."""
    report = R.kpi_report(load_events(spark, data_dir), ["appid"])
    known = app_dictionary(spark, data_dir).select("appid", F.lit(True).alias("in_dictionary"))
    return (report.join(known, "appid", "left")
            .withColumn("in_dictionary", F.coalesce(F.col("in_dictionary"), F.lit(False))))


def kpi_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_by_channel(load_events(spark, data_dir))


def kpi_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_by_carrier(load_events(spark, data_dir))


def kpi_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_total(load_events(spark, data_dir))


def kpi_legacy_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_legacy_layout(network_kpi_report(spark, data_dir))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_counts(load_events(spark, data_dir))


def region_count_export(spark: SparkSession, data_dir: str, *, jdbc_url: str | None = None,
                        jdbc_table: str = "region_counts", jdbc_properties: dict[str, str] | None = None,
                        json_path: str | None = None) -> DataFrame:
    """Region counts (through a SQL view), appended to a JDBC table and optionally written as partitioned JSON."""
    report = R.region_counts_sql(load_events(spark, data_dir))
    if jdbc_url:
        sink_jdbc(report, jdbc_url, jdbc_table, jdbc_properties or {})
    if json_path:
        sink_json_partitioned(report, json_path, ["provincename", "cityname"])
    return report


def app_dict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_dictionary(spark, data_dir)


def stopwords_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_words(spark, data_dir)


def app_dict_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the loaded dictionary into the stored one and store the result as a new version.

    The stored dictionary is the store's current version when there is one,
    otherwise the `app_names` table.
    """
    root = store_root or scratch_path(spark, "app_dictionary")
    stored = read_current(spark, root)
    if stored is None:
        stored = read_table(spark, data_dir, "app_names")
    merged = dictionary_upsert(stored, app_dictionary(spark, data_dir))
    return spark.read.parquet(write_version(merged, root))


# Reference SQL (DuckDB, over views named like the tables) that the tests compare the jobs with.

LOG_LINE_SPLIT_SQL = """
SELECT string_split(line, ',') AS fields FROM bid_log
WHERE length(line) >= 85 AND len(string_split(line, ',')) >= 85"""

LOG_INGEST_SQL = Q.typed_events_sql("bid_log")

LOG_LOAD_AUDIT_SQL = Q.number_faults_sql("bid_log")

APP_DICT_LOAD_SQL = f"SELECT appid, app_name FROM {Q.APP_DICT}"

STOPWORDS_LOAD_SQL = "SELECT DISTINCT word FROM stop_words"

APP_NAME_RESOLVE_SQL = f"SELECT e.sessionid, e.appid, {Q.resolved_app()} AS app_name FROM ad_events e {Q.app_join()}"

EVENT_MEASURES_SQL = f"SELECT sessionid,\n  {Q.measure_values()}\nFROM ad_events"

NETWORK_KPI_REPORT_SQL = f"""
SELECT {Q.NETWORK_KEY} AS networkmannername,
  {Q.measure_aggs()}
FROM ad_events GROUP BY 1"""

NETWORK_REPORT_PREVIEW_SQL = f"SELECT * FROM ({NETWORK_KPI_REPORT_SQL}) ORDER BY networkmannername LIMIT 20"

APP_KPI_REPORT_SQL = f"""
SELECT {Q.resolved_app()} AS app_name,
  {Q.measure_aggs()}
FROM ad_events e {Q.app_join()} GROUP BY 1"""

KPI_BY_REGION_SQL = f"""
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  {Q.measure_aggs()}
FROM ad_events GROUP BY 1, 2"""

KPI_BY_APP_ID_SQL = f"""
SELECT r.*, d.appid IS NOT NULL AS in_dictionary FROM (
  SELECT coalesce(appid, '') AS appid,
    {Q.measure_aggs()}
  FROM ad_events GROUP BY 1) r
LEFT JOIN {Q.APP_DICT} d ON d.appid = r.appid"""

KPI_BY_CHANNEL_SQL = f"""
SELECT coalesce(channelid, '') AS channelid,
  {Q.measure_aggs()}
FROM ad_events GROUP BY 1"""

KPI_BY_CARRIER_SQL = f"""
SELECT coalesce(ispname, '') AS ispname,
  {Q.measure_aggs()}
FROM ad_events GROUP BY 1"""

KPI_TOTAL_SQL = f"SELECT\n  {Q.measure_aggs()}\nFROM ad_events"

KPI_LEGACY_LAYOUT_SQL = f"""
SELECT networkmannername, CAST(raw_requests AS DOUBLE) AS raw_requests,
  CAST(valid_requests AS DOUBLE) AS valid_requests, CAST(ad_requests AS DOUBLE) AS ad_requests,
  CAST(impressions + clicks AS DOUBLE) AS bids, CAST(0 AS DOUBLE) AS wins, CAST(bids AS DOUBLE) AS ad_spend,
  CAST(wins AS DOUBLE) AS ad_cost, ad_spend AS impressions, ad_cost AS clicks
FROM ({NETWORK_KPI_REPORT_SQL})"""

REGION_COUNT_EXPORT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS ct, coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname
FROM ad_events GROUP BY 2, 3"""

APP_DICT_REFRESH_SQL = f"""
WITH loaded AS ({APP_DICT_LOAD_SQL})
SELECT appid, app_name FROM app_names WHERE appid NOT IN (SELECT appid FROM loaded)
UNION ALL SELECT appid, app_name FROM loaded"""
