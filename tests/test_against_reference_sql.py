"""Every job that has reference SQL returns the same multiset of rows as DuckDB."""

import os

import pytest

from adsight.plans import audience, geo, graph, profiles, reports, streams
from tests.helpers import assert_same

CASES = [
    ("log_line_split", reports.log_line_split, reports.LOG_LINE_SPLIT_SQL),
    ("log_ingest", reports.log_ingest, reports.LOG_INGEST_SQL),
    ("app_dict_load", reports.app_dict_load, reports.APP_DICT_LOAD_SQL),
    ("stopwords_load", reports.stopwords_load, reports.STOPWORDS_LOAD_SQL),
    ("app_name_resolve", reports.app_name_resolve, reports.APP_NAME_RESOLVE_SQL),
    ("event_measures", reports.event_measures, reports.EVENT_MEASURES_SQL),
    ("network_kpi_report", reports.network_kpi_report, reports.NETWORK_KPI_REPORT_SQL),
    ("network_report_preview", reports.network_report_preview, reports.NETWORK_REPORT_PREVIEW_SQL),
    ("app_kpi_report", reports.app_kpi_report, reports.APP_KPI_REPORT_SQL),
    ("kpi_by_region", reports.kpi_by_region, reports.KPI_BY_REGION_SQL),
    ("kpi_by_app_id", reports.kpi_by_app_id, reports.KPI_BY_APP_ID_SQL),
    ("kpi_by_channel", reports.kpi_by_channel, reports.KPI_BY_CHANNEL_SQL),
    ("kpi_by_carrier", reports.kpi_by_carrier, reports.KPI_BY_CARRIER_SQL),
    ("kpi_total", reports.kpi_total, reports.KPI_TOTAL_SQL),
    ("kpi_legacy_layout", reports.kpi_legacy_layout, reports.KPI_LEGACY_LAYOUT_SQL),
    ("region_count_export", reports.region_count_export, reports.REGION_COUNT_EXPORT_SQL),
    ("app_dict_refresh", reports.app_dict_refresh, reports.APP_DICT_REFRESH_SQL),
    ("primary_user_id", profiles.primary_user_id_job, profiles.PRIMARY_USER_ID_SQL),
    ("all_user_ids", profiles.all_user_ids_job, profiles.ALL_USER_IDS_SQL),
    ("tag_ad_slot", profiles.tag_ad_slot, profiles.TAG_AD_SLOT_SQL),
    ("tag_app", profiles.tag_app, profiles.TAG_APP_SQL),
    ("tag_channel", profiles.tag_channel, profiles.TAG_CHANNEL_SQL),
    ("tag_os", profiles.tag_os, profiles.TAG_OS_SQL),
    ("tag_network", profiles.tag_network, profiles.TAG_NETWORK_SQL),
    ("tag_carrier", profiles.tag_carrier, profiles.TAG_CARRIER_SQL),
    ("tag_keywords", profiles.tag_keywords, profiles.TAG_KEYWORDS_SQL),
    ("tag_region", profiles.tag_region, profiles.TAG_REGION_SQL),
    ("tag_business_area", profiles.tag_business_area, profiles.TAG_BUSINESS_AREA_SQL),
    ("event_tags", profiles.event_tags, profiles.EVENT_TAGS_SQL),
    ("event_tags_person", profiles.event_tags_person, profiles.EVENT_TAGS_PERSON_SQL),
    ("device_profile_build", profiles.device_profile_build, profiles.DEVICE_PROFILE_BUILD_SQL),
    ("device_profile_map", profiles.device_profile_map, profiles.DEVICE_PROFILE_MAP_SQL),
    ("device_profile_daily_export", profiles.device_profile_daily_export, profiles.DEVICE_PROFILE_DAILY_EXPORT_SQL),
    ("profile_serialize", profiles.profile_serialize, profiles.PROFILE_SERIALIZE_SQL),
    ("profile_cell_upsert", profiles.profile_cell_upsert, profiles.PROFILE_CELL_UPSERT_SQL),
    ("identity_vertices", profiles.identity_vertices, profiles.IDENTITY_VERTICES_SQL),
    ("identity_edges", profiles.identity_edges, profiles.IDENTITY_EDGES_SQL),
    ("identity_components", profiles.identity_components, profiles.IDENTITY_COMPONENTS_SQL),
    ("person_members", profiles.person_members, profiles.PERSON_MEMBERS_SQL),
    ("person_profile_build", profiles.person_profile_build, profiles.PERSON_PROFILE_BUILD_SQL),
    ("person_profile_store", profiles.person_profile_store, profiles.PERSON_PROFILE_STORE_SQL),
    ("geo_bbox_filter", geo.geo_bbox_filter, geo.GEO_BBOX_FILTER_SQL),
    ("geo_cell_assign", geo.geo_cell_assign, geo.GEO_CELL_ASSIGN_SQL),
    ("business_area_lookup", geo.business_area_lookup, geo.BUSINESS_AREA_LOOKUP_SQL),
    ("area_cache_misses", geo.area_cache_misses, geo.AREA_CACHE_MISSES_SQL),
    ("business_area_backfill", geo.business_area_backfill, geo.BUSINESS_AREA_BACKFILL_SQL),
    ("geocode_validate", geo.geocode_validate, geo.GEOCODE_VALIDATE_SQL),
    ("business_area_extract", geo.business_area_extract, geo.BUSINESS_AREA_EXTRACT_SQL),
    ("poi_flatten", geo.poi_flatten, geo.POI_FLATTEN_SQL),
    ("poi_first_area_report", geo.poi_first_area_report, geo.POI_FIRST_AREA_REPORT_SQL),
    ("poi_type_report", geo.poi_type_report, geo.POI_TYPE_REPORT_SQL),
    ("graph_vertex_set", graph.graph_vertex_set, graph.GRAPH_VERTEX_SET_SQL),
    ("graph_components", graph.graph_components, graph.GRAPH_COMPONENTS_SQL),
    ("graph_component_listing", graph.graph_component_listing, graph.GRAPH_COMPONENT_LISTING_SQL),
    ("stream_log_ingest", streams.stream_log_ingest, streams.STREAM_LOG_INGEST_SQL),
    ("stream_offset_ledger", streams.stream_offset_ledger, streams.STREAM_OFFSET_LEDGER_SQL),
    ("stream_typed_events", streams.stream_typed_events, streams.STREAM_TYPED_EVENTS_SQL),
    ("stream_kpi_by_network", streams.stream_kpi_by_network, streams.STREAM_KPI_BY_NETWORK_SQL),
    ("log_load_audit", reports.log_load_audit, reports.LOG_LOAD_AUDIT_SQL),
    ("advertiser_reach_report", audience.advertiser_reach_report, audience.ADVERTISER_REACH_REPORT_SQL),
    ("audience_select", audience.audience_select, audience.AUDIENCE_SELECT_SQL),
    ("shared_id_report", audience.shared_id_report, audience.SHARED_ID_REPORT_SQL),
    ("tag_click_lift", audience.tag_click_lift, audience.TAG_CLICK_LIFT_SQL),
    ("stream_advertiser_spend", streams.stream_advertiser_spend, streams.STREAM_ADVERTISER_SPEND_SQL),
    ("stream_device_sessions", streams.stream_device_sessions, streams.STREAM_DEVICE_SESSIONS_SQL),
    ("click_attribution", audience.click_attribution, audience.CLICK_ATTRIBUTION_SQL),
    ("profile_history_merge", profiles.profile_history_merge, profiles.PROFILE_HISTORY_MERGE_SQL),
    ("area_nearest_fill", geo.area_nearest_fill, geo.AREA_NEAREST_FILL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name, job, sql):
    """The same on a small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the scale folders")
    assert_same(job(spark, odd), odd, sql)
