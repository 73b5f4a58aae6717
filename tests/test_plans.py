"""Physical plans: pruned scans, broadcast side tables, no Python evaluation."""

import contextlib
import io

import pytest

from adsight.plans import geo, profiles, reports
from tests.test_against_reference_sql import CASES

_STREAMS = {"stream_log_ingest", "stream_offset_ledger", "stream_kpi_by_network"}
_STORES = {"app_dict_refresh", "profile_cell_upsert", "device_profile_daily_export", "person_profile_store",
           "business_area_backfill"}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_scan_reads_only_needed_columns(spark, sf001):
    text = plan(reports.network_kpi_report(spark, sf001))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for col in ("networkmannername", "requestmode", "processnode", "winprice", "adpayment"):
        assert col in schema
    for col in ("title", "keywords", "imei", "sessionid", "appname"):
        assert col not in schema


def test_profile_plan_broadcasts_side_tables_and_aggregates_partially(spark, sf001):
    text = plan(profiles.device_profile_build(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "partial_sum" in text
    assert "SortMergeJoin" not in text


def test_area_lookup_is_a_broadcast_join(spark, sf001):
    assert "BroadcastHashJoin" in plan(geo.business_area_lookup(spark, sf001))


@pytest.mark.parametrize("name,job", [(n, j) for n, j, _ in CASES if n not in _STREAMS | _STORES],
                         ids=[n for n, _, _ in CASES if n not in _STREAMS | _STORES])
def test_no_python_evaluation(spark, sf001, name, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, name
