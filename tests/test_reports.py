"""Report semantics: measure conditions, legacy layout, totals and app-name merging."""

from pyspark.sql import functions as F

from adsight.operators import reports as R
from adsight.schema import EVENT_SCHEMA
from adsight.sources.dictionaries import app_dict_load


def events(spark, rows):
    """Events with only the given columns set; everything else null."""
    full = []
    names = [f.name for f in EVENT_SCHEMA.fields]
    for r in rows:
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def test_clicks_are_not_impressions(spark):
    df = events(spark, [dict(requestmode=2, iseffective=1), dict(requestmode=3, iseffective=1),
                        dict(requestmode=3, iseffective=None)])
    row = R.kpi_total(df).first()
    assert (row.impressions, row.clicks) == (1, 1)


def test_money_and_wins(spark):
    df = events(spark, [
        dict(iseffective=1, isbilling=1, iswin=1, adorderid=0, winprice=1500.0, adpayment=700.0),
        dict(iseffective=1, isbilling=1, iswin=1, adorderid=3, winprice=None, adpayment=300.0),
        dict(iseffective=1, isbilling=0, iswin=1, adorderid=3, winprice=9999.0),
    ])
    row = R.kpi_total(df).first()
    assert row.wins == 1 and row.ad_spend == 1.5 and row.ad_cost == 1.0 and row.bids == 0


def test_empty_input_gives_one_zero_row(spark):
    rows = R.kpi_total(events(spark, [])).collect()
    assert len(rows) == 1 and rows[0].raw_requests == 0 and rows[0].ad_spend == 0.0


def test_legacy_layout_shifts_labels(spark):
    df = events(spark, [dict(networkmannername="未知", requestmode=2, iseffective=1, isbilling=1, isbid=1,
                             iswin=1, adorderid=1, winprice=2000.0, adpayment=1000.0)])
    report = R.kpi_by_network(df)
    assert report.first().networkmannername == "其他"
    legacy = R.kpi_legacy_layout(report).first()
    assert legacy.bids == 1.0 and legacy.wins == 0.0 and legacy.ad_spend == 1.0 and legacy.ad_cost == 1.0
    assert legacy.impressions == 2.0 and legacy.clicks == 1.0


def test_grouped_reports_add_up_to_total(spark, sf001):
    from adsight.sources.tables import load_events
    ev = load_events(spark, sf001)
    total = R.kpi_total(ev).first()
    for report in (R.kpi_by_network(ev), R.kpi_by_region(ev), R.kpi_by_carrier(ev), R.kpi_by_channel(ev)):
        sums = report.agg(*[F.sum(c).alias(c) for c in ("raw_requests", "wins", "ad_spend")]).first()
        assert sums.raw_requests == total.raw_requests and sums.wins == total.wins
        assert abs(sums.ad_spend - total.ad_spend) < 1e-6


def test_app_report_merges_ids_sharing_a_name(spark):
    # Made-up dictionary lines, including a short and an empty one.
    lines = spark.createDataFrame([
        ("f1", 1, "x\tname0\tx\tx\tapp0"), ("f1", 2, "x\tname1\tx\tx\tapp1"), ("f2", 1, "x\tnews\tx\tx\tapp0"),
        ("f2", 2, "only\ttwo"), ("f2", 3, "")], "path string, line_no bigint, line string")
    d = app_dict_load(lines)
    assert sorted(tuple(r) for r in d.collect()) == [("app0", "news"), ("app1", "name1")]
    df = events(spark, [dict(appid="app0", appname="其他", requestmode=1, processnode=1),
                        dict(appid="app9", appname="news", requestmode=1, processnode=1),
                        dict(appid="app5", appname="其他", requestmode=1, processnode=1),
                        dict(appid="app1", appname="", requestmode=1, processnode=1)])
    got = {r.app_name: r.raw_requests for r in R.kpi_by_app(df, d).collect()}
    assert got == {"news": 2, "其他": 1, "": 1}
    assert sorted(tuple(r) for r in R.kpi_by_app(df, d).collect()) == sorted(
        tuple(r) for r in R.kpi_by_app_rowwise(df, d).collect())


def test_reports_survive_repartitioning(spark, sf001):
    from adsight.sources.tables import load_events
    ev = load_events(spark, sf001)
    shuffled = ev.repartition(13, "sessionid")
    for fn in (R.kpi_by_network, R.kpi_by_region, R.region_counts):
        a = sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r)) for r in fn(ev).collect())
        b = sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r)) for r in fn(shuffled).collect())
        assert a == b
