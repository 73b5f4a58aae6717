"""Nearest cells, similar devices and reach estimates against plain searches."""

import math
import random

from pyspark.sql import functions as F

from adsight.functions.geohash import GEOHASH_ALPHABET, with_geohash
from adsight.operators.attribution import reach_summaries, rolling_reach
from adsight.operators.nearest import nearest_cells
from adsight.plans import audience
from adsight.schema import ID_COLUMNS
from tests.helpers import duck_rows


def midpoint(cell):
    bits = "".join(f"{GEOHASH_ALPHABET.index(c):05b}" for c in cell)
    return (int(bits[::2], 2) + .5) / 2 ** 20 * 360 - 180, (int(bits[1::2], 2) + .5) / 2 ** 20 * 180 - 90


def metres(a, b):
    (x, y), (u, v) = (tuple(map(math.radians, midpoint(c))) for c in (a, b))
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2))


def test_nearest_cells_equal_a_plain_search_at_edges_and_poles(spark):
    rng = random.Random(6)
    points = [(rng.choice([179.9, -179.9, 0, 116]) + rng.uniform(-.1, .1), rng.choice([89.9, 40, 0, -60]) + rng.uniform(-.05, .05)) for _ in range(300)]
    cells = [r.geohash for r in with_geohash(spark.createDataFrame(points, "x double, y double"), F.col("x"), F.col("y")).collect()]
    missing, sources = cells[:150], cells[150:]
    table = lambda cells: spark.createDataFrame([(c,) for c in cells], "geohash string")
    # A cell in odd spelling is passed over.
    found = {r.geohash: r for r in nearest_cells(table(missing * 2), table([*sources, "wx4g0aaa", "short", None])).collect()}
    assert set(found) == set(missing)
    for cell in missing:
        least = min(metres(cell, s) for s in sources)
        assert abs(found[cell].distance_m - least) < 0.002
        assert found[cell].nearest_geohash == min(s for s in sources if metres(cell, s) <= least + 0.001)
    assert nearest_cells(table(missing), table([])).collect() == []


def test_reach_of_stored_days_is_close_to_exact_reach(spark, sf001):
    exact = {r[:2]: r[2:] for r in duck_rows(sf001, audience.ADVERTISER_ROLLING_REACH_SQL)}
    found = {(r.advertisersid, r.day): (r.impressions, r.reach) for r in audience.advertiser_rolling_reach(spark, sf001).collect()}
    assert set(found) == set(exact)
    assert all(found[k][0] == exact[k][0] and abs(found[k][1] - exact[k][1]) <= .05 * exact[k][1] for k in exact)


def test_reach_error_on_many_devices(spark):
    # Each of three days has 100,000 devices, half of them also seen on the day before.
    days = spark.range(300_000).select(F.lit(1).alias("advertisersid"), F.lit(2).alias("requestmode"), F.lit(1).alias("iseffective"),
                                       F.format_string("2026-03-%02d 10:00:00", F.floor(F.col("id") / 100_000) + 1).alias("requestdate"),
                                       (F.col("id") % 100_000 + 50_000 * F.floor(F.col("id") / 100_000)).cast("string").alias("imei"))
    for name, _ in ID_COLUMNS[1:]:
        days = days.withColumn(name, F.lit(None).cast("string"))
    got = {r.day.day: r.reach for r in rolling_reach(reach_summaries(days), 2).collect()}
    assert all(abs(got[d] - n) < .05 * n for d, n in ((1, 100_000), (2, 150_000), (3, 150_000)))
