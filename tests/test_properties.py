"""Column functions against brute-force Python versions on generated inputs."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adsight.functions.geohash import GEOHASH_ALPHABET, with_geohash
from adsight.functions.text import JVM_WHITESPACE, lenient_int, not_blank

_INT = re.compile(r"[+-]?[0-9]+")


def int_like(text):
    if text is None or not _INT.fullmatch(text):
        return 0
    value = int(text)
    return value if -2**31 <= value < 2**31 else 0


def has_text(text):
    return text is not None and any(ch not in JVM_WHITESPACE for ch in text)


def loop_geohash(lat, lon):
    """The cell formula with a per-bit interleaving loop: 20 bits each, longitude first.

    Quantising uses the same floating-point arithmetic as the job, so points a
    rounding error away from a cell edge land in the same cell.
    """
    top = 2 ** 20 - 1
    qx = min(max(math.floor((lon + 180) / 360 * 2 ** 20), 0), top)
    qy = min(max(math.floor((lat + 90) / 180 * 2 ** 20), 0), top)
    bits = []
    for b in range(19, -1, -1):
        bits += [(qx >> b) & 1, (qy >> b) & 1]
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[k:k + 5])), 2)] for k in range(0, 40, 5))


texts = st.one_of(st.none(), st.text(alphabet="0123456789+-. e\t　x ", max_size=12),
                  st.integers(-2**33, 2**33).map(str))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_lenient_int_and_blank_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(lenient_int(F.col("t")).alias("i"), not_blank(F.col("t")).alias("b")).collect()
    assert [r.i for r in rows] == [int_like(v) for v in values]
    assert [r.b for r in rows] == [has_text(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(3, 54), st.floats(73, 135)), min_size=1, max_size=40))
def test_geohash_matches_bit_loop(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r.geohash for r in with_geohash(df, F.col("lon"), F.col("lat")).collect()]
    assert got == [loop_geohash(lat, lon) for lat, lon in points]


def python_keyword_tags(keywords, stop):
    if keywords is None:
        return []
    return ["K" + w for w in keywords.split("|")
            if 3 <= len(w.encode("utf-16-le")) // 2 <= 8 and w not in stop]


words = st.text(alphabet="ab 电视\U0001F600|,", max_size=30)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), words), min_size=1, max_size=30))
def test_keywords_and_lengths_match_python(spark, values):
    from adsight.functions.text import utf16_length
    from adsight.operators.tags import ALL_TAGGERS, tag_events
    stop = {"电视", " ab", "abc"}
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "sessionid string, keywords string")
    stop_df = spark.createDataFrame([(w,) for w in stop], "word string")
    got = sorted((r.sessionid, r.tag) for r in tag_events(df, [ALL_TAGGERS["tag_keywords"]], ["sessionid"],
                                                           stop_words=stop_df).collect())
    want = sorted((str(i), t) for i, v in enumerate(values) for t in python_keyword_tags(v, stop))
    assert got == want
    lengths = [r[0] for r in df.select(utf16_length(F.col("keywords"))).collect()]
    assert lengths == [None if v is None else len(v.encode("utf-16-le")) // 2 for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet="s,1 ", max_size=20),
                          st.integers(80, 90).flatmap(lambda n: st.text(alphabet=",,,,,,s", min_size=n, max_size=n + 5))),
                min_size=1, max_size=20))
def test_line_split_matches_python(spark, lines):
    from adsight.sources.logtext import log_line_split
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(tuple(r.fields) for r in log_line_split(df).collect())
    want = sorted(tuple(x.split(",")) for x in lines if len(x) >= 85 and len(x.split(",")) >= 85)
    assert got == want


fields = st.text(alphabet="ab1 ", max_size=3)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2"]), st.lists(fields, min_size=0, max_size=6)),
                min_size=0, max_size=30))
def test_dictionary_last_line_wins(spark, entries):
    from adsight.sources.dictionaries import app_dict_load
    rows = [(path, i + 1, "\t".join(f)) for i, (path, f) in enumerate(entries)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    want = {}
    for path, no, line in sorted(rows):
        f = line.split("\t")
        if len(f) > 4 and f[4] != "":
            want[f[4]] = f[1]
    assert dict((r.appid, r.app_name) for r in app_dict_load(df).collect()) == want


cells = st.lists(st.tuples(st.sampled_from(["u1", "u2", " ", ""]), st.sampled_from(["a", "b", "c"]),
                           st.integers(0, 5)), max_size=12)


@settings(max_examples=20, deadline=None)
@given(cells, cells)
def test_cell_upsert_matches_dict_merge(spark, stored, fresh):
    from adsight.operators.profiles import profile_cell_upsert
    stored = list({(u, t): w for u, t, w in stored}.items())
    fresh = list({(u, t): w for u, t, w in fresh}.items())
    schema = "user_id string, tag string, weight bigint"
    s = spark.createDataFrame([(u, t, w) for (u, t), w in stored], schema)
    f = spark.createDataFrame([(u, t, w) for (u, t), w in fresh], schema)
    want = dict(stored)
    want.update({k: w for k, w in fresh if k[0].strip() != ""})
    got = {(r.user_id, r.tag): r.weight for r in profile_cell_upsert(s, f).collect()}
    assert got == want and profile_cell_upsert(s, f).count() == len(want)
