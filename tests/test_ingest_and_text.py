"""Raw-log splitting, lenient number parsing and the blank test."""

from pyspark.sql import functions as F

from adsight.functions.text import lenient_double, lenient_int, not_blank, utf16_length
from adsight.sources.logtext import ingest_log, log_line_split


def test_line_filter_vectors(spark):
    # Made-up log lines, some deliberately malformed.
    lines = ["", ",".join(["x"] * 84), "," * 84, "s" + "," * 84, ",".join(["y"] * 86),
             '"a,b"' + "," * 84]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    kept = [r.fields for r in log_line_split(df).collect()]
    assert len(kept) == 3
    sizes = sorted(len(f) for f in kept)
    assert sizes == [85, 86, 86]
    assert ["s"] + [""] * 84 in kept
    # A quoted comma still splits, shifting later fields.
    assert ['"a', 'b"'] + [""] * 84 in kept


def test_typed_fields_default_to_zero(spark):
    df = spark.createDataFrame([("s" + "," * 84,)], "line string")
    row = ingest_log(df).first()
    assert row.sessionid == "s" and row.requestmode == 0 and row.winprice == 0.0 and row.appname == ""


def test_number_vectors(spark):
    texts = ["12", "+5", "-7", " 12", "12 ", "1.5", "1e3", "2147483648", "", "abc", "0x10", None, "1_000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(lenient_int(F.col("t")).alias("i"), lenient_double(F.col("t")).alias("d")).collect()
    ints = [r.i for r in rows]
    doubles = [r.d for r in rows]
    assert ints == [12, 5, -7, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]
    assert doubles == [12.0, 5.0, -7.0, 12.0, 12.0, 1.5, 1000.0, 2147483648.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_blank_and_utf16_length(spark):
    texts = ["", " ", "\t\n", "　", " ", "x", " x ", None, " "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(not_blank(F.col("t"))).collect()]
    # No-break spaces are not whitespace, so they count as text.
    assert got == [False, False, False, False, True, True, True, False, True]
    lengths = spark.createDataFrame([("abc",), ("\U0001F600\U0001F601",), ("电视剧",)], "w string")
    assert [r[0] for r in lengths.select(utf16_length(F.col("w"))).collect()] == [3, 4, 3]


def test_side_data_from_text_files(spark, scratch):
    import os

    from adsight.sources.dictionaries import app_dict_lines_from_files, app_dict_load, stopwords_from_files
    from adsight.sources.logtext import scan_log_text
    with open(os.path.join(scratch, "a.txt"), "w", encoding="utf-8") as f:
        f.write("0\tname0\tx\tx\tapp0\n\nshort\tline\n1\tname1 \tx\tx\tapp1\n")
    with open(os.path.join(scratch, "b.txt"), "w", encoding="utf-8") as f:
        f.write("2\tnews\tx\tx\tapp0\n")
    lines = app_dict_lines_from_files(spark, os.path.join(scratch, "*.txt"))
    assert sorted((r.line_no, r.line) for r in lines.collect())[:2] == [(1, "0\tname0\tx\tx\tapp0"),
                                                                        (1, "2\tnews\tx\tx\tapp0")]
    assert sorted(tuple(r) for r in app_dict_load(lines).collect()) == [("app0", "news"), ("app1", "name1 ")]
    words = os.path.join(scratch, "stop")
    os.makedirs(words)
    with open(os.path.join(words, "w.txt"), "w", encoding="utf-8") as f:
        f.write("电视剧\n x\nx\n电视剧\n\n")
    assert sorted(r.word for r in stopwords_from_files(spark, words).collect()) == ["", " x", "x", "电视剧"]
    assert scan_log_text(spark, words).count() == 5


def test_region_counts_through_sql_view(spark, sf001):
    from adsight.operators.reports import region_counts, region_counts_sql
    from adsight.sources.tables import load_events
    ev = load_events(spark, sf001)
    assert sorted(tuple(r) for r in region_counts_sql(ev).collect()) == sorted(tuple(r) for r in region_counts(ev).collect())


def test_dictionary_files_with_crlf_line_ends(spark, scratch):
    import os

    from adsight.sources.dictionaries import app_dict_lines_from_files, app_dict_load
    with open(os.path.join(scratch, "d.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("0\tname0\tx\tx\tapp0\r\n1\tname1\tx\tx\tapp1\r\n")
    lines = app_dict_lines_from_files(spark, os.path.join(scratch, "d.txt"))
    assert [r.line for r in lines.orderBy("line_no").collect()] == ["0\tname0\tx\tx\tapp0", "1\tname1\tx\tx\tapp1"]
    assert sorted(tuple(r) for r in app_dict_load(lines).collect()) == [("app0", "name0"), ("app1", "name1")]


def test_special_double_spellings(spark):
    import math
    texts = ["NaN", "nan", "Infinity", "-Infinity", "inf", " Infinity ", "1e999", "1.5d", "2f"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_double(F.col("t"))).collect()]
    assert math.isnan(got[0])
    assert got[1:] == [0.0, math.inf, -math.inf, 0.0, math.inf, math.inf, 1.5, 2.0]
