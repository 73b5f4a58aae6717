"""Comparison helpers: results as multisets of normalised rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["ad_events", "bid_log", "app_dict_lines", "app_names", "stop_words", "area_cache", "geo_responses",
          "stream_records", "offset_ledger", "graph_vertices", "graph_edges", "profile_cells", "profile_days"]


def norm(v):
    """Nested structs and maps both become sorted (key, value) pairs."""
    if isinstance(v, Row):
        return norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(data_dir: str, sql: str, struct_columns: bool = False) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(data_dir, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
