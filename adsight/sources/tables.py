"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsight.schema import EVENT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed event table with the fixed 85-column schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "ad_events"))
