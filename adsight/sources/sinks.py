"""Writers: Parquet, JDBC, partitioned JSON, daily partitions and versioned stores."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sink_parquet(df: DataFrame, path: str) -> None:
    """Append Snappy Parquet; running it twice stores the rows twice."""
    df.write.mode("append").option("compression", "snappy").parquet(path)


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append a report to a relational table through Spark's JDBC writer."""
    df.write.mode("append").jdbc(url, table, properties=properties)


def sink_json_partitioned(df: DataFrame, path: str, columns: list[str], mode: str = "errorifexists") -> None:
    """Write JSON partitioned by `columns`; an empty partition value reads back as null."""
    df.write.mode(mode).partitionBy(*columns).json(path)


def _path_value(value: str) -> str:
    """A partition value as Spark spells it in folder names."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 0x20 or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value) or "__HIVE_DEFAULT_PARTITION__"


def write_day(df: DataFrame, root: str, day: str) -> None:
    """Store rows under partition `day=<day>`, replacing only that day.

    The store is created when absent; other days stay untouched, and a rerun
    of the same day replaces every row of that day.
    """
    # Written to the day's own folder: a dynamic overwrite would keep the old day if there are no new rows.
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/day={_path_value(day)}")


def read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned store with an explicit schema, so `day` stays a string."""
    return spark.read.schema(schema).parquet(root)


def _manifest(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version of a versioned store, or None."""
    try:
        row = spark.read.parquet(_manifest(root)).orderBy(F.col("version").desc()).select("path").first()
    except AnalysisException:
        return None
    return row["path"] if row else None


def write_version(df: DataFrame, root: str) -> str:
    """Write `df` as a new version of the store at `root` and return its path.

    The data is written first and only then recorded in the manifest, so
    readers keep reading the previous version until the new one is complete.
    """
    spark = df.sparkSession
    version = time.time_ns()
    path = f"{root.rstrip('/')}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(version, path)], "version long, path string")
    entry.coalesce(1).write.mode("append").parquet(_manifest(root))
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_version_path(spark, root)
    return spark.read.parquet(path) if path else None
