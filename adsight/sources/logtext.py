"""Raw comma-separated bidding logs: read, split and type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.functions.text import is_double, is_int, lenient_double, lenient_int
from adsight.schema import EVENT_COLUMNS, N_FIELDS


def scan_log_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at `path`, as column `line`."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def log_line_split(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Split each line at every comma (no quoting), keeping empty fields.

    A line is kept when it has at least 85 fields and at least 85 characters,
    so a line of 84 commas is dropped while 's' plus 84 commas is kept.
    `keep` names columns that go along.
    """
    line = F.col(line_col)
    fields = F.split(line, ",", -1)
    return (lines.where(F.length(line) >= N_FIELDS)
            .select(*keep, fields.alias("fields"))
            .where(F.size("fields") >= N_FIELDS))


def _typed(field: Column, kind: str) -> Column:
    if kind == "int":
        return lenient_int(field)
    if kind == "double":
        return lenient_double(field)
    return field


def log_typed(split: DataFrame, fields_col: str = "fields", keep: Sequence[str] = ()) -> DataFrame:
    """Name and type fields 0-84 of each split line; extra fields are ignored.

    Text stays exact; a bad or overflowing int and a bad double become 0.
    """
    fields = F.col(fields_col)
    return split.select(*keep, *[_typed(fields.getItem(i), kind).alias(name)
                          for i, (name, kind) in enumerate(EVENT_COLUMNS)])


def ingest_log(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Raw lines to typed events in one narrow stage."""
    return log_typed(log_line_split(lines, line_col, keep), keep=keep)


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that `log_line_split` drops, text unchanged; a null line is among them."""
    line = F.col(line_col)
    kept = (F.length(line) >= N_FIELDS) & (F.size(F.split(line, ",", -1)) >= N_FIELDS)
    return lines.where(~F.coalesce(kept, F.lit(False))).select(line)


def number_faults(split: DataFrame, fields_col: str = "fields") -> DataFrame:
    """(column_name, position, empty, malformed) per number column: fields that `log_typed` replaces with 0.

    All columns are counted in one pass, with one row of counts per task.
    """
    valid = {"int": is_int, "double": is_double}
    numbers = [(i, name, kind) for i, (name, kind) in enumerate(EVENT_COLUMNS) if kind in valid]
    field = lambda i: F.col(fields_col).getItem(i)
    counts = split.agg(*[F.count_if(field(i) == "").alias(f"empty_{i}") for i, *_ in numbers],
                       *[F.count_if((field(i) != "") & ~valid[kind](field(i))).alias(f"malformed_{i}") for i, _, kind in numbers])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(i).alias("position"), F.col(f"empty_{i}").alias("empty"), F.col(f"malformed_{i}").alias("malformed"))
        for i, name, _ in numbers])))
