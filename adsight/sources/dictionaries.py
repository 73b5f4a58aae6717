"""Side data: the app dictionary and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def app_dict_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read dictionary text files as (path, line_no, line), numbering lines per file.

    Each file is read whole so that line order is known; dictionary files are
    small side data, which the broadcast of the loaded dictionary needs anyway.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value"))
    # Lines end at \n, \r\n or \r, as in Spark's line-based text reader; a final terminator ends the last line.
    text = F.regexp_replace("value", r"(\r\n|\r|\n)\z", "")
    lines = files.select("path", F.posexplode(F.split(text, r"\r\n|\r|\n", -1)))
    return lines.select("path", (F.col("pos") + 1).cast("long").alias("line_no"), F.col("col").alias("line"))


def app_dict_load(dict_lines: DataFrame) -> DataFrame:
    """App id to name from tab-separated lines; field 4 is the id, field 1 the name.

    Lines without a non-empty field 4 are dropped.  When an id occurs again,
    the last line in file order (path, then line number) wins.
    """
    fields = F.split(F.col("line"), "\t", -1)
    entries = (dict_lines
               .select("path", "line_no", fields.alias("f"))
               .select(F.get("f", 4).alias("appid"), F.get("f", 1).alias("app_name"),
                       F.struct("path", "line_no").alias("position"))
               .where(F.col("appid").isNotNull() & (F.col("appid") != "")))
    return entries.groupBy("appid").agg(F.max_by("app_name", "position").alias("app_name"))


def stopwords_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Stop words from text files, one untrimmed word per line."""
    return stopwords_load(spark.read.text(path).withColumnRenamed("value", "word"))


def stopwords_load(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct exact words: no trimming or case folding; the empty word is kept."""
    return words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
