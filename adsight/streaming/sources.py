"""Streaming sources of (key, value, topic, partition, offset, timestamp) records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RECORD_SCHEMA = ("key string, value string, topic string, partition int, offset bigint, "
                 "timestamp timestamp_ntz")

# Ingestion rate of the original consumer: records per second per partition, and the batch interval.
RECORDS_PER_SECOND_PER_PARTITION = 100
BATCH_SECONDS = 3


def max_offsets_per_trigger(partitions: int, per_second: int = RECORDS_PER_SECOND_PER_PARTITION,
                            seconds: int = BATCH_SECONDS) -> int:
    """The source's cap is a total over all partitions, so scale the per-partition rate."""
    return per_second * seconds * partitions


def starting_offsets(ledger: DataFrame, group_id: str, subscribed: dict[str, int] | None = None) -> str | None:
    """`startingOffsets` JSON from a group's saved offsets; None when nothing is saved.

    `subscribed` has the number of partitions of each topic read.  The source
    wants all of these named, and no others: those without a saved offset
    start from the earliest record (-2).  The ledger has one row per (group,
    topic, partition), so this is small.
    """
    rows = ledger.where(F.col("group_id") == group_id).select("topic", "partition", "next_offset").collect()
    if not rows:
        return None
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["next_offset"])
    if subscribed is not None:
        spec = {topic: {str(p): spec.get(topic, {}).get(str(p), -2) for p in range(n)} for topic, n in subscribed.items()}
    return json.dumps(spec)


def kafka_records(spark: SparkSession, brokers: str, topics: list[str], *, partitions: int,
                  saved_offsets: str | None = None) -> DataFrame:
    """Subscribe to topics (all partitions, always), starting from saved offsets or the earliest.

    Partitions missing from the saved offsets start from the earliest record.
    Batches hold at most 100 records per second per partition over 3 seconds.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", saved_offsets or "earliest")
              .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger(partitions))))
    return reader.load().select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                                "partition", "offset", F.col("timestamp").cast("timestamp_ntz"))


def file_records(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landing as Parquet files at `path` (a folder or glob), each file read once."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def cut_batches(records: DataFrame, path: str, checkpoint_location: str,
                most: int = RECORDS_PER_SECOND_PER_PARTITION * BATCH_SECONDS, **trigger) -> StreamingQuery:
    """Store landing records anew under `path`, as files with at most `most` records of each partition.

    A landing file may hold any number of records, and the file source reads it
    whole.  `capped_records` reads these files one for each batch instead.  A stop between
    two batches loses nothing, as the stream's checkpoint says which files are read.
    """
    place = F.row_number().over(Window.partitionBy("topic", "partition").orderBy("offset"))

    def cut(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("cut", F.floor((place - 1) / most)).repartition("cut")
         .write.mode("overwrite").partitionBy("cut").parquet(f"{path}/batch={batch_id}"))

    # The reader needs a folder to watch before the first record lands.
    records.sparkSession.createDataFrame([], RECORD_SCHEMA).write.mode("ignore").parquet(f"{path}/batch=none/cut=none")
    writer = records.writeStream.foreachBatch(cut).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(**trigger) if trigger else writer).start()


def capped_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that `cut_batches` stores under `path`, one of its files in each batch."""
    return file_records(spark, f"{path}/batch=*/cut=*", max_files_per_trigger=1)
