"""Live ingestion from Kafka with a resumable offset ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adsight.streaming.consumer import LedgerConsumer
from adsight.streaming.sources import BATCH_SECONDS, kafka_records, starting_offsets


def run_kafka_ingest(spark: SparkSession, brokers: str, topics: dict[str, int], *, state_root: str,
                     group_id: str, saved_ledger: DataFrame | None = None,
                     with_kpi: bool = False) -> StreamingQuery:
    """Consume `topics` in 3-second batches, output each record once and keep the group's ledger.

    `topics` has each topic's number of partitions.

    A fresh run starts from the group's saved offsets (partitions without
    one from the earliest record); a restart continues from the stream
    checkpoint under `state_root`.  All partitions are always subscribed.
    """
    consumer = LedgerConsumer(state_root, group_id, saved_ledger, with_kpi)
    saved = starting_offsets(saved_ledger, group_id, topics) if saved_ledger is not None else None
    records = kafka_records(spark, brokers, list(topics), partitions=sum(topics.values()), saved_offsets=saved)
    return consumer.start(records, f"{state_root.rstrip('/')}/checkpoint", processingTime=f"{BATCH_SECONDS} seconds")
