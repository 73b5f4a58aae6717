"""A stream consumer that outputs each record once and keeps an offset ledger.

Every micro-batch:

1. drops records below the offset that the group had saved before the stream
   first began, repeats within the batch, and records that are already stored
   (same topic, partition, offset), in whatever order they arrive;
2. writes the rest under `values/run=<run>/batch=<id>`, replacing that folder,
   so a re-run batch does not duplicate output;
3. optionally adds the records to the running funnel measures per network, a
   full snapshot (`kpi/...`), and writes summaries of the batch's events, such as
   the spend of the hours in it (`<summary>/...`), which readers put together;
4. writes the updated ledger as a snapshot `ledger/...` after the output.

A run lasts as long as its stream checkpoint.  Batch ids start over with a new
checkpoint, but then the run is another one, and no folder is used twice.
Stored records are only looked up for those below the running ledger; later
ones cannot be stored yet.

A long stream has very many small batches, so what a batch costs whatever its size
counts most.  Ledgers have one row for each partition: the last one is kept at hand, and
its offsets are part of the queries, so no job sends them to the tasks.  A batch reads its
records once for their extent and once to store them, and writes the ledger: with
`small_batches` these are three jobs of one task each.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adsight.functions.measures import COUNT_MEASURES, MONEY_MEASURES, resum
from adsight.operators.reports import kpi_by_network
from adsight.session import cut_lineage
from adsight.sources.logtext import ingest_log

RECORD_KEY = ["topic", "partition", "offset"]
_LAST = (2 ** 62, 0)  # after every batch
LEDGER_SCHEMA = "group_id string, topic string, partition int, next_offset bigint"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest(spark: SparkSession, path: str, before: tuple[int, int]) -> DataFrame | None:
    """The newest snapshot written earlier than batch `before` (run, id), or None.

    Within a run the previous batch's snapshot is read directly; the search
    over all snapshots is only for a run's first batch.
    """
    run, batch = before
    if batch > 0:
        snapshot = _read(spark, f"{path}/run={run}/batch={batch - 1}")
        if snapshot is not None:
            return snapshot
    snapshots = _read(spark, path)
    if snapshots is None:
        return None
    last = snapshots.select(F.struct("run", "batch").alias("at")).where(F.col("at") < F.struct(F.lit(run), F.lit(batch))).agg(F.max("at").alias("at")).first()["at"]
    return None if last is None else snapshots.where((F.col("run") == last["run"]) & (F.col("batch") == last["batch"])).drop("run", "batch")


def _offset_of(saved: pa.Table, name: str, which: Callable[[int, int], int]) -> Column:
    """The offset in column `name` of a small ledger for a record's partition, null if it has none; `which` of two counts."""
    offsets: dict[str, int] = {}
    for topic, partition, offset in zip(*(saved.column(c).to_pylist() for c in ("topic", "partition", name))):
        place = f"{partition} {topic}"
        offsets[place] = which(offset, offsets.get(place, offset))
    if not offsets:
        return F.lit(None).cast("long")
    known = F.create_map(*[F.lit(x) if isinstance(x, str) else F.lit(x).cast("long") for item in offsets.items() for x in item])
    return F.try_element_at(known, F.concat(F.col("partition").cast("string"), F.lit(" "), F.col("topic")))


@dataclass
class LedgerConsumer:
    """foreachBatch handler; `seed_ledger` holds offsets saved before the first batch.

    Each of `summaries` makes a table of a batch's typed events, which have their
    record's `timestamp`.  Only what a batch brings is written, however long the stream has run.
    `small_batches` says that the source caps its batches, so that one task takes each without a shuffle.
    """
    state_root: str
    group_id: str
    seed_ledger: DataFrame | None = None
    with_kpi: bool = False
    summaries: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    small_batches: bool = False
    run: int = 0
    _first: pa.Table | None = field(default=None, init=False, repr=False)
    _last: tuple[tuple[int, int], pa.Table] | None = field(default=None, init=False, repr=False)

    def path(self, part: str) -> str:
        return f"{self.state_root.rstrip('/')}/{part}"

    def batch_path(self, part: str, batch_id: int) -> str:
        return self.path(f"{part}/run={self.run}/batch={batch_id}")

    def ledger_before(self, spark: SparkSession, at: tuple[int, int]) -> DataFrame:
        snap = _latest(spark, self.path("ledger"), at)
        if snap is not None:
            return snap
        if self.seed_ledger is not None:
            return self.seed_ledger.select("group_id", "topic", "partition", "next_offset")
        return spark.createDataFrame([], LEDGER_SCHEMA)

    def _seed(self, spark: SparkSession) -> pa.Table:
        """The offsets saved before the stream first began; stored, so that a later ledger cannot take their place."""
        if self._first is None:
            stored = _read(spark, self.path("seed"))
            if stored is None:
                seed = self.seed_ledger if self.seed_ledger is not None else spark.createDataFrame([], LEDGER_SCHEMA)
                seed.select("group_id", "topic", "partition", "next_offset").write.parquet(self.path("seed"))
                stored = spark.read.parquet(self.path("seed"))
            self._first = stored.where(F.col("group_id") == self.group_id).select("topic", "partition", F.col("next_offset").alias("first_offset")).toArrow()
        return self._first

    def wanted_records(self, batch: DataFrame) -> DataFrame:
        """The batch's records at or after the offsets saved before the stream first began."""
        first = _offset_of(self._seed(batch.sparkSession), "first_offset", min)
        return batch.where(first.isNull() | (F.col("offset") >= first))

    def fresh_records(self, wanted: DataFrame, late: tuple[int, int] | None, batch_id: int) -> DataFrame:
        """The wanted records that are not stored by another batch, each once.  Only offsets within `late` may be stored."""
        once = wanted.dropDuplicates(RECORD_KEY).select("topic", "partition", "offset", "key", "value", *(["timestamp"] if self.summaries else []))
        stored = _read(wanted.sparkSession, self.path("values")) if late else None
        if stored is None:
            return once
        others = (stored.where(F.col("offset").between(*late))
                  .where((F.col("run") != self.run) | (F.col("batch") != batch_id)).select(*RECORD_KEY))
        return once.join(others, RECORD_KEY, "left_anti")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at_hand = self._last and self._last[0] == (self.run, batch_id - 1)
        ledger = self._last[1] if at_hand else self.ledger_before(spark, (self.run, batch_id)).toArrow()
        wanted = self.wanted_records(batch.coalesce(1) if self.small_batches else batch)
        running = _offset_of(ledger.filter(pc.field("group_id") == self.group_id), "next_offset", max)
        # Stored records are below the running ledger, so they do not move the end of a partition.
        old = F.when(F.col("offset") < running, F.col("offset"))
        met = wanted.groupBy("topic", "partition").agg(F.max("offset").alias("end"), F.min(old).alias("low"), F.max(old).alias("high")).toArrow()
        below = [(low, high) for low, high in zip(met["low"].to_pylist(), met["high"].to_pylist()) if low is not None]
        fresh = self.fresh_records(wanted, (min(low for low, _ in below), max(high for _, high in below)) if below else None, batch_id)
        if below or self.with_kpi or self.summaries:
            # Checkpointed: the folder that is written next may be among those read.
            fresh = cut_lineage(fresh)
        fresh.drop("timestamp").write.mode("overwrite").parquet(self.batch_path("values", batch_id))
        if self.with_kpi:
            partial = kpi_by_network(ingest_log(fresh.select(F.col("value").alias("line"))), divide=False)
            previous = _latest(spark, self.path("kpi"), (self.run, batch_id))
            combined = partial if previous is None else previous.unionByName(partial)
            combined.groupBy("networkmannername").agg(*resum(divide=False)).write.mode("overwrite").parquet(self.batch_path("kpi", batch_id))
        if self.summaries:
            events = ingest_log(fresh.select("timestamp", F.col("value").alias("line")), keep=["timestamp"])
            for name, summarise in self.summaries.items():
                summarise(events).write.mode("overwrite").parquet(self.batch_path(name, batch_id))
        names = ["group_id", "topic", "partition", "next_offset"]
        consumed = pa.table([pa.array([self.group_id] * len(met), pa.string()), met["topic"], met["partition"], pc.add(met["end"], 1)], names)
        both = pa.concat_tables([pa.table([ledger[n] for n in names], names), consumed])
        updated = both.group_by(names[:3]).aggregate([("next_offset", "max")]).select([*names[:3], "next_offset_max"]).rename_columns(names)
        spark.createDataFrame(updated).coalesce(1).write.mode("overwrite").parquet(self.batch_path("ledger", batch_id))
        self._last = (self.run, batch_id), updated

    def start(self, records: DataFrame, checkpoint_location: str, **trigger) -> StreamingQuery:
        # The run's number lies in the checkpoint, so it ends with it.
        spark, marker = records.sparkSession, f"{checkpoint_location.rstrip('/')}/run"
        if _read(spark, marker) is None:
            spark.createDataFrame([(time.time_ns(),)], "run long").write.parquet(marker)
        self.run = spark.read.parquet(marker).first()["run"]
        writer = (records.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint_location))
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def output(self, spark: SparkSession) -> DataFrame:
        """Every record output so far, each once."""
        stored = _read(spark, self.path("values"))
        if stored is None:
            return spark.createDataFrame([], "topic string, partition int, offset bigint, key string, value string")
        return stored.drop("run", "batch")

    def ledger(self, spark: SparkSession) -> DataFrame:
        """The current ledger: the newest snapshot, or the seed before any batch."""
        return self.ledger_before(spark, _LAST)

    def totals(self, spark: SparkSession) -> DataFrame:
        """Running per-network measures with money in units."""
        snap = _latest(spark, self.path("kpi"), _LAST)
        if snap is None:
            return spark.createDataFrame([], "networkmannername string, " + ", ".join(
                [f"{m} bigint" for m in COUNT_MEASURES] + [f"{m} double" for m in MONEY_MEASURES]))
        return snap.select("networkmannername", *COUNT_MEASURES,
                           *[(F.col(m) / 1000.0).alias(m) for m in MONEY_MEASURES])

    def summary(self, spark: SparkSession, name: str) -> DataFrame:
        """What the batches so far wrote for one of the summaries."""
        stored = _read(spark, self.path(name))
        if stored is None:
            events = ingest_log(spark.createDataFrame([], "timestamp timestamp_ntz, line string"), keep=["timestamp"])
            return self.summaries[name](events)
        return stored.drop("run", "batch")
