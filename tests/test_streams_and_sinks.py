"""Stream restarts lose and repeat nothing; sinks round-trip."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from adsight.plans import streams
from adsight.sources import sinks
from adsight.sources.tables import read_table
from adsight.streaming import consumer as consumer_module
from adsight.streaming.consumer import LedgerConsumer
from adsight.streaming.sources import RECORD_SCHEMA, capped_records, cut_batches, file_records, max_offsets_per_trigger, starting_offsets


def stage_batches(spark, data_dir, landing, n_files):
    """Split the record table into files by arrival order, so a stream sees several batches."""
    recs = read_table(spark, data_dir, "stream_records")
    ordered = recs.withColumn("_slot", F.ntile(n_files).over(
        Window.orderBy("timestamp", "topic", "partition", "offset")))
    paths = []
    for i in range(1, n_files + 1):
        p = os.path.join(landing, f"part{i:02d}")
        ordered.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def run_stream(spark, consumer, landing_glob, ckpt):
    q = consumer.start(file_records(spark, landing_glob, max_files_per_trigger=1), ckpt, availableNow=True)
    q.awaitTermination()


def test_restarts_lose_and_repeat_nothing(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    parts = stage_batches(spark, sf001, staged, 4)
    seed = read_table(spark, sf001, "offset_ledger")

    one_go = LedgerConsumer(os.path.join(scratch, "one"), "report-loader", seed, with_kpi=True)
    run_stream(spark, one_go, os.path.join(staged, "part*", "*.parquet"), os.path.join(scratch, "one-ck"))

    # The same records arriving over three runs with restarts in between.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    restarted = LedgerConsumer(os.path.join(scratch, "two"), "report-loader", seed, with_kpi=True)
    for group in (parts[:1], parts[1:3], parts[3:]):
        for p in group:
            os.symlink(p, os.path.join(landing, os.path.basename(p)))
        run_stream(spark, restarted, os.path.join(landing, "part*", "*.parquet"), os.path.join(scratch, "two-ck"))

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    out = rows(restarted.output(spark))
    assert out == rows(one_go.output(spark))
    assert len(out) == len({(r[0], r[1], r[2]) for r in out})
    assert rows(restarted.ledger(spark)) == rows(one_go.ledger(spark))
    a = {r.networkmannername: (r.raw_requests, round(r.ad_spend, 6)) for r in restarted.totals(spark).collect()}
    b = {r.networkmannername: (r.raw_requests, round(r.ad_spend, 6)) for r in one_go.totals(spark).collect()}
    assert a == b and a


def test_rerun_batch_is_idempotent(spark, sf001, scratch):
    seed = read_table(spark, sf001, "offset_ledger")
    consumer = LedgerConsumer(os.path.join(scratch, "state"), "g", seed)
    batch = read_table(spark, sf001, "stream_records")
    consumer.process(batch, 0)
    consumer.process(batch, 0)
    first = consumer.output(spark).count()
    consumer.process(batch, 1)
    assert consumer.output(spark).count() == first == batch.select("topic", "partition", "offset").distinct().count()


def _records(spark, offsets):
    return spark.createDataFrame([("k", f"v{o}", "t", 0, o, None) for o in offsets], "key string, value string, topic string, partition int, offset bigint, timestamp timestamp_ntz")


def test_late_files_and_a_lost_checkpoint_keep_every_record_once(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    consumer = LedgerConsumer(state, "g")
    for checkpoint, offsets in (("a", [5, 6]), ("a", [3, 4, 5]), ("b", [7])):
        _records(spark, offsets).coalesce(1).write.mode("append").parquet(landing)
        run_stream(spark, consumer, landing, os.path.join(scratch, checkpoint))
    assert sorted(r.offset for r in consumer.output(spark).collect()) == [3, 4, 5, 6, 7]
    assert [r.next_offset for r in consumer.ledger(spark).collect()] == [8]


def test_batches_are_capped_and_a_stop_between_them_loses_nothing(spark, scratch):
    _records(spark, range(700)).union(_records(spark, range(40)).withColumn("partition", F.lit(1))).coalesce(1).write.parquet(f"{scratch}/landing")
    cut_batches(file_records(spark, f"{scratch}/landing"), f"{scratch}/cut", f"{scratch}/cut-checkpoint", 300, availableNow=True).awaitTermination()

    class StopsAfterTheFirst(LedgerConsumer):
        def process(self, batch, batch_id):
            if batch_id > 0 and not os.path.exists(f"{scratch}/stopped"):
                open(f"{scratch}/stopped", "w").close()
                raise RuntimeError("stopped between two batches")
            super().process(batch, batch_id)

    run = lambda: StopsAfterTheFirst(f"{scratch}/state", "g").start(capped_records(spark, f"{scratch}/cut"), f"{scratch}/checkpoint", availableNow=True)
    with pytest.raises(StreamingQueryException):
        run().awaitTermination()
    run().awaitTermination()
    consumer = LedgerConsumer(f"{scratch}/state", "g")
    assert sorted((r.partition, r.offset) for r in consumer.output(spark).collect()) == [(0, i) for i in range(700)] + [(1, i) for i in range(40)]
    stored = spark.read.parquet(f"{scratch}/state/values").groupBy("run", "batch", "partition").count().collect()
    assert max(r["count"] for r in stored) == 300 and len({r.batch for r in stored}) >= 3


def test_jobs_can_share_a_state_folder(spark, sf001, scratch):
    alone = {job: job(spark, sf001).count() for job in (streams.stream_typed_events, streams.stream_kpi_by_network, streams.stream_log_ingest)}
    for job, rows in alone.items():
        assert rows > 0 and job(spark, sf001, state_root=scratch).count() == rows
        assert job(spark, sf001, state_root=scratch).count() == rows


def test_start_offsets_name_every_subscribed_partition(spark):
    ledger = spark.createDataFrame([("g", "a", 1, 7), ("g", "other", 0, 5)], "group_id string, topic string, partition int, next_offset bigint")
    assert json.loads(starting_offsets(ledger, "g", {"a": 3})) == {"a": {"0": -2, "1": 7, "2": -2}}


def test_daily_store_clears_a_day_without_rows(spark, scratch):
    from adsight.plans.profiles import DAILY_DEVICE_SCHEMA
    rows = spark.createDataFrame([("u1", "a:1")], "user_id string, tags string")
    for day in ("one", "two"):
        sinks.write_day(rows, scratch + "/days", day)
    sinks.write_day(rows.limit(0), scratch + "/days", "one")
    assert [r.day for r in sinks.read_days(spark, scratch + "/days", DAILY_DEVICE_SCHEMA).collect()] == ["two"]


def test_profile_changes(spark):
    from adsight.operators.profiles import profile_changes
    days = spark.createDataFrame([("u", "a:1,b,c:2:3,x:1", "d1"), ("u", "b,c:2:9,y:1,rest", "d2"), ("v", "z:1", "d2")], "user_id string, tags string, day string")
    assert sorted(tuple(r) for r in profile_changes(days, "d1", "d2").collect()) == [
        ("u", "a", "lost"), ("u", "x", "lost"), ("u", "y", "gained"), ("v", "z", "gained")]


def test_start_offsets_and_rate(spark, sf001):
    ledger = read_table(spark, sf001, "offset_ledger")
    spec = starting_offsets(ledger, "report-loader")
    assert '"ad-events"' in spec and '"ad-events-retry"' in spec
    assert starting_offsets(ledger, "nobody") is None
    assert max_offsets_per_trigger(10) == 3000


def test_daily_store_replaces_only_its_day(spark, scratch):
    from adsight.plans.profiles import DAILY_DEVICE_SCHEMA
    root = os.path.join(scratch, "daily")
    day1 = spark.createDataFrame([("u1", "a:1"), ("u2", "b:1")], "user_id string, tags string")
    sinks.write_day(day1, root, "20260301")
    sinks.write_day(day1.limit(1), root, "20260302")
    sinks.write_day(spark.createDataFrame([("u3", "c:1")], "user_id string, tags string"), root, "20260301")
    got = sorted(tuple(r) for r in sinks.read_days(spark, root, DAILY_DEVICE_SCHEMA).collect())
    assert got == [("u1", "a:1", "20260302"), ("u3", "c:1", "20260301")]


def test_versioned_store_and_parquet_append(spark, scratch):
    root = os.path.join(scratch, "store")
    assert sinks.read_current(spark, root) is None
    sinks.write_version(spark.createDataFrame([(1,)], "x int"), root)
    sinks.write_version(spark.createDataFrame([(2,)], "x int"), root)
    assert [r.x for r in sinks.read_current(spark, root).collect()] == [2]
    path = os.path.join(scratch, "events")
    df = spark.createDataFrame([("s",)], "sessionid string")
    sinks.sink_parquet(df, path)
    sinks.sink_parquet(df, path)
    assert spark.read.parquet(path).count() == 2


def test_partitioned_json(spark, scratch):
    path = os.path.join(scratch, "json")
    df = spark.createDataFrame([(3, "p", "c"), (1, "p", "")], "ct bigint, provincename string, cityname string")
    sinks.sink_json_partitioned(df, path, ["provincename", "cityname"])
    back = sorted((r.ct, r.provincename, r.cityname) for r in spark.read.json(path).collect())
    assert back == [(1, "p", None), (3, "p", "c")]


def test_batches_go_on_from_the_ledger_at_hand(spark, scratch, monkeypatch):
    searched, latest = [], consumer_module._latest
    monkeypatch.setattr(consumer_module, "_latest", lambda *args: searched.append(1) or latest(*args))
    consumer = LedgerConsumer(f"{scratch}/state", "g")
    for i in range(3):
        records = spark.createDataFrame([("k", "v", "t", 0, 2 * i + n) for n in range(2)], "key string, value string, topic string, partition int, offset long")
        consumer.process(records, i)
    assert len(searched) == 1
    assert [r.next_offset for r in spark.read.parquet(consumer.batch_path("ledger", 2)).collect()] == [6]


def test_a_small_batch_takes_few_jobs(spark, scratch):
    """A long stream has very many batches, so the jobs of each decide how long it takes."""
    records = spark.createDataFrame([("k", f"line {i}", "t-1", i % 2, i // 2, None) for i in range(40)], RECORD_SCHEMA).repartition(3)
    seed = spark.createDataFrame([("g", "t-1", 0, 5)], "group_id string, topic string, partition int, next_offset bigint")
    consumer = LedgerConsumer(f"{scratch}/state", "g", seed, small_batches=True, run=2 ** 60)
    consumer.process(records.where("offset < 10"), 0)
    spark.sparkContext.setJobGroup("small-batch", "one batch")
    consumer.process(records.where("offset >= 10"), 1)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("small-batch"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 5
    assert consumer.output(spark).count() == 35
    assert {tuple(r) for r in consumer.ledger(spark).collect()} == {("g", "t-1", 0, 20), ("g", "t-1", 1, 20)}
