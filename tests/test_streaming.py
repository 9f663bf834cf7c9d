"""The streaming pipeline over small hand-made batches: revisions, late data, restarts,
retried batches and quarantine."""

import datetime as dt
import json
from itertools import islice

import pytest
from pyspark.sql import functions as F

from tickwise.sources.store import TableStore
from tickwise.sources.replay import replay_by_time
from tickwise.streaming.pipeline import PipelineSettings, RejectedRecords, TickPipeline

DAY = dt.datetime(2024, 1, 2, 10, tzinfo=dt.timezone.utc)

# Made-up ticks, one list per batch: (symbol, price, hh:mm:ss on the day).
BATCHES = [
    [("A", 100, "09:30:10"), ("A", 100, "09:30:20")],
    [("A", 106, "09:30:50"), ("A", 100, "09:31:00")],
    [("A", 70, "09:30:55"), ("B", 50, "09:35:00")],
    [("A", 100, "09:30:30")],
    [("A", 200, "09:30:40"), ("A", 101, "09:32:59"), ("A", 102, "09:33:00")],
]


def _records(spark, batches, extra=()):
    rows, offset = [], 0
    for b, ticks in enumerate(batches):
        for sym, price, hms in ticks:
            value = json.dumps({"symbol": sym, "price": price, "volume": 10,
                                "event_time": f"2024-01-02T{hms}+00:00", "source": "simulated"})
            rows.append((sym.encode(), value.encode(), "t", 0, offset, DAY + dt.timedelta(hours=b), 0))
            offset += 1
    for b, value in extra:
        rows.append((None, value.encode(), "t", 0, offset, DAY + dt.timedelta(hours=b), 0))
        offset += 1
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"
    return spark.createDataFrame(rows, schema)


def _pipeline(spark, scratch, **settings):
    land = f"{scratch}/landed"
    return TickPipeline(TableStore(spark, f"{scratch}/tables"), f"{scratch}/ckpt", PipelineSettings(**settings)), land


def test_revisions_late_data_and_anomalies(spark, scratch):
    pipeline, land = _pipeline(spark, scratch)
    replay = replay_by_time(_records(spark, BATCHES), land, "1 hour")
    assert len(replay.numbers) == 5
    pipeline.replay(replay)
    assert pipeline.stored_ticks().count() == 10
    revisions = pipeline.revisions()
    assert revisions.count() == 7
    assert sorted(r.batch_id for r in revisions.collect()) == [0, 1, 1, 2, 2, 3, 4]
    a930 = revisions.where((F.col("symbol") == "A") & (F.minute("window_start") == 30)).orderBy("batch_id")
    assert [(r.tick_count, float(r.avg_price), float(r.max_price)) for r in a930.collect()] == [
        (2, 100.0, 100.0), (3, 102.0, 106.0), (4, 94.0, 106.0), (5, 95.2, 106.0)]
    found = pipeline.anomaly_revisions().collect()
    assert len(found) == 3 and {(r.symbol, float(r.price), r.event_time.strftime("%H:%M")) for r in found} == {
        ("A", 106.0, "09:31")}
    assert sorted(float(r.pct_deviation) for r in found) == [0.0392, 0.1134, 0.1277]
    current = pipeline.current()
    assert current.count() == 4 and current.agg(F.sum("tick_count")).first()[0] == 8
    drops = {(r.window_start.strftime("%H:%M"), r.stored_ticks, r.counted_ticks) for r in pipeline.late_drops().collect()}
    assert drops == {("09:30", 6, 5), ("09:32", 1, 0)}
    marks = {r.batch_id: r.watermark.strftime("%H:%M:%S") if r.watermark else None
             for r in pipeline.batch_watermarks().collect()}
    assert [marks[b] for b in range(5)] == [None, "09:28:20", "09:29:00", "09:33:00", "09:33:00"]


def test_restart_resumes_without_loss_or_repeats(spark, scratch):
    pipeline, land = _pipeline(spark, scratch, keep_current=False)
    replay = replay_by_time(_records(spark, BATCHES), land, "1 hour")
    for _, records in islice(replay.streams(), 2):
        pipeline.run(records)
    assert pipeline.stored_ticks().count() == 4
    # More records land; the restarted pipeline picks up only those, from its checkpoints.
    pipeline.replay(replay_by_time(_records(spark, []), land, "1 hour"))
    assert pipeline.stored_ticks().count() == 10
    assert pipeline.stored_ticks().select("offset").distinct().count() == 10
    assert pipeline.revisions().count() == 7


def test_retried_batch_replaces_its_output(spark, scratch):
    pipeline, _ = _pipeline(spark, scratch, run_metrics=False)
    batch = _records(spark, BATCHES[:2])
    pipeline.write_tick_batch(batch, 0)
    pipeline.write_tick_batch(batch, 0)
    pipeline.write_tick_batch(_records(spark, [[], [], BATCHES[2]]), 1)
    assert pipeline.stored_ticks().count() == 6


def test_rejects_are_kept_before_the_watermark(spark, scratch):
    pipeline, land = _pipeline(spark, scratch)
    # A made-up broken record arrives in the last batch, after every window has closed.
    records = _records(spark, BATCHES, extra=[(4, '{"symbol": "A", "price": "1"')])
    pipeline.replay(replay_by_time(records, land, "1 hour"))
    rejects = pipeline.stored_rejects().collect()
    assert [(r.reason, r.offset) for r in rejects] == [("not_json", 10)]


def test_strict_mode_stops_on_a_reject(spark, scratch):
    pipeline, land = _pipeline(spark, scratch, strict=True, run_metrics=False)
    replay = replay_by_time(_records(spark, BATCHES[:1], extra=[(0, "not json")]), land, "1 hour")
    with pytest.raises(Exception) as err:
        pipeline.replay(replay)
    assert "rejected" in str(err.value) or RejectedRecords.__name__ in str(err.value)


def test_stream_equals_batch_however_split(spark, data_dir, scratch):
    from tickwise.operators import metrics, ticks
    from tickwise.sources.tables import read_table

    records = read_table(spark, f"{data_dir}/sf0.001", "tick_messages")
    pipeline, land = _pipeline(spark, scratch, keep_current=False)
    pipeline.replay(replay_by_time(records, land, "7 days"))
    valid = ticks.decode_ticks(records)
    assert pipeline.stored_ticks().exceptAll(valid).count() == 0
    assert valid.exceptAll(pipeline.stored_ticks()).count() == 0
    # Without late drops, the compacted changelog equals the batch metrics.
    if pipeline.late_drops().count() == 0:
        final = pipeline.revisions().groupBy("symbol", "window_start").agg(F.max("tick_count").alias("n"))
        batch = metrics.window_metrics(valid).select("symbol", "window_start", F.col("tick_count").alias("n"))
        assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0


def test_a_wrong_date_closes_no_windows(spark, scratch):
    # The second batch holds a made-up tick dated decades ahead; later ticks still count.
    pipeline, land = _pipeline(spark, scratch)
    far = json.dumps({"symbol": "A", "price": 1, "volume": 1, "event_time": "2099-01-01T00:00:00Z"})
    pipeline.replay(replay_by_time(_records(spark, BATCHES, extra=[(1, far)]), land, "1 hour"))
    assert pipeline.revisions().count() == 7 and pipeline.stored_ticks().count() == 11
    assert [r.event_time.year for r in pipeline.store.read("misdated_ticks").collect()] == [2099]


def test_state_lists_the_windows_left_open_at_a_stop(spark, scratch):
    pipeline, land = _pipeline(spark, scratch, keep_current=False)
    replay, after = replay_by_time(_records(spark, BATCHES), land, "1 hour"), []
    for _, records in islice(replay.streams(), 3):
        pipeline.run(records)
        after.append({(r.symbol, f"{r.window_start:%H:%M}", r.tick_count) for r in pipeline.open_windows().collect()})
    # The last slice moves the watermark to 09:33, which ends both windows of A.
    assert after == [{("A", "09:30", 2)}, {("A", "09:30", 3), ("A", "09:31", 1)}, {("B", "09:35", 1)}]


def test_an_empty_topic_can_be_replayed(spark, scratch):
    pipeline, land = _pipeline(spark, scratch)
    pipeline.replay(replay_by_time(_records(spark, []), land))
    assert pipeline.stored_ticks().isEmpty() and pipeline.revisions().isEmpty() and pipeline.batch_watermarks().isEmpty()


def test_a_large_slice_lands_in_several_files(spark, scratch):
    replay = replay_by_time(_records(spark, [[("A", 100, "09:30:10")] * 200]), scratch, "1 hour")
    landed = [records for _, records in replay.streams()]
    rows = spark.read.schema(landed[0].schema).parquet(replay.store.path("landed_topic"))
    files = rows.select(F.input_file_name()).distinct().count()
    assert files >= spark.sparkContext.defaultParallelism and rows.select("offset").distinct().count() == rows.count() == 200


def test_a_query_may_end_while_it_is_asked(monkeypatch):
    class Ending:
        """Active when first asked, then ended."""
        answers = [True]
        isActive = property(lambda self: self.answers.pop() if self.answers else False)
        exception = awaitTermination = stop = lambda self, *_: None

    pipeline = TickPipeline(None, "nowhere")
    monkeypatch.setattr(pipeline, "start", lambda *_: [Ending()])
    pipeline._follow(None, available_now=True)


def test_a_replay_starts_few_queries_and_few_tasks(spark, scratch, monkeypatch):
    # A session set up for large tables must not make every small batch run hundreds of tasks.
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    pipeline, land = _pipeline(spark, scratch, keep_current=False)
    started, start = [], TickPipeline.start
    monkeypatch.setattr(TickPipeline, "start", lambda self, *args, **named: started.append(1) or start(self, *args, **named))
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        pipeline.replay(replay_by_time(_records(spark, BATCHES), land, "1 hour"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    state = spark.read.format("state-metadata").load(f"{scratch}/ckpt/metrics")
    assert state.first().numPartitions == spark.sparkContext.defaultParallelism
    assert len(started) < len(BATCHES) and pipeline.revisions().count() == 7 and pipeline.stored_ticks().count() == 10


def test_a_half_landed_slice_is_completed_before_it_is_read(spark, scratch):
    pipeline, land = _pipeline(spark, scratch)
    replay = replay_by_time(_records(spark, BATCHES), land, "1 hour")
    # A stop while the first slice was landing: only one of its files has been moved.
    folder = f"split_topic/slice_no={replay.numbers[0]}"
    name = replay.store.names(folder)[0]
    replay.store.move(f"{folder}/{name}", f"landed_topic/{replay.numbers[0]}.{name}")
    pipeline.replay(replay_by_time(_records(spark, []), land, "1 hour"))
    assert pipeline.revisions().count() == 7 and pipeline.stored_ticks().count() == 10
    assert pipeline.revisions().where("batch_id = 0").first().tick_count == 2
