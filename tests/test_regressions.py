"""Edge cases of decoding, backfills, the tick store, replays and the pipeline's output tables."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import contract, prices, serving, ticks, vendor
from tickwise.plans import stored, writes
from tickwise.sources.jdbc import JdbcSink
from tickwise.sources.store import TableStore
from tickwise.sources.replay import replay_by_time
from tickwise.streaming.pipeline import PipelineSettings, TickPipeline
from tests.test_streaming import BATCHES, _records

GOOD = '{"symbol": "A", "price": 1.5, "volume": 1, "event_time": "2024-01-02T09:30:00Z"}'


def _reasons(spark, values):
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    return [(r.reason, r.symbol) for r in ticks.decode_records(rows).orderBy("offset").collect()]


def test_a_value_is_exactly_one_json_object(spark):
    # Made-up values: a good one, then the same with something after it, or misquoted.
    bad = [f"{GOOD} xyz", GOOD + GOOD, GOOD + "}", f"{GOOD},{GOOD}", GOOD.replace('"', "'"), f"[{GOOD}]", "", "1"]
    found = _reasons(spark, [v.encode() for v in [GOOD, f" {GOOD}\n", *bad]])
    assert [r for r, _ in found] == [None, None] + ["not_json"] * len(bad)


def test_bytes_that_are_no_utf8_are_no_json(spark):
    assert _reasons(spark, [GOOD.encode().replace(b'"A"', b'"A\xff"')]) == [("not_json", "A�")]


def test_a_numeric_symbol_is_the_objects_own(spark):
    value = GOOD.replace('"symbol": "A"', '"meta": {"symbol": 5}, "symbol": 7.50')
    assert _reasons(spark, [value.encode()]) == [(None, "7.50")]


def test_a_vendor_body_is_exactly_one_json_object(spark):
    body = json.dumps({"Time Series (1min)": {"2025-03-04 15:12:00": {"4. close": "101.2", "5. volume": "12"}}})
    rows = [(i, "A", dt.datetime(2025, 3, 4), 200, b) for i, b in enumerate([body, body + " xyz", body + body, body + "}"])]
    found = vendor.classify(spark.createDataFrame(rows, schemas.VENDOR_RESPONSE)).orderBy("response_id").collect()
    assert [r.status for r in found] == ["ok", "malformed", "malformed", "malformed"]


def test_vendor_bodies_are_parsed_once(spark, data_dir):
    from tickwise.plans import vendor as jobs

    names = ["newest_candle", "ticks_in_zone", "duplicate_candles", "freshness", "candle_backfill", "poll_gaps", "candle_ingest", "mode_metrics"]
    for job in [jobs.conform_vendor_ticks, *(getattr(jobs, f"vendor_{n}") for n in names)]:
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") <= plan.count("Relation ["), job.__name__


def test_a_total_loss_falls_to_the_floor(spark):
    returns = spark.createDataFrame([("A", 1, -1.0), ("A", 2, 0.5), ("A", 3, -7.0), ("A", 4, None), ("A", 5, 1.0)], schemas.TICK_RETURNS)
    listings = spark.createDataFrame([("A", 50.0)], schemas.LISTINGS)
    found = [r.price for r in prices.compound(returns, listings).orderBy("seq").collect()]
    assert found == pytest.approx([1, 1.5, 1, 1, 2])


def test_oversized_doubles_break_the_contract(spark):
    rows = spark.createDataFrame([("A", 1e21, 1, dt.datetime(2025, 1, 1))], "symbol string, price double, volume int, event_time timestamp")
    assert contract.conform(rows, schemas.TICK).first().violation == "price_invalid"


def _log(spark, rows):
    at = lambda hms: dt.datetime.fromisoformat(f"2024-01-02T{hms}")
    return spark.createDataFrame([(i, s, Decimal(p), 1, at(t), at(t)) for i, (s, p, t) in enumerate(rows)], schemas.TICK_LOG)


def test_backfills_keep_other_windows(spark, scratch):
    store = TableStore(spark, scratch)
    first = _log(spark, [("A", 100, "09:30:01"), ("A", 120, "09:30:02"), ("B", 10, "09:30:01"), ("B", 20, "09:30:02"), ("B", 1, "10:00:00")])
    second = _log(spark, [("B", 10, "09:30:01"), ("B", 10, "09:30:02")])
    writes.backfill_metrics_into(store, first)
    found = {(r.symbol, r.window_start.hour): r.max_price for r in writes.backfill_metrics_into(store, second).collect()}
    assert found == {("A", 9): 120, ("B", 9): 10, ("B", 10): 1}
    assert {r.symbol for r in writes.backfill_anomalies_into(store, first).collect()} == {"A", "B"}
    assert {r.symbol for r in writes.backfill_anomalies_into(store, second).collect()} == {"A"}


def test_ids_are_never_given_twice(spark, scratch):
    store = TableStore(spark, scratch)
    valid = _log(spark, [("A", 1, "09:30:01"), ("A", 1, "09:30:01"), ("B", 2, "09:30:01")]).drop("id", "created_at")
    valid = valid.withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id()})
    loaded = dt.datetime(2025, 4, 1, 12)
    ids = {r.id for r in writes.stamp_and_append(store, valid, loaded).collect()}
    writes.dedupe_ticks_into(store, store.read(writes.TICK_STORE).filter("symbol <> 'B'"))
    again = writes.stamp_and_append(store, valid, loaded).collect()
    assert not ids & {r.id for r in again} and len(again) == 3
    assert store.read(writes.TICK_STORE).count() == 4
    for _ in range(10):
        known = ids | {r.id for r in again}
        writes.dedupe_ticks_into(store, store.read(writes.TICK_STORE))
        ids, again = known, writes.stamp_and_append(store, valid, loaded).collect()
        assert not ids & {r.id for r in again} and store.read(writes.TICK_STORE).count() == 5
    assert store.read(writes.TICK_STORE).select(F.unix_seconds("created_at")).distinct().first()[0] == 1743508800


def test_uncommitted_first_version_reads_as_empty(spark, scratch):
    store = TableStore(spark, scratch)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t/v=1")
    assert store.read("t", schemas.LISTINGS).count() == 0


def test_replay_batches_hold_one_slice_of_several_files(spark, scratch):
    replay = replay_by_time(_records(spark, BATCHES), f"{scratch}/topic", "1 hour")
    pipeline = TickPipeline(TableStore(spark, f"{scratch}/tables"), f"{scratch}/ckpt", PipelineSettings(run_metrics=False))
    # Slices are split over several files, as large ones are.
    replay._split = lambda split=replay._split: split().repartition(3)
    pipeline.replay(replay)
    batches = pipeline.store.read("ticks").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r["count"] for r in batches] == [len(b) for b in BATCHES]


def test_every_batch_is_reported_and_output_is_servable(spark, scratch):
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(kept)
    spark.conf.set(kept, "3")
    try:
        pipeline = TickPipeline(TableStore(spark, f"{scratch}/tables"), f"{scratch}/ckpt")
        pipeline.replay(replay_by_time(_records(spark, BATCHES), f"{scratch}/topic", "1 hour"))
    finally:
        spark.conf.set(kept, before)
    assert {r.batch_id for r in pipeline.batch_watermarks().collect()} >= set(range(5))
    table = pipeline.store.read
    assert serving.latest_ticks(table("ticks")).count() == 10
    assert {r.symbol for r in serving.latest_metrics(table("metric_revisions")).collect()} == {"A", "B"}
    assert serving.symbol_history(table("metric_revisions"), "a").count() == 6
    assert serving.latest_anomalies(table("anomalies")).count() == 3
    ids = [r.id for r in table("metric_revisions").orderBy("batch_id").collect()]
    assert len(set(ids)) == 7


def test_a_live_run_ends_when_one_query_fails(spark, scratch):
    class Broken:
        def append_batch(self, df, table, batch_id):
            if table == "metric_revisions":
                raise OSError("the store is gone")
            df.count()

    replay = replay_by_time(_records(spark, BATCHES), f"{scratch}/topic", "1 hour")
    pipeline = TickPipeline(TableStore(spark, f"{scratch}/tables"), f"{scratch}/ckpt", sink=Broken())
    with pytest.raises(Exception, match="the store is gone"):
        pipeline.run_live(replay.all_at_once(max_files_per_trigger=1))
    assert not spark.streams.active


def test_a_database_can_be_the_sink(spark, scratch):
    written = {}
    sink = JdbcSink("jdbc:none", write=lambda df, url, table, properties: written.update({table: df.count()}))
    pipeline = TickPipeline(TableStore(spark, f"{scratch}/tables"), f"{scratch}/ckpt", PipelineSettings(run_metrics=False), sink)
    pipeline.write_tick_batch(_records(spark, BATCHES), 0)
    assert written == {"ticks": 10}


def test_a_refresh_stores_all_lists(spark, data_dir, scratch):
    from tickwise.operators import reports

    table = lambda name: stored._t(spark, f"{data_dir}/sf0.01", name)
    symbol = serving.most_revised_symbol(table("metric_revisions"))
    store = TableStore(spark, scratch)
    reports.store_dashboard(store, reports.dashboard(table("metric_revisions"), table("tick_log"), table("anomaly_log"), symbol))
    assert [store.read(name).count() for name in ("ticks", "anomalies", "series")] == [20, 10, 30]
    assert store.read("cards").count() == table("metric_revisions").select("symbol").distinct().count()
