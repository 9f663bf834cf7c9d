"""Plan shape: the properties the jobs rely on to scale, read from Spark's physical plans."""

import re

from pyspark.sql import functions as F

from tickwise.operators import serving
from tickwise.operators.compaction import pick_greatest
from tickwise.operators.ticks import decode_records
from tickwise.plans import lists, stored, topic
from tickwise.sources.symbol_table import write_by_symbol
from tickwise.sources.tables import read_table, scan_tasks


def bucket_of(symbol, buckets=16):
    return F.pmod(F.hash(symbol), F.lit(buckets))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_functions_anywhere(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (topic.decode_tick_messages, topic.detect_anomalies, stored.anomaly_retractions, lists.compound_prices):
        plan = _plan(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_each_value_is_parsed_once(spark, data_dir):
    plan = _plan(topic.decode_tick_messages(spark, f"{data_dir}/sf0.001"))
    assert plan.count("parseJson(") == 1
    assert plan.count("from_json(") == 1


def test_a_price_and_an_event_time_are_read_from_their_tokens_once(spark, data_dir):
    plan = _plan(topic.decode_tick_messages(spark, f"{data_dir}/sf0.001"))
    assert plan.count("try_variant_get(_price#") == 1
    assert plan.count("try_variant_get(_event_time#") == 1


def test_the_source_is_read_only_if_wanted(spark, data_dir):
    records = read_table(spark, f"{data_dir}/sf0.001", "tick_messages")
    assert "$[0].source" in _plan(decode_records(records))
    assert "$[0].source" not in _plan(decode_records(records, with_source=False))


def test_every_core_gets_as_many_tasks_of_a_scan(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [scan_tasks(spark.range(0, 100, 1, n)) for n in (1, cores, cores + 1)] == [cores, cores, 2 * cores]


def test_minute_metrics_shuffle_once_after_partial_aggregation(spark, data_dir):
    plan = _plan(topic.replay_topic_metrics(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_sum" in plan and "partial_count" in plan


def test_top_k_reads_do_not_sort_globally(spark, data_dir):
    for job in (stored.serve_latest_ticks, stored.serve_latest_anomalies, stored.tick_report):
        plan = _plan(job(spark, f"{data_dir}/sf0.001"))
        assert "TakeOrderedAndProject" in plan
        assert "rangepartitioning" not in plan


def test_symbol_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(stored.serve_symbol_history(spark, f"{data_dir}/sf0.001", "abc"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(symbol,ABC\)", plan)
    ticks_plan = _plan(stored.serve_latest_ticks(spark, f"{data_dir}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", ticks_plan).group(1)
    assert "created_at" not in schema and "id:" not in schema


def test_latest_per_key_aggregates_before_the_shuffle(spark, data_dir):
    plan = _plan(stored.serve_latest_metrics(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan
    assert re.search(r"SortAggregate\(key=\[symbol.*partial_max", plan) or "partial_max" in plan


def test_reads_by_symbol_take_one_bucket_or_no_shuffle(spark, data_dir, scratch):
    revisions = read_table(spark, f"{data_dir}/sf0.01", "metric_revisions")
    for _ in range(2):
        current = write_by_symbol(revisions, "current_by_symbol", f"{scratch}/current", buckets=16)
    symbol = serving.most_revised_symbol(revisions)
    mine = current.where(current.symbol == symbol)
    # Rows that the scan gives to the filter: those of one bucket.
    mine.collect()
    scan = mine._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() == current.where(bucket_of(current.symbol) == bucket_of(F.lit(symbol))).count() < current.count()
    want = revisions.where(revisions.symbol == symbol).select("window_start").distinct()
    assert mine.count() == want.count() == mine.select("window_start").distinct().count() > 0
    latest = pick_greatest(current, ["symbol"], ["window_end"], ["window_end", "avg_price"])
    assert "Exchange" not in _plan(latest) and "Exchange" not in _plan(stored.symbol_overview(spark, f"{data_dir}/sf0.01"))
    assert latest.count() == revisions.select("symbol").distinct().count()
