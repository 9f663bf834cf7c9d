"""Jobs that write to the store: results against reference SQL, and write semantics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tickwise.operators import ticks
from tickwise.plans import writes
from tickwise.sources.store import TableStore
from tickwise.sources.tables import read_table

PAIRS = {
    "backfill_window_metrics": (writes.backfill_window_metrics, writes.BACKFILLED_METRICS_SQL),
    "backfill_anomalies": (writes.backfill_anomalies, writes.BACKFILLED_ANOMALIES_SQL),
    "upsert_current_metrics": (writes.upsert_current_metrics, writes.CURRENT_METRICS_SQL),
    "dedupe_stored_ticks": (writes.dedupe_stored_ticks, writes.DEDUPED_TICKS_SQL),
    "write_tick_store_by_day": (writes.write_tick_store_by_day, writes.TICKS_BY_DAY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_written_rows_match_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    job, sql = PAIRS[name]
    only_spark, only_sql = diff(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


def test_upsert_is_idempotent_and_order_free(spark, data_dir, scratch):
    revisions = read_table(spark, f"{data_dir}/odd", "metric_revisions")
    once = TableStore(spark, f"{scratch}/once")
    first = rows_of_spark(writes.upsert_current_into(once, revisions))
    again = rows_of_spark(writes.upsert_current_into(once, revisions))
    assert first == again or not any(diff(first, again))
    # Merging in two halves, newest half first, ends in the same table.
    halves = TableStore(spark, f"{scratch}/halves")
    writes.upsert_current_into(halves, revisions.where(F.col("id") % 2 == 1))
    split = rows_of_spark(writes.upsert_current_into(halves, revisions.where(F.col("id") % 2 == 0)))
    assert not any(diff(first, split))


def test_rewriting_a_day_replaces_only_that_day(spark, data_dir, scratch):
    store = TableStore(spark, scratch)
    valid = ticks.decode_ticks(read_table(spark, f"{data_dir}/sf0.01", "tick_messages"))
    full = writes.store_ticks_by_day(store, valid).count()
    day = dt.date(2025, 3, 4)
    one_day = valid.where(F.col("event_time") < F.lit(dt.datetime(2025, 3, 5))).where(
        F.col("event_time") >= F.lit(dt.datetime(2025, 3, 4)))
    kept = one_day.limit(3)
    after = writes.store_ticks_by_day(store, kept)
    assert after.where(F.col("day") == F.lit(day)).count() == 3
    assert after.count() == full - one_day.count() + 3
    plan = after.where(F.col("day") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_stamped_ids_are_unique_and_rise_across_loads(spark, data_dir, scratch):
    store = TableStore(spark, scratch)
    valid = ticks.decode_ticks(read_table(spark, f"{data_dir}/sf0.001", "tick_messages"))
    first = writes.stamp_and_append(store, valid, dt.datetime(2025, 4, 1))
    second = writes.stamp_and_append(store, valid.repartition(3), dt.datetime(2025, 4, 2))
    a = first.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count("*"), F.count_distinct("created_at")).first()
    b = second.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count("*"), F.count_distinct("created_at")).first()
    assert a[2] == a[3] == valid.count() and a[4] == 1
    assert b[2] == b[3] and b[4] == 1
    assert b[0] > a[1]
    assert a[1] - a[0] + 1 == a[3]
