"""Jobs that write to the table store or the topic, then return what they wrote, read back.

Each registered run writes under its own folder below `spark.checkpoint.dir`; the library
functions they call take the store as an argument, so a deployment points them at its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timeutil import utc_date
from tickwise.operators import anomalies, audits, metrics, ticks, wire
from tickwise.plans import topic
from tickwise.operators.compaction import REVISION_ORDER
from tickwise.schemas import ANOMALY_COLUMNS, LOADED_TICK, METRIC_COLUMNS, TICK_LOG
from tickwise.sources.store import TableStore, ensure_checkpoint_dir, work_root
from tickwise.sources.tables import read_spread, read_table
from tickwise.sources.topic import write_topic

CURRENT_METRICS = "current_metrics"
ANOMALIES = "anomalies"
TICKS_BY_DAY = "ticks_by_day"
TICK_STORE = "tick_store"
INCOMING = "incoming_ticks"
HIGHEST_ID = "tick_store_highest_id"


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, work_root(spark, purpose))


# -- library functions: take a store ---------------------------------------------------------

def backfill_metrics_into(store: TableStore, tick_log: DataFrame) -> DataFrame:
    """Recompute final one-minute metrics from the given ticks and put them in place of the stored
    rows of the same windows; all others stay. Returns the current-metrics table."""
    ensure_checkpoint_dir(store.spark)
    fresh = metrics.metric_columns(metrics.window_metrics(tick_log, "1 minute"))
    store.replace_keys(fresh.withColumn("day", utc_date("window_start")), CURRENT_METRICS, ["symbol", "window_start"], "day")
    return store.read(CURRENT_METRICS).select(*METRIC_COLUMNS)


def backfill_anomalies_into(store: TableStore, tick_log: DataFrame, threshold: float = 0.03) -> DataFrame:
    """Recompute final one-minute anomalies from the given ticks. Stored anomalies of the recomputed
    windows go, whether or not the windows still alert; those of other windows stay. The result is
    the table's next version. Returns the stored anomalies."""
    windows = metrics.window_metrics(tick_log, "1 minute")
    fresh = anomalies.detect(windows, threshold).select(*ANOMALY_COLUMNS)
    if store.holds(ANOMALIES):
        recomputed = windows.select("symbol", F.col("window_end").alias("event_time"))
        kept = store.read(ANOMALIES).select(*ANOMALY_COLUMNS).join(recomputed, ["symbol", "event_time"], "left_anti")
        fresh = fresh.unionByName(kept.select(*ANOMALY_COLUMNS))
    store.replace(fresh, ANOMALIES)
    return store.read(ANOMALIES).select(*ANOMALY_COLUMNS)


def upsert_current_into(store: TableStore, revisions: DataFrame) -> DataFrame:
    """Merge metric revisions into the current-metrics table, one row per window: the one
    with most ticks, then latest created_at, then greatest id. Merging is order-free and
    idempotent, so a repeated run leaves the table unchanged."""
    ensure_checkpoint_dir(store.spark)
    rows = revisions.select(*METRIC_COLUMNS, "created_at", "id").withColumn("day", utc_date("window_start"))
    store.merge_latest(rows, CURRENT_METRICS, ["symbol", "window_start"], list(REVISION_ORDER), "day")
    return store.read(CURRENT_METRICS).select(*METRIC_COLUMNS)


def dedupe_ticks_into(store: TableStore, tick_log: DataFrame) -> DataFrame:
    """Write the stored ticks without repeated copies as the tick table's next version."""
    _remember_ids(store, tick_log.agg(F.max("id")).first()[0])
    store.replace(as_loaded(audits.dedupe_ticks(tick_log)), TICK_STORE)
    return store.read(TICK_STORE, LOADED_TICK).select(*TICK_LOG.names)


def as_loaded(ticks: DataFrame) -> DataFrame:
    """Ticks with the tick store's columns; those they lack are null."""
    known = set(ticks.columns)
    return ticks.select(*[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in LOADED_TICK])


def _remember_ids(store: TableStore, given: int | None) -> int:
    """The highest row id ever given in the tick store, counting `given`; kept in a table of its own,
    since the rows that had an id can go."""
    known = store.read(HIGHEST_ID).first()[0] if store.holds(HIGHEST_ID) else 0
    if (given or 0) > known:
        store.replace(store.spark.createDataFrame([(given,)], "id long"), HIGHEST_ID)
    return max(known, given or 0)


def store_ticks_by_day(store: TableStore, valid: DataFrame) -> DataFrame:
    """Write ticks partitioned by UTC event day; rewriting a day replaces only that day.
    A filter on `day` then reads only the matching folders."""
    rows = valid.select(utc_date("event_time").alias("day"), "symbol", "price", "volume", "event_time")
    store.replace_partitions(rows, TICKS_BY_DAY, ["day"])
    return store.read(TICKS_BY_DAY).select("day", "symbol", "price", "volume", "event_time")


def stamp_and_append(store: TableStore, valid: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append ticks to the tick store with a row id and a load time, as an insert would.

    Ids continue after the greatest id ever given, so they stay unique across loads, restarts and
    removals, and rise from one load to the next; all rows of a load share its load time, a UTC
    instant. Rows are written once before they are numbered, so `valid` is worked out once. One writer
    per store is assumed. Returns this load's (partition, offset, id, created_at).
    """
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
    stamp = stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)
    highest = lambda: store.read(TICK_STORE, LOADED_TICK).agg(F.max("id")).first()[0]
    first = _remember_ids(store, highest()) + 1
    store.replace(valid.select("partition", "offset", "symbol", "price", "volume", "event_time"), INCOMING)
    store.append(as_loaded(wire.stamp_rows(store.read(INCOMING), first, stamp)), TICK_STORE)
    _remember_ids(store, highest())
    return store.read(TICK_STORE, LOADED_TICK).where(F.col("id") >= first).select("partition", "offset", "id", "created_at")


# -- registered jobs ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for what each job leaves in its store.

BACKFILLED_METRICS_SQL = topic.STORED_MINUTE_METRICS_SQL
BACKFILLED_ANOMALIES_SQL = topic.STORED_MINUTE_ANOMALIES_SQL
CURRENT_METRICS_SQL = """
SELECT symbol, window_start, window_end, avg_price, min_price, max_price, total_volume, tick_count
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start
        ORDER BY tick_count DESC, created_at DESC, id DESC) AS rn FROM metric_revisions)
WHERE rn = 1
"""
DEDUPED_TICKS_SQL = """
SELECT id, symbol, price, volume, event_time, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, price, volume, event_time ORDER BY id) AS rn FROM tick_log)
WHERE rn = 1
"""
TICKS_BY_DAY_SQL = f"""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, symbol, price, volume, event_time
FROM ({topic.DECODED_TICKS_SQL})
"""

def backfill_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return backfill_metrics_into(_store(spark, "backfill_window_metrics"), read_table(spark, folder, "tick_log"))


def backfill_anomalies(spark: SparkSession, folder: str, threshold: float = 0.03) -> DataFrame:
    return backfill_anomalies_into(_store(spark, "backfill_anomalies"), read_table(spark, folder, "tick_log"), threshold)


def upsert_current_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_current_into(_store(spark, "upsert_current_metrics"), read_table(spark, folder, "metric_revisions"))


def dedupe_stored_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_ticks_into(_store(spark, "dedupe_stored_ticks"), read_table(spark, folder, "tick_log"))


def write_tick_store_by_day(spark: SparkSession, folder: str) -> DataFrame:
    valid = ticks.decode_ticks(read_spread(spark, folder, "tick_messages"))
    return store_ticks_by_day(_store(spark, "write_tick_store_by_day"), valid)


def stamp_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    valid = ticks.decode_ticks(read_spread(spark, folder, "tick_messages"))
    return stamp_and_append(_store(spark, "stamp_store_rows"), valid)


def encode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Encode stored ticks as keyed records, land them as a topic folder, and return them."""
    records = wire.encode_ticks(read_table(spark, folder, "tick_log"))
    target = work_root(spark, "encode_ticks") + "/topic"
    write_topic(records, target)
    return spark.read.parquet(target).select("id", "key", "value")
