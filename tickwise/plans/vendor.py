"""Jobs over landed vendor candle responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.operators import contract, metrics, ticks, vendor
from tickwise.plans import topic
from tickwise.schemas import TICK
from tickwise.sources.store import TableStore, work_root
from tickwise.sources.tables import read_spread, read_table
from tickwise.sources.topic import write_topic

# Reference SQL (DuckDB). Status, first that applies: http_error, malformed (not one JSON
# object), rate_limited (key Note), vendor_error (key 'Error Message'), no_data (series
# missing, not an object or empty), malformed (newest candle lacks decimal-text close or
# volume), ok.
_DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
PARSED_RESPONSES_SQL = f"""
WITH p AS (
  SELECT response_id, symbol, requested_at, http_status, TRY_CAST(payload AS JSON) AS j FROM vendor_responses),
q AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys,
         CASE WHEN json_type(j, '$."Time Series (1min)"') = 'OBJECT'
              THEN json_extract(j, '$."Time Series (1min)"') END AS series
  FROM p),
s AS (
  SELECT *, list_max(json_keys(series)) AS newest_key, len(json_keys(series)) AS candles FROM q),
c AS (
  SELECT *, json_extract_string(json_extract(series, '$."' || newest_key || '"'), '$."4. close"') AS close_text,
            json_extract_string(json_extract(series, '$."' || newest_key || '"'), '$."5. volume"') AS volume_text
  FROM s)
SELECT *,
  CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT is_obj THEN 'malformed'
       WHEN list_contains(keys, 'Note') THEN 'rate_limited' WHEN list_contains(keys, 'Error Message') THEN 'vendor_error'
       WHEN series IS NULL OR coalesce(candles, 0) = 0 THEN 'no_data'
       WHEN NOT coalesce(regexp_full_match(close_text, '{_DECIMAL_TEXT}')
                         AND regexp_full_match(volume_text, '{_DECIMAL_TEXT}'), false) THEN 'malformed'
       ELSE 'ok' END AS status
FROM c
"""
RESPONSE_STATUS_SQL = f"SELECT response_id, symbol, status FROM ({PARSED_RESPONSES_SQL})"
STATUS_SUMMARY_SQL = f"SELECT symbol, status, count(*) AS responses FROM ({PARSED_RESPONSES_SQL}) GROUP BY 1, 2"


def _ticks_sql(zone: str) -> str:
    return f"""
SELECT response_id, symbol, CAST(round(CAST(close_text AS DECIMAL(38,18)), 4) AS DOUBLE) AS price,
       TRY_CAST(trunc(CAST(volume_text AS DECIMAL(38,18))) AS INTEGER) AS volume,
       timezone('{zone}', strptime(newest_key, '%Y-%m-%d %H:%M:%S')) AS event_time
FROM ({PARSED_RESPONSES_SQL}) WHERE status = 'ok'
"""


VENDOR_TICKS_SQL = _ticks_sql("UTC")
VENDOR_TICKS_NEW_YORK_SQL = _ticks_sql("America/New_York")
NEWEST_CANDLE_SQL = f"""
SELECT response_id, symbol, newest_key AS candle_key,
       timezone('UTC', strptime(newest_key, '%Y-%m-%d %H:%M:%S')) AS candle_time,
       close_text, volume_text, CAST(candles AS INTEGER) AS candles
FROM ({PARSED_RESPONSES_SQL}) WHERE is_obj AND coalesce(candles, 0) > 0
"""
FRESHNESS_SQL = f"""
SELECT symbol, count(*) AS responses, min(lag) AS min_lag_seconds, avg(lag) AS avg_lag_seconds,
       max(lag) AS max_lag_seconds
FROM (SELECT symbol, (epoch_us(requested_at) - epoch_us(timezone('UTC', strptime(newest_key, '%Y-%m-%d %H:%M:%S'))))
             / 1e6 AS lag
      FROM ({PARSED_RESPONSES_SQL}) WHERE status = 'ok')
GROUP BY symbol
"""
DUPLICATE_CANDLES_SQL = f"""
SELECT symbol, timezone('UTC', strptime(newest_key, '%Y-%m-%d %H:%M:%S')) AS event_time, count(*) AS responses,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       count(DISTINCT close_text) AS closes
FROM ({PARSED_RESPONSES_SQL}) WHERE status = 'ok' GROUP BY 1, 2 HAVING count(*) > 1
"""
CANDLE_BACKFILL_SQL = f"""
WITH candles AS (
  SELECT response_id, symbol, requested_at, key,
         json_extract(series, '$."' || key || '"') AS c
  FROM (SELECT *, unnest(json_keys(series)) AS key FROM ({PARSED_RESPONSES_SQL}) WHERE status = 'ok')),
fields AS (
  SELECT *, json_extract_string(c, '$."1. open"') AS o, json_extract_string(c, '$."2. high"') AS h,
         json_extract_string(c, '$."3. low"') AS l, json_extract_string(c, '$."4. close"') AS cl,
         json_extract_string(c, '$."5. volume"') AS v
  FROM candles),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, key ORDER BY requested_at DESC, response_id DESC) AS rn
  FROM fields WHERE regexp_full_match(cl, '{_DECIMAL_TEXT}') AND regexp_full_match(v, '{_DECIMAL_TEXT}'))
SELECT symbol, timezone('UTC', strptime(key, '%Y-%m-%d %H:%M:%S')) AS candle_time,
       CASE WHEN regexp_full_match(o, '{_DECIMAL_TEXT}') THEN CAST(o AS DOUBLE) END AS open,
       CASE WHEN regexp_full_match(h, '{_DECIMAL_TEXT}') THEN CAST(h AS DOUBLE) END AS high,
       CASE WHEN regexp_full_match(l, '{_DECIMAL_TEXT}') THEN CAST(l AS DOUBLE) END AS low,
       CAST(cl AS DOUBLE) AS close, TRY_CAST(trunc(CAST(v AS DECIMAL(38,18))) AS BIGINT) AS volume, response_id
FROM kept WHERE rn = 1
"""


# Vendor mode: ticks published and decoded again, so the tick rules apply to them.
_VENDOR_TOPIC_TICKS = f"""(
  SELECT symbol, CAST(round(CAST(close_text AS DECIMAL(38,18)), 4) AS DECIMAL(12,4)) AS price,
         TRY_CAST(trunc(CAST(volume_text AS DECIMAL(38,18))) AS INTEGER) AS volume,
         timezone('UTC', strptime(newest_key, '%Y-%m-%d %H:%M:%S')) AS event_time
  FROM ({PARSED_RESPONSES_SQL})
  WHERE status = 'ok' AND abs(round(CAST(close_text AS DECIMAL(38,18)), 4)) < 100000000
    AND TRY_CAST(trunc(CAST(volume_text AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)"""
PUBLISHED_TICKS_SQL = f"SELECT symbol AS key_text, symbol, price, volume, event_time, 'vendor_feed' AS source FROM {_VENDOR_TOPIC_TICKS}"
VENDOR_MODE_METRICS_SQL = topic.metrics_sql_over(_VENDOR_TOPIC_TICKS)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return vendor.classify(read_spread(spark, folder, "vendor_responses"))


def ingest_into(store: TableStore, classified: DataFrame, topic_folder: str, source_tz: str = "UTC") -> DataFrame:
    """Turn classified responses into ticks, publish them as keyed records, and set the
    failed responses aside with their status. Returns the ticks."""
    vendor_ticks = vendor.to_ticks(classified, source_tz)
    store.append(vendor.failures(classified), "vendor_failures")
    store.append(vendor_ticks, "vendor_ticks")
    write_topic(vendor.tick_records(store.read("vendor_ticks")), topic_folder)
    return store.read("vendor_ticks")


def vendor_response_status(spark: SparkSession, folder: str) -> DataFrame:
    return _classified(spark, folder).select("response_id", "symbol", "status")


def vendor_newest_candle(spark: SparkSession, folder: str) -> DataFrame:
    return vendor.newest_candles(read_spread(spark, folder, "vendor_responses"))


def vendor_candle_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = work_root(spark, "vendor_candle_ingest")
    return ingest_into(TableStore(spark, root), _classified(spark, folder), f"{root}/topic")


def vendor_ticks_in_zone(spark: SparkSession, folder: str, source_tz: str = "America/New_York") -> DataFrame:
    return vendor.to_ticks(_classified(spark, folder), source_tz)


def vendor_mode_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor mode end to end: ticks are published to a topic first, then the topic is
    decoded with the tick rules and aggregated into one-minute metrics."""
    root = work_root(spark, "vendor_mode_metrics")
    ingest_into(TableStore(spark, root), _classified(spark, folder), f"{root}/topic")
    records = spark.read.parquet(f"{root}/topic").select(
        "key", "value", F.lit("vendor").alias("topic"), F.lit(0).alias("partition"), "response_id")
    decoded = ticks.decode_records(records.withColumnRenamed("response_id", "offset"))
    return metrics.metric_columns(metrics.window_metrics(ticks.valid_ticks(decoded), "1 minute"))


def vendor_candle_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return vendor.candle_backfill(_classified(spark, folder))


CONFIRMED_ANOMALIES_SQL = f"""
SELECT symbol, event_time, price, avg_price, high AS candle_high,
       (high - CAST(avg_price AS DOUBLE)) / nullif(CAST(avg_price AS DOUBLE), 0) AS vendor_deviation,
       (high - CAST(avg_price AS DOUBLE)) / nullif(CAST(avg_price AS DOUBLE), 0) >= 0.03 AS confirmed
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, event_time ORDER BY created_at DESC, id DESC) AS rn FROM anomaly_log) a
LEFT JOIN (SELECT symbol, candle_time + INTERVAL 1 MINUTE AS event_time, high FROM ({CANDLE_BACKFILL_SQL})) c
  USING (symbol, event_time)
WHERE rn = 1
"""


def confirm_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored anomalies checked against the vendor's candle of the same minute."""
    return vendor.confirm_anomalies(read_table(spark, folder, "anomaly_log"), vendor_candle_backfill(spark, folder))


def vendor_duplicate_candles(spark: SparkSession, folder: str) -> DataFrame:
    return vendor.duplicate_candles(_classified(spark, folder))


def vendor_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return vendor.freshness(_classified(spark, folder))


def vendor_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return vendor.status_summary(_classified(spark, folder))


POLL_GAPS_SQL = f"""
WITH ok AS (
  SELECT symbol, response_id, requested_at, newest_key AS candle FROM ({PARSED_RESPONSES_SQL}) WHERE status = 'ok'),
p AS (
  SELECT *, lag(requested_at) OVER (PARTITION BY symbol ORDER BY requested_at, response_id) AS prev_at,
            lag(candle) OVER (PARTITION BY symbol ORDER BY requested_at, response_id) AS prev_candle
  FROM ok)
SELECT symbol, count(*) AS polls, count(prev_at) AS gaps,
       min((epoch_us(requested_at) - epoch_us(prev_at)) / 1e6) AS min_gap_seconds,
       avg((epoch_us(requested_at) - epoch_us(prev_at)) / 1e6) AS avg_gap_seconds,
       max((epoch_us(requested_at) - epoch_us(prev_at)) / 1e6) AS max_gap_seconds,
       count(*) FILTER (WHERE prev_at IS NOT NULL AND candle <= prev_candle) AS stale_polls
FROM p GROUP BY symbol
"""


def vendor_poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the spacing of usable polls and how many brought no newer candle, to size
    the polling interval."""
    return vendor.poll_gaps(_classified(spark, folder))


def conform_vendor_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ticks held to the stored tick table's contract: price DECIMAL(12,4) rounded half
    away from zero, no nulls; rows that break it carry the broken rule in `violation`."""
    vendor_ticks = vendor.to_ticks(_classified(spark, folder))
    with_id = StructType([StructField("response_id", LongType()), *TICK.fields])
    return contract.conform(vendor_ticks.select("response_id", *TICK.fieldNames()), with_id)
