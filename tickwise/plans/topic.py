"""Jobs over the landed tick topic: decoding, quarantine and metrics from valid ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.functions.timeutil import utc_date
from tickwise.operators import anomalies, metrics, ticks
from tickwise.operators.compaction import pick_greatest
from tickwise.schemas import METRIC_COLUMNS
from tickwise.sources.tables import read_spread, read_table
from tickwise.sources.topic import with_text


# Reference SQL (DuckDB). Valid ticks: the value is one JSON object; symbol a string or a
# number; price an unquoted finite number below 10^8 after rounding half away from zero to
# four places; volume an unquoted 32-bit integer; event_time ISO 8601 (no offset means UTC).
_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
DECODED_RECORDS_SQL = f"""
WITH raw AS (
  SELECT partition, "offset", key, timestamp, decode(value) AS v FROM tick_messages),
js AS (
  SELECT *, TRY_CAST(v AS JSON) AS parsed FROM raw),
j AS (
  SELECT *, coalesce(json_type(parsed) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS o FROM js),
tok AS (
  SELECT *,
    json_type(o, '$.symbol') AS st, json_type(o, '$.price') AS pt, json_type(o, '$.volume') AS vt,
    json_type(o, '$.event_time') AS et,
    CASE WHEN json_type(o, '$.source') = 'VARCHAR' THEN json_extract_string(o, '$.source') END AS source,
    json_extract_string(o, '$.event_time') AS et_text
  FROM j),
val AS (
  SELECT *,
    CASE WHEN st = 'VARCHAR' OR st IN {_NUMERIC} THEN json_extract_string(o, '$.symbol') END AS symbol,
    CASE WHEN pt IN {_NUMERIC} AND isfinite(TRY_CAST(json_extract_string(o, '$.price') AS DOUBLE))
         THEN TRY_CAST(json_extract_string(o, '$.price') AS DECIMAL(38,4)) END AS p4,
    CASE WHEN vt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.volume') AS INTEGER) END AS volume,
    CASE WHEN et = 'VARCHAR' AND regexp_full_match(et_text, '{_ISO}')
         THEN TRY_CAST(CASE WHEN regexp_matches(et_text, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') THEN et_text
                            ELSE et_text || 'Z' END AS TIMESTAMPTZ) END AS event_time
  FROM tok)
SELECT partition, "offset", key, timestamp, v AS value_text, symbol,
       CASE WHEN abs(p4) < 100000000 THEN CAST(p4 AS DECIMAL(12,4)) END AS price, volume, event_time, source,
       CASE WHEN NOT is_obj THEN 'not_json' WHEN symbol IS NULL THEN 'bad_symbol'
            WHEN p4 IS NULL OR abs(p4) >= 100000000 THEN 'bad_price' WHEN volume IS NULL THEN 'bad_volume'
            WHEN event_time IS NULL THEN 'bad_event_time' END AS reason
FROM val
"""
_VALID = f"(SELECT * FROM ({DECODED_RECORDS_SQL}) WHERE reason IS NULL)"


def _bucket(micros: int) -> str:
    return f"to_timestamp((epoch_us(event_time) // {micros}) * {micros // 1_000_000})"


def _metrics_sql(micros: int, source: str = _VALID) -> str:
    return f"""
SELECT symbol, {_bucket(micros)} AS window_start, {_bucket(micros)} + to_microseconds({micros}) AS window_end,
       CAST(sign(sum(price)) * ((2 * abs(sum(CAST(price * 10000 AS HUGEINT))) + count(*)) // (2 * count(*)))
            / 10000 AS DECIMAL(12,4)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, CAST(sum(volume) AS BIGINT) AS total_volume,
       count(*) AS tick_count, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price
FROM {source} GROUP BY 1, 2, 3
"""


def _anomalies_sql(micros: int, source: str = _VALID) -> str:
    score = "CASE WHEN mean_price <> 0 THEN abs(CAST(max_price AS DOUBLE) - mean_price) / mean_price END"
    return f"""
SELECT symbol, max_price AS price, avg_price,
       CAST(round(CAST(CAST({score} AS VARCHAR) AS DECIMAL(38,18)), 4) AS DECIMAL(8,4)) AS pct_deviation,
       window_end AS event_time
FROM ({_metrics_sql(micros, source)}) WHERE {score} >= 0.03
"""


_MINUTE_US = 60_000_000
_HOUR_US = 3_600_000_000
_METRIC_COLS = "symbol, window_start, window_end, avg_price, min_price, max_price, total_volume, tick_count"

READ_TOPIC_SQL = """
SELECT topic, partition, "offset", timestamp, decode(key) AS key_text, decode(value) AS value_text FROM tick_messages
"""
DECODED_TICKS_SQL = f"""SELECT partition, "offset", symbol, price, volume, event_time, source FROM {_VALID}"""
REJECTED_RECORDS_SQL = f"""
SELECT partition, "offset", reason, value_text FROM ({DECODED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""
REJECT_SUMMARY_SQL = f"""
SELECT day, reason, rejected, total, rejected / total AS share FROM (
  SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*) AS rejected,
         sum(count(*)) OVER (PARTITION BY CAST(timestamp AT TIME ZONE 'UTC' AS DATE)) AS total
  FROM ({DECODED_RECORDS_SQL}) GROUP BY 1, 2)
WHERE reason IS NOT NULL
"""
KEY_MISMATCH_SQL = f"""
SELECT partition, "offset", decode(key) AS key_text, symbol FROM {_VALID}
WHERE key IS NULL OR decode(key) <> symbol
"""
MINUTE_METRICS_SQL = f"SELECT {_METRIC_COLS} FROM ({_metrics_sql(_MINUTE_US)})"
HOURLY_METRICS_SQL = f"SELECT {_METRIC_COLS} FROM ({_metrics_sql(_HOUR_US)})"
LATEST_MINUTE_SQL = f"""
SELECT {_METRIC_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS rn
  FROM ({_metrics_sql(_MINUTE_US)})) WHERE rn = 1
"""
DEVIATION_SCORES_SQL = f"""
SELECT symbol, window_start, window_end, mean_price, max_price,
       CASE WHEN mean_price <> 0 THEN abs(CAST(max_price AS DOUBLE) - mean_price) / mean_price END AS pct_deviation
FROM ({_metrics_sql(_MINUTE_US)})
"""
MINUTE_ANOMALIES_SQL = _anomalies_sql(_MINUTE_US)
STORED_MINUTE_METRICS_SQL = f"SELECT {_METRIC_COLS} FROM ({_metrics_sql(_MINUTE_US, 'tick_log')})"


def metrics_sql_over(ticks_sql: str, micros: int = _MINUTE_US) -> str:
    """Reference SQL of window metrics over any relation of ticks."""
    return f"SELECT {_METRIC_COLS} FROM ({_metrics_sql(micros, ticks_sql)})"
STORED_MINUTE_ANOMALIES_SQL = _anomalies_sql(_MINUTE_US, "tick_log")
HOURLY_ANOMALIES_SQL = _anomalies_sql(_HOUR_US)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_spread(spark, folder, "tick_messages")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return ticks.decode_ticks(_records(spark, folder))


def read_tick_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record with key and value as UTF-8 text."""
    return with_text(read_table(spark, folder, "tick_messages"))


def decode_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed tick per valid record, re-sent copies included."""
    return _valid(spark, folder)


def reject_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per invalid record with the first failing check."""
    return ticks.rejects(ticks.decode_records(_records(spark, folder)))


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per reason and UTC broker day, with the day's total and share."""
    decoded = ticks.decode_records(_records(spark, folder), keep=("timestamp",)).withColumn("day", utc_date("timestamp"))
    # One pass: count every (day, reason) pair, valid records under a null reason.
    per = decoded.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n"))
    # A handful of rows per day remain, so the per-day total is a small window.
    per = per.withColumn("total", F.sum("n").over(Window.partitionBy("day")))
    return (per.where(F.col("reason").isNotNull())
            .select("day", "reason", F.col("n").alias("rejected"), "total",
                    (F.col("n") / F.col("total")).alias("share")))


def key_symbol_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose key is missing or is not exactly the decoded symbol."""
    decoded = ticks.decode_records(_records(spark, folder), keep=("partition", "offset", "key")).where(
        F.col("reason").isNull())
    key = F.col("key").cast("string")
    return (decoded.where(key.isNull() | (key != F.col("symbol")))
            .select("partition", "offset", key.alias("key_text"), "symbol"))


def replay_topic_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Final one-minute metrics of the whole topic replayed as one batch."""
    return metrics.metric_columns(metrics.window_metrics(_valid(spark, folder), "1 minute"))


def latest_minute_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's newest one-minute window of valid topic ticks."""
    minute = metrics.window_metrics(_valid(spark, folder), "1 minute")
    payload = [c for c in METRIC_COLUMNS if c != "symbol"]
    return pick_greatest(minute, ["symbol"], ["window_start"], payload).select(*METRIC_COLUMNS)


def window_metrics_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour metrics of valid topic ticks."""
    return metrics.metric_columns(metrics.window_metrics(_valid(spark, folder), "1 hour"))


def deviation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The deviation score of every one-minute window of valid topic ticks."""
    return anomalies.deviation_scores(metrics.window_metrics(_valid(spark, folder), "1 minute"))


def detect_anomalies(spark: SparkSession, folder: str, threshold: float = 0.03) -> DataFrame:
    """Final one-minute windows scoring at least `threshold`."""
    return anomalies.detect(metrics.window_metrics(_valid(spark, folder), "1 minute"), threshold)


def hourly_anomalies(spark: SparkSession, folder: str, threshold: float = 0.03) -> DataFrame:
    """One-hour windows scoring at least `threshold`."""
    return anomalies.detect(metrics.window_metrics(_valid(spark, folder), "1 hour"), threshold)
