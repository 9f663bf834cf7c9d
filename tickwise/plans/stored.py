"""Jobs over the stored tables: serving reads, dashboard shaping, audits and compactions.

Each job that can be stated in SQL has its reference query beside it, as a constant named
for what it computes, written for DuckDB over the same tables registered as views. The
tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import audits, candles, reports, rolling, serving
from tickwise.operators.anomalies import score_revisions
from tickwise.sources import symbol_table
from tickwise.sources.store import TableStore, work_root
from tickwise.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _test_symbol(spark: SparkSession, folder: str) -> str:
    """The symbol with the most revisions, in lower case, as a caller might type it."""
    return (serving.most_revised_symbol(_t(spark, folder, "metric_revisions")) or "").lower()


# -- serving -------------------------------------------------------------------------------

NEWEST_TICKS_SQL = """
SELECT symbol, price, volume, event_time FROM tick_log
ORDER BY event_time DESC, symbol, price, volume LIMIT 50
"""


def serve_latest_ticks(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    return serving.latest_ticks(_t(spark, folder, "tick_log"), limit)


LATEST_METRICS_SQL = """
SELECT symbol, window_start, window_end, avg_price, min_price, max_price, total_volume, tick_count
FROM (SELECT *, row_number() OVER (PARTITION BY symbol
        ORDER BY window_end DESC, tick_count DESC, created_at DESC, id DESC) AS rn FROM metric_revisions)
WHERE rn = 1
"""


def serve_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return serving.latest_metrics(_t(spark, folder, "metric_revisions"))


_TEST_SYMBOL_SQL = """(SELECT symbol FROM metric_revisions GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)"""

SYMBOL_HISTORY_SQL = f"""
SELECT symbol, window_start, window_end, avg_price, min_price, max_price, total_volume, tick_count
FROM metric_revisions WHERE symbol = upper(lower({_TEST_SYMBOL_SQL}))
ORDER BY window_end DESC, tick_count DESC, created_at DESC, id DESC LIMIT 30
"""


def serve_symbol_history(spark: SparkSession, folder: str, symbol: str | None = None, limit: int = 30) -> DataFrame:
    s = symbol if symbol is not None else _test_symbol(spark, folder)
    return serving.symbol_history(_t(spark, folder, "metric_revisions"), s, limit)


NEWEST_ANOMALIES_SQL = """
SELECT symbol, price, avg_price, pct_deviation, event_time FROM anomaly_log
ORDER BY event_time DESC, symbol, price, avg_price, pct_deviation, created_at DESC, id DESC LIMIT 25
"""


def serve_latest_anomalies(spark: SparkSession, folder: str, limit: int = 25) -> DataFrame:
    return serving.latest_anomalies(_t(spark, folder, "anomaly_log"), limit)


HISTORY_ASCENDING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY window_end, tick_count, created_at, id) AS INTEGER) AS pos,
       symbol, window_start, window_end, avg_price, min_price, max_price, total_volume, tick_count
FROM (SELECT * FROM metric_revisions WHERE symbol = upper(lower({_TEST_SYMBOL_SQL}))
      ORDER BY window_end DESC, tick_count DESC, created_at DESC, id DESC LIMIT 30)
"""


def symbol_history_ascending(spark: SparkSession, folder: str, symbol: str | None = None, limit: int = 30) -> DataFrame:
    s = symbol if symbol is not None else _test_symbol(spark, folder)
    return serving.history_ascending(_t(spark, folder, "metric_revisions"), s, limit)


CURRENT_HISTORY_SQL = f"""
SELECT symbol, window_start, window_end, avg_price, min_price, max_price, total_volume, tick_count
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start
        ORDER BY tick_count DESC, created_at DESC, id DESC) AS rn
      FROM metric_revisions WHERE symbol = upper(lower({_TEST_SYMBOL_SQL})))
WHERE rn = 1 ORDER BY window_end DESC, window_start DESC LIMIT 30
"""


def current_symbol_history(spark: SparkSession, folder: str, symbol: str | None = None, limit: int = 30) -> DataFrame:
    s = symbol if symbol is not None else _test_symbol(spark, folder)
    return serving.current_history(_t(spark, folder, "metric_revisions"), s, limit)


SYMBOL_OVERVIEW_SQL = """
SELECT symbol, min(window_start) AS first_window, max(window_end) AS last_window_end, arg_max(avg_price, window_end) AS last_price,
       min(min_price) AS lowest_price, max(max_price) AS highest_price, CAST(sum(total_volume) AS BIGINT) AS total_volume,
       CAST(sum(tick_count) AS BIGINT) AS tick_count, count(*) AS windows
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY tick_count DESC, created_at DESC, id DESC) AS rn
      FROM metric_revisions)
WHERE rn = 1 GROUP BY symbol
"""


def symbol_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per symbol for its page on the dashboard, read without a shuffle from a table of current metrics
    in buckets by symbol."""
    path = work_root(spark, "symbol_overview")
    table = symbol_table.write_by_symbol(_t(spark, folder, "metric_revisions"), path.rsplit("/", 1)[1].replace("-", "_"), path)
    return symbol_table.symbol_overview(table)


# -- dashboard -----------------------------------------------------------------------------

PRICE_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY window_end, tick_count, created_at, id) AS INTEGER) AS pos,
       strftime(window_end AT TIME ZONE 'UTC', '%H:%M:%S') AS time_label,
       CAST(avg_price AS DOUBLE) AS avg_price
FROM (SELECT * FROM metric_revisions WHERE symbol = upper(lower({_TEST_SYMBOL_SQL}))
      ORDER BY window_end DESC, tick_count DESC, created_at DESC, id DESC LIMIT 30)
"""


def price_series(spark: SparkSession, folder: str, symbol: str | None = None, limit: int = 30) -> DataFrame:
    s = symbol if symbol is not None else _test_symbol(spark, folder)
    return reports.price_series(_t(spark, folder, "metric_revisions"), s, limit)


TICK_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, symbol, price, volume) AS INTEGER) AS pos, symbol,
       '$' || CAST(round(price, 2) AS DECIMAL(38,2)) AS price_text,
       format('{:,}', volume) AS volume_text
FROM (SELECT * FROM tick_log ORDER BY event_time DESC, symbol, price, volume LIMIT 20)
"""


def tick_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tick_report(_t(spark, folder, "tick_log"), 20)


ANOMALY_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, symbol, price, avg_price, pct_deviation,
                                        created_at DESC, id DESC) AS INTEGER) AS pos, symbol,
       '$' || CAST(round(price, 2) AS DECIMAL(38,2)) AS price_text,
       CAST(round(CAST(pct_deviation AS DECIMAL(38,6)) * 100, 2) AS DECIMAL(38,2)) || '%' AS deviation_text
FROM (SELECT * FROM anomaly_log
      ORDER BY event_time DESC, symbol, price, avg_price, pct_deviation, created_at DESC, id DESC LIMIT 10)
"""


def anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.anomaly_report(_t(spark, folder, "anomaly_log"), 10)


SUMMARY_CARDS_SQL = """
SELECT symbol, window_end,
       coalesce('$' || CAST(round(avg_price, 2) AS DECIMAL(38,2)), '-') AS avg_text,
       coalesce('$' || CAST(round(min_price, 2) AS DECIMAL(38,2)), '-') || ' - ' ||
       coalesce('$' || CAST(round(max_price, 2) AS DECIMAL(38,2)), '-') AS range_text,
       format('{:,}', coalesce(total_volume, 0)) AS volume_text
FROM (SELECT *, row_number() OVER (PARTITION BY symbol
        ORDER BY window_end DESC, tick_count DESC, created_at DESC, id DESC) AS rn FROM metric_revisions)
WHERE rn = 1
"""


def dashboard_refresh(spark: SparkSession, folder: str, symbol: str | None = None) -> DataFrame:
    """One refresh: the cards, the newest ticks and anomalies and the selected symbol's price
    series are stored as the dashboard's tables; returns the stored cards. Without a symbol the
    first one in the symbol picker is selected."""
    revisions = _t(spark, folder, "metric_revisions")
    s = symbol if symbol is not None else revisions.agg(F.min("symbol")).first()[0] or ""
    board = reports.dashboard(_t(spark, folder, "metric_revisions"), _t(spark, folder, "tick_log"),
                              _t(spark, folder, "anomaly_log"), s)
    store = TableStore(spark, work_root(spark, "dashboard_refresh"))
    reports.store_dashboard(store, board)
    return store.read("cards")


SYMBOL_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS pos, symbol
FROM (SELECT DISTINCT symbol FROM metric_revisions)
"""


def symbol_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.symbol_list(_t(spark, folder, "metric_revisions"))


# -- stored ticks --------------------------------------------------------------------------

DUPLICATE_TICKS_SQL = """
SELECT symbol, price, volume, event_time, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM tick_log GROUP BY symbol, price, volume, event_time HAVING count(*) > 1
"""


def duplicate_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_ticks(_t(spark, folder, "tick_log"))


LAST_PRICE_SQL = """
SELECT symbol, price, volume, event_time, id
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, id DESC) AS rn FROM tick_log)
WHERE rn = 1
"""


def last_price_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return audits.last_price(_t(spark, folder, "tick_log"))


ARRIVAL_LAG_SQL = """
SELECT symbol, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ticks,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(event_time) > 120000000) AS late_ticks,
       max(epoch_us(created_at) - epoch_us(event_time)) / 1e6 AS max_lag_seconds
FROM tick_log GROUP BY 1, 2
"""


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.arrival_lag(_t(spark, folder, "tick_log"))


# Exact mean in units of 0.0001, rounded half away from zero: sign(s) * ((2|s| + n) // 2n).
_EXACT_MEAN = ("CAST(sign(sum(price)) * ((2 * abs(sum(CAST(price * 10000 AS HUGEINT))) + count(*)) "
               "// (2 * count(*))) / 10000 AS DECIMAL(12,4))")

DAILY_METRICS_SQL = f"""
SELECT symbol, timezone('UTC', date_trunc('day', event_time AT TIME ZONE 'UTC')) AS window_start,
       timezone('UTC', date_trunc('day', event_time AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS window_end,
       {_EXACT_MEAN} AS avg_price, min(price) AS min_price, max(price) AS max_price,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count
FROM tick_log GROUP BY 1, 2
"""


def window_metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    return audits.daily_metrics(_t(spark, folder, "tick_log"))


VOLUME_LEADERS_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, total_volume, ticks FROM (
  SELECT day, symbol, total_volume, ticks,
         row_number() OVER (PARTITION BY day ORDER BY total_volume DESC, symbol) AS rank
  FROM (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, symbol,
               CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS ticks FROM tick_log GROUP BY 1, 2))
WHERE rank <= 10
"""


def symbol_volume_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return audits.volume_leaders(_t(spark, folder, "tick_log"), 10)


def approx_deviation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audits.deviation_quantiles(_t(spark, folder, "tick_log"))


PRICE_CANDLES_SQL = """
WITH spans AS (SELECT unnest(['1 minute', '1 hour', '1 day']) AS span, unnest([60000000, 3600000000, 86400000000]) AS us),
candles AS (
  SELECT symbol, span, make_timestamptz(epoch_us(event_time) // us * us) AS start,
         arg_min(price, (event_time, id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (event_time, id)) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS ticks
  FROM tick_log, spans GROUP BY 1, 2, 3)
SELECT *, CAST(close AS DOUBLE) / nullif(CAST(lag(close) OVER (PARTITION BY symbol, span ORDER BY start) AS DOUBLE), 0) - 1 AS change
FROM candles
"""


def price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The candles that price charts draw, per minute, hour and day."""
    return candles.price_candles(_t(spark, folder, "tick_log"))


ROLLING_ALERTS_SQL = """
SELECT id, symbol, event_time, price,
       CAST(sign(total) * ((2 * abs(CAST(total * 10000 AS HUGEINT)) + n) // (2 * n)) / 10000 AS DECIMAL(12,4)) AS rolling_avg, n AS rolling_ticks,
       (CAST(price AS DOUBLE) - CAST(total AS DOUBLE) / n) / (CAST(total AS DOUBLE) / n) AS pct_deviation
FROM (SELECT *, sum(price) OVER recent AS total, count(*) OVER recent AS n FROM tick_log
      WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(event_time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW))
WHERE total <> 0 AND abs((CAST(price AS DOUBLE) - CAST(total AS DOUBLE) / n) / (CAST(total AS DOUBLE) / n)) >= 0.03
"""


def rolling_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks at least 3% from their symbol's mean of the last minute."""
    return rolling.rolling_alerts(_t(spark, folder, "tick_log"))


# -- stored metrics and anomalies ----------------------------------------------------------

DUPLICATE_REVISIONS_SQL = """
SELECT symbol, window_start, window_end, avg_price, min_price, max_price, total_volume, tick_count,
       count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM metric_revisions GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_revisions(_t(spark, folder, "metric_revisions"))


SCORED_REVISIONS_SQL = """
SELECT id, symbol, max_price AS price, avg_price,
       CAST(round(abs(max_price - avg_price) / avg_price, 4) AS DECIMAL(8,4)) AS pct_deviation,
       window_end AS event_time
FROM metric_revisions
WHERE avg_price <> 0 AND abs(max_price - avg_price) / avg_price >= 0.03
"""


def score_stored_revisions(spark: SparkSession, folder: str, threshold: float = 0.03) -> DataFrame:
    return score_revisions(_t(spark, folder, "metric_revisions"), threshold)


TABLE_AUDIT_SQL = """
SELECT 'metric_revisions' AS table_name, id, rule FROM (
  SELECT id, unnest(list_filter([
    CASE WHEN epoch_us(window_start) % 60000000 <> 0 THEN 'window_misaligned' END,
    CASE WHEN window_end <> window_start + INTERVAL 1 MINUTE THEN 'window_length' END,
    CASE WHEN NOT (min_price <= avg_price AND avg_price <= max_price) THEN 'price_order' END,
    CASE WHEN tick_count < 1 THEN 'empty_window' END,
    CASE WHEN total_volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL)) AS rule
  FROM metric_revisions)
UNION ALL
SELECT 'anomaly_log' AS table_name, id, rule FROM (
  SELECT id, unnest(list_filter([
    CASE WHEN pct_deviation < 0.03 THEN 'below_threshold' END,
    CASE WHEN avg_price = 0 OR abs(pct_deviation - abs(price - avg_price) / avg_price) > 0.0002
         THEN 'deviation_mismatch' END], lambda x: x IS NOT NULL)) AS rule
  FROM anomaly_log)
"""


def stored_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.table_audit(_t(spark, folder, "metric_revisions"), _t(spark, folder, "anomaly_log"))


LATE_RECONCILIATION_SQL = """
WITH stored AS (
  SELECT symbol, date_trunc('minute', event_time) AS window_start, count(*) AS stored_ticks
  FROM tick_log GROUP BY 1, 2),
final AS (
  SELECT symbol, window_start, tick_count AS metric_ticks FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start
                                 ORDER BY tick_count DESC, created_at DESC, id DESC) AS rn
    FROM metric_revisions) WHERE rn = 1)
SELECT symbol, window_start, stored_ticks, metric_ticks, stored_ticks - metric_ticks AS difference FROM (
  SELECT coalesce(s.symbol, f.symbol) AS symbol, coalesce(s.window_start, f.window_start) AS window_start,
         coalesce(s.stored_ticks, 0) AS stored_ticks, coalesce(f.metric_ticks, 0) AS metric_ticks
  FROM stored s FULL OUTER JOIN final f ON s.symbol = f.symbol AND s.window_start = f.window_start)
WHERE stored_ticks <> metric_ticks
"""


def late_tick_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_reconciliation(_t(spark, folder, "tick_log"), _t(spark, folder, "metric_revisions"))


RETRACTIONS_SQL = """
WITH scored AS (
  SELECT *, CASE WHEN avg_price <> 0 THEN abs(max_price - avg_price) / avg_price END AS score,
         row_number() OVER (PARTITION BY symbol, window_start
                            ORDER BY tick_count DESC, created_at DESC, id DESC) AS rn
  FROM metric_revisions)
SELECT symbol, window_start, count(*) FILTER (WHERE score >= 0.03) AS alerting_revisions,
       CAST(max(score) AS DOUBLE) AS max_score,
       CAST(max(score) FILTER (WHERE rn = 1) AS DOUBLE) AS final_score
FROM scored GROUP BY symbol, window_start
HAVING count(*) FILTER (WHERE score >= 0.03) > 0 AND NOT coalesce(max(score) FILTER (WHERE rn = 1) >= 0.03, false)
"""


def anomaly_retractions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.retractions(_t(spark, folder, "metric_revisions"))


CURRENT_ANOMALIES_SQL = """
SELECT symbol, event_time, arg_max(price, (created_at, id)) AS price,
       arg_max(avg_price, (created_at, id)) AS avg_price,
       arg_max(pct_deviation, (created_at, id)) AS pct_deviation, count(*) AS revisions
FROM anomaly_log GROUP BY symbol, event_time
"""


def current_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return audits.current_anomalies(_t(spark, folder, "anomaly_log"))


ANOMALY_COUNTS_DAILY_SQL = """
SELECT symbol, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT event_time) AS windows,
       count(*) AS alerts, max(pct_deviation) AS max_pct_deviation
FROM anomaly_log GROUP BY 1, 2
"""


def anomaly_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return audits.anomaly_counts_daily(_t(spark, folder, "anomaly_log"))


SEVERITY_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pct_deviation DESC, event_time DESC, symbol) AS INTEGER) AS rank,
       symbol, event_time, pct_deviation, price, revisions
FROM (SELECT symbol, event_time, max(pct_deviation) AS pct_deviation,
             arg_max(price, (pct_deviation, price)) AS price, count(*) AS revisions
      FROM anomaly_log GROUP BY symbol, event_time
      ORDER BY pct_deviation DESC, event_time DESC, symbol LIMIT 25)
"""


def anomaly_severity_top(spark: SparkSession, folder: str) -> DataFrame:
    return audits.severity_top(_t(spark, folder, "anomaly_log"), 25)


THRESHOLD_SWEEP_SQL = """
WITH w AS (
  SELECT symbol, window_start,
         max(CASE WHEN avg_price <> 0 THEN abs(max_price - avg_price) / avg_price END) AS max_score,
         arg_max(CASE WHEN avg_price <> 0 THEN abs(max_price - avg_price) / avg_price END,
                 (tick_count, created_at, id)) AS final_score
  FROM metric_revisions GROUP BY 1, 2),
g AS (SELECT *, unnest([0.01, 0.02, 0.03, 0.04, 0.05, 0.075, 0.1]) AS threshold FROM w)
SELECT CAST(threshold AS DOUBLE) AS threshold,
       count(*) FILTER (WHERE max_score >= threshold) AS alerting_windows,
       count(*) FILTER (WHERE final_score >= threshold) AS final_alerting_windows,
       count(*) FILTER (WHERE max_score >= threshold AND NOT coalesce(final_score >= threshold, false))
         AS retracted_windows,
       CASE WHEN count(*) FILTER (WHERE max_score >= threshold) > 0
            THEN count(*) FILTER (WHERE max_score >= threshold AND NOT coalesce(final_score >= threshold, false))
                 / count(*) FILTER (WHERE max_score >= threshold) END AS retracted_share
FROM g GROUP BY threshold
"""


def anomaly_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How many stored windows alert, alert finally and are retracted at each candidate
    threshold, to choose the anomaly threshold."""
    return audits.threshold_sweep(_t(spark, folder, "metric_revisions"))
