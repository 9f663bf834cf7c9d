"""Jobs over watchlists, listings and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import candles, prices, watchlists
from tickwise.sources.tables import read_table

_ITEMS_SQL = """
  SELECT watchlist_id, trim(upper(item), ' \t') AS symbol, idx
  FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS item,
               generate_subscripts(string_split(symbols, ','), 1) AS idx
        FROM watchlists WHERE symbols IS NOT NULL)
"""

NORMALISED_WATCHLISTS_SQL = f"""
SELECT watchlist_id, CAST(row_number() OVER (PARTITION BY watchlist_id ORDER BY idx) AS INTEGER) AS pos, symbol
FROM ({_ITEMS_SQL}) WHERE symbol <> ''
"""


def normalise_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.normalise(read_table(spark, folder, "watchlists"))


WATCHLIST_TICKS_SQL = f"""
SELECT id, symbol, price, volume, event_time, created_at FROM tick_log
WHERE symbol IN (SELECT symbol FROM ({_ITEMS_SQL}) WHERE symbol <> '')
"""


def watchlist_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.restrict(read_table(spark, folder, "tick_log"), read_table(spark, folder, "watchlists")).select(
        "id", "symbol", "price", "volume", "event_time", "created_at")


WATCHLIST_LATEST_METRICS_SQL = f"""
WITH pairs AS (SELECT DISTINCT watchlist_id, symbol FROM ({_ITEMS_SQL}) WHERE symbol <> ''),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol
             ORDER BY window_end DESC, tick_count DESC, created_at DESC, id DESC) AS rn FROM metric_revisions)
           WHERE rn = 1)
SELECT p.watchlist_id, p.symbol, l.window_end, l.avg_price, l.min_price, l.max_price, l.total_volume, l.tick_count
FROM pairs p LEFT JOIN latest l ON p.symbol = l.symbol
"""


def watchlist_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.latest_metrics_per_list(read_table(spark, folder, "watchlists"),
                                              read_table(spark, folder, "metric_revisions"))


WATCHLIST_ANOMALIES_SQL = f"""
WITH pairs AS (SELECT DISTINCT watchlist_id, symbol FROM ({_ITEMS_SQL}) WHERE symbol <> ''),
per AS (SELECT symbol, count(*) AS alerts, count(DISTINCT event_time) AS windows,
               max(event_time) AS latest_event_time FROM anomaly_log GROUP BY symbol)
SELECT p.watchlist_id, p.symbol, coalesce(alerts, 0) AS alerts, coalesce(windows, 0) AS windows, latest_event_time
FROM pairs p LEFT JOIN per ON p.symbol = per.symbol
"""


def watchlist_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.anomalies_per_list(read_table(spark, folder, "watchlists"), read_table(spark, folder, "anomaly_log"))


WATCHLIST_RETURNS_SQL = f"""
WITH closes AS (
  SELECT symbol, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(arg_max(price, (event_time, id)) AS DOUBLE) AS close
  FROM tick_log GROUP BY 1, 2),
changes AS (
  SELECT symbol, day, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY day), 0) - 1 AS change FROM closes),
pairs AS (SELECT DISTINCT watchlist_id, symbol FROM ({_ITEMS_SQL}) WHERE symbol <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY watchlist_id, day ORDER BY change DESC, symbol) AS best,
            row_number() OVER (PARTITION BY watchlist_id, day ORDER BY change, symbol) AS worst
  FROM pairs JOIN changes USING (symbol) WHERE change IS NOT NULL)
SELECT watchlist_id, day, count(*) AS symbols, avg(change) AS avg_change,
       max(symbol) FILTER (WHERE best = 1) AS best_symbol, max(change) FILTER (WHERE best = 1) AS best_change,
       max(symbol) FILTER (WHERE worst = 1) AS worst_symbol, max(change) FILTER (WHERE worst = 1) AS worst_change
FROM ranked GROUP BY 1, 2
"""


def watchlist_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """How the symbols of each watchlist did each day."""
    return candles.watchlist_returns(read_table(spark, folder, "watchlists"), read_table(spark, folder, "tick_log"))


START_PRICES_SQL = """
SELECT r.symbol, coalesce(l.start_price, 100.0) AS start_price, l.start_price IS NULL AS defaulted
FROM (SELECT DISTINCT symbol FROM tick_returns) r LEFT JOIN listings l ON r.symbol = l.symbol
"""


def start_price_lookup(spark: SparkSession, folder: str, default_start: float = 100.0) -> DataFrame:
    return prices.start_prices(read_table(spark, folder, "tick_returns"), read_table(spark, folder, "listings"),
                               default_start)


def compound_prices(spark: SparkSession, folder: str, default_start: float = 100.0, floor: float = 1.0) -> DataFrame:
    return prices.compound(read_table(spark, folder, "tick_returns"), read_table(spark, folder, "listings"),
                           default_start, floor)
