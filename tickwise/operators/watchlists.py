"""Watchlists: typed symbol lists, cleaned into one symbol per item, and the restrictions
and per-list views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import clean_symbol_items
from tickwise.operators import serving


def normalise(watchlists: DataFrame) -> DataFrame:
    """watchlist_id, pos, symbol: one row per kept item, numbered from 1 in text order.

    Items are cleaned and numbered inside each row's array, so no shuffle is needed.
    """
    items = watchlists.select("watchlist_id", F.posexplode(clean_symbol_items("symbols")).alias("i", "symbol"))
    return items.select("watchlist_id", (F.col("i") + 1).cast("int").alias("pos"), "symbol")


def listed_symbols(watchlists: DataFrame) -> DataFrame:
    """The distinct symbols named by any watchlist."""
    return normalise(watchlists).select("symbol").distinct()


def restrict(ticks: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Ticks whose symbol equals a watchlist symbol exactly, each kept once.

    A semi join never repeats a tick however many lists name its symbol. Spark broadcasts the listed
    set if it turns out to be small, so that ticks are not shuffled by symbol.
    """
    return ticks.join(listed_symbols(watchlists), "symbol", "left_semi")


def pairs(watchlists: DataFrame) -> DataFrame:
    """Distinct (watchlist_id, symbol)."""
    return normalise(watchlists).select("watchlist_id", "symbol").distinct()


def latest_metrics_per_list(watchlists: DataFrame, revisions: DataFrame) -> DataFrame:
    """For every (watchlist, symbol), the symbol's latest stored metrics, or nulls."""
    latest = serving.latest_metrics(revisions).drop("window_start")
    return pairs(watchlists).join(latest, "symbol", "left").select(
        "watchlist_id", "symbol", "window_end", "avg_price", "min_price", "max_price", "total_volume", "tick_count")


def anomalies_per_list(watchlists: DataFrame, anomaly_log: DataFrame) -> DataFrame:
    """For every (watchlist, symbol): alert rows, distinct windows and the latest event_time.
    Anomalies are aggregated per symbol before the join, so the join sees one row each."""
    per_symbol = anomaly_log.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("event_time").alias("windows"),
        F.max("event_time").alias("latest_event_time"))
    joined = pairs(watchlists).join(per_symbol, "symbol", "left")
    return joined.select("watchlist_id", "symbol",
                         F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
                         F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
                         "latest_event_time")
