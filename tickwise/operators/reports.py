"""Dashboard shaping: newest-tick and anomaly tables, summary cards, the symbol picker and
the chart series, as text columns ready to show."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.functions.text import money_or_dash, money_text, percent_text, thousands_text
from tickwise.functions.timeutil import utc_time_label
from tickwise.operators import serving
from tickwise.sources.store import TableStore


def _numbered(top: DataFrame, order) -> DataFrame:
    # `top` is already cut to a handful of rows by a limit, so one task numbers them.
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def tick_report(ticks: DataFrame, limit: int = 20) -> DataFrame:
    """pos, symbol, price_text ('$1234.50'), volume_text ('1,234,567') of the newest ticks."""
    top = ticks.orderBy(*serving.tick_order()).limit(serving.check_limit(limit))
    return _numbered(top, serving.tick_order()).select(
        "pos", "symbol", money_text("price").alias("price_text"), thousands_text("volume").alias("volume_text")
    )


def anomaly_report(anomalies: DataFrame, limit: int = 10) -> DataFrame:
    """pos, symbol, price_text, deviation_text ('3.92%') of the newest anomaly rows."""
    top = anomalies.orderBy(*serving.anomaly_order()).limit(serving.check_limit(limit))
    return _numbered(top, serving.anomaly_order()).select(
        "pos", "symbol", money_text("price").alias("price_text"), percent_text("pct_deviation").alias("deviation_text")
    )


def summary_cards(revisions: DataFrame) -> DataFrame:
    """One card per symbol from its latest revision: window_end, avg_text, range_text
    ('$low - $high') and volume_text."""
    latest = serving.latest_metrics(revisions)
    return latest.select(
        "symbol", "window_end",
        money_or_dash("avg_price").alias("avg_text"),
        F.concat(money_or_dash("min_price"), F.lit(" - "), money_or_dash("max_price")).alias("range_text"),
        thousands_text("total_volume").alias("volume_text"),
    )


def symbol_list(revisions: DataFrame) -> DataFrame:
    """pos, symbol: distinct symbols in code-point order (Spark compares strings by UTF-8
    bytes, which is code-point order). The distinct set is the symbol universe, which is
    small next to the revisions it comes from."""
    symbols = revisions.select("symbol").distinct()
    return symbols.select(F.row_number().over(Window.orderBy("symbol")).cast("int").alias("pos"), "symbol")


def price_series(revisions: DataFrame, symbol: str, limit: int = 30) -> DataFrame:
    """pos, time_label ('HH:mm:ss' UTC of window_end), avg_price DOUBLE, oldest first."""
    rows = serving.history_ascending(revisions, symbol, limit)
    return rows.select("pos", utc_time_label("window_end").alias("time_label"), F.col("avg_price").cast("double").alias("avg_price"))


def symbol_totals(ticks: DataFrame, anomalies: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per symbol with stored ticks: stored_ticks, anomalies, and its latest metrics, if any."""
    count = lambda rows, name: rows.groupBy("symbol").agg(F.count(F.lit(1)).alias(name))
    joined = count(ticks, "stored_ticks").join(count(anomalies, "anomalies"), "symbol", "left").join(latest, "symbol", "left")
    return joined.select("symbol", "stored_ticks", F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"),
                         "window_end", "avg_price", "min_price", "max_price", "total_volume", "tick_count")


@dataclass
class Dashboard:
    cards: DataFrame
    ticks: DataFrame
    anomalies: DataFrame
    series: DataFrame


def store_dashboard(store: TableStore, board: Dashboard) -> None:
    """Write every list of a refresh as the next version of the table of its name."""
    for part in fields(board):
        store.replace(getattr(board, part.name), part.name)


def dashboard(revisions: DataFrame, ticks: DataFrame, anomalies: DataFrame, symbol: str) -> Dashboard:
    """Everything one dashboard refresh shows: the cards, the 20 newest ticks, the 10 newest
    anomalies and the selected symbol's 30 newest revisions as a series, oldest first."""
    return Dashboard(
        cards=summary_cards(revisions),
        ticks=tick_report(ticks, 20),
        anomalies=anomaly_report(anomalies, 10),
        series=price_series(revisions, symbol, 30),
    )
