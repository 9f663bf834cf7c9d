"""Read queries over the stored tables: newest ticks, latest metrics, one symbol's history
and newest anomalies.

Every order is total, so results do not depend on storage order. Top-k reads keep `orderBy`
next to `limit`, which Spark runs as a per-task top-k and a final merge rather than a global
sort. Symbol arguments are upper-cased; stored symbols are compared as they are, so the
filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.operators.compaction import RECENT_REVISION_ORDER, final_revisions, pick_greatest
from tickwise.schemas import ANOMALY_COLUMNS, METRIC_COLUMNS



def tick_order() -> list:
    """Newest first, then symbol, price and volume ascending."""
    return [F.desc("event_time"), F.asc("symbol"), F.asc("price"), F.asc("volume")]


def anomaly_order() -> list:
    """Newest first, then symbol, price, mean and deviation ascending, then latest stored."""
    return [F.desc("event_time"), F.asc("symbol"), F.asc("price"), F.asc("avg_price"),
            F.asc("pct_deviation"), F.desc("created_at"), F.desc("id")]


def history_order() -> list:
    """Newest window first, then the most complete and latest stored revision."""
    return [F.desc(c) for c in RECENT_REVISION_ORDER]


def check_limit(limit: int) -> int:
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return int(limit)


def latest_ticks(ticks: DataFrame, limit: int = 50) -> DataFrame:
    """The newest `limit` ticks across all symbols; copies of one tick can both appear."""
    return ticks.orderBy(*tick_order()).limit(check_limit(limit)).select("symbol", "price", "volume", "event_time")


def latest_metrics(revisions: DataFrame) -> DataFrame:
    """Each symbol's latest revision: greatest window_end, then tick_count, created_at, id."""
    payload = [c for c in METRIC_COLUMNS if c != "symbol"]
    return pick_greatest(revisions, ["symbol"], RECENT_REVISION_ORDER, payload).select(*METRIC_COLUMNS)


def symbol_history(revisions: DataFrame, symbol: str, limit: int = 30) -> DataFrame:
    """One symbol's newest `limit` revisions (the limit counts revisions, not windows)."""
    n = check_limit(limit)
    mine = revisions.where(F.col("symbol") == F.upper(F.lit(symbol)))
    return mine.orderBy(*history_order()).limit(n).select(*METRIC_COLUMNS)


def history_ascending(revisions: DataFrame, symbol: str, limit: int = 30) -> DataFrame:
    """The newest `limit` revisions of a symbol, numbered from 1 oldest first."""
    n = check_limit(limit)
    mine = revisions.where(F.col("symbol") == F.upper(F.lit(symbol)))
    newest = mine.orderBy(*history_order()).limit(n)
    # At most `limit` rows remain, so numbering them in one task is cheap.
    oldest_first = Window.orderBy(*[F.asc(c) for c in RECENT_REVISION_ORDER])
    return newest.select(F.row_number().over(oldest_first).cast("int").alias("pos"), *METRIC_COLUMNS)


def current_history(revisions: DataFrame, symbol: str, limit: int = 30) -> DataFrame:
    """A symbol's newest `limit` windows after compaction: one row per window, its final
    revision. The symbol filter runs before compaction, so only that symbol is aggregated."""
    n = check_limit(limit)
    mine = revisions.where(F.col("symbol") == F.upper(F.lit(symbol)))
    current = final_revisions(mine, [c for c in METRIC_COLUMNS if c not in ("symbol", "window_start")])
    return current.orderBy(F.desc("window_end"), F.desc("window_start")).limit(n).select(*METRIC_COLUMNS)


def latest_anomalies(anomalies: DataFrame, limit: int = 25) -> DataFrame:
    """The newest `limit` anomaly rows by time, not severity."""
    return anomalies.orderBy(*anomaly_order()).limit(check_limit(limit)).select(*ANOMALY_COLUMNS)


def most_revised_symbol(revisions: DataFrame) -> str | None:
    """The symbol with the most revisions (ties: the smallest); a one-row aggregate."""
    row = (revisions.groupBy("symbol").count()
           .orderBy(F.desc("count"), F.asc("symbol")).select("symbol").limit(1).collect())
    return row[0][0] if row else None
