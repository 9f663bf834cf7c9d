"""Stored-table jobs against their reference SQL in DuckDB."""

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tickwise.plans import lists, stored

PAIRS = {
    "serve_latest_ticks": (stored.serve_latest_ticks, stored.NEWEST_TICKS_SQL),
    "serve_latest_metrics": (stored.serve_latest_metrics, stored.LATEST_METRICS_SQL),
    "serve_symbol_history": (stored.serve_symbol_history, stored.SYMBOL_HISTORY_SQL),
    "serve_latest_anomalies": (stored.serve_latest_anomalies, stored.NEWEST_ANOMALIES_SQL),
    "symbol_history_ascending": (stored.symbol_history_ascending, stored.HISTORY_ASCENDING_SQL),
    "current_symbol_history": (stored.current_symbol_history, stored.CURRENT_HISTORY_SQL),
    "price_series": (stored.price_series, stored.PRICE_SERIES_SQL),
    "symbol_overview": (stored.symbol_overview, stored.SYMBOL_OVERVIEW_SQL),
    "tick_report": (stored.tick_report, stored.TICK_REPORT_SQL),
    "anomaly_report": (stored.anomaly_report, stored.ANOMALY_REPORT_SQL),
    "dashboard_refresh": (stored.dashboard_refresh, stored.SUMMARY_CARDS_SQL),
    "symbol_list": (stored.symbol_list, stored.SYMBOL_LIST_SQL),
    "duplicate_ticks": (stored.duplicate_ticks, stored.DUPLICATE_TICKS_SQL),
    "last_price_per_symbol": (stored.last_price_per_symbol, stored.LAST_PRICE_SQL),
    "arrival_lag_report": (stored.arrival_lag_report, stored.ARRIVAL_LAG_SQL),
    "window_metrics_daily": (stored.window_metrics_daily, stored.DAILY_METRICS_SQL),
    "symbol_volume_leaders": (stored.symbol_volume_leaders, stored.VOLUME_LEADERS_SQL),
    "duplicate_revision_audit": (stored.duplicate_revision_audit, stored.DUPLICATE_REVISIONS_SQL),
    "score_stored_revisions": (stored.score_stored_revisions, stored.SCORED_REVISIONS_SQL),
    "stored_table_audit": (stored.stored_table_audit, stored.TABLE_AUDIT_SQL),
    "late_tick_reconciliation": (stored.late_tick_reconciliation, stored.LATE_RECONCILIATION_SQL),
    "anomaly_retractions": (stored.anomaly_retractions, stored.RETRACTIONS_SQL),
    "current_anomalies": (stored.current_anomalies, stored.CURRENT_ANOMALIES_SQL),
    "anomaly_counts_daily": (stored.anomaly_counts_daily, stored.ANOMALY_COUNTS_DAILY_SQL),
    "anomaly_severity_top": (stored.anomaly_severity_top, stored.SEVERITY_TOP_SQL),
    "anomaly_threshold_sweep": (stored.anomaly_threshold_sweep, stored.THRESHOLD_SWEEP_SQL),
    "price_candles": (stored.price_candles, stored.PRICE_CANDLES_SQL),
    "rolling_price_alerts": (stored.rolling_price_alerts, stored.ROLLING_ALERTS_SQL),
    "watchlist_daily_returns": (lists.watchlist_daily_returns, lists.WATCHLIST_RETURNS_SQL),
    "normalise_watchlists": (lists.normalise_watchlists, lists.NORMALISED_WATCHLISTS_SQL),
    "watchlist_ticks": (lists.watchlist_ticks, lists.WATCHLIST_TICKS_SQL),
    "watchlist_latest_metrics": (lists.watchlist_latest_metrics, lists.WATCHLIST_LATEST_METRICS_SQL),
    "watchlist_anomalies": (lists.watchlist_anomalies, lists.WATCHLIST_ANOMALIES_SQL),
    "start_price_lookup": (lists.start_price_lookup, lists.START_PRICES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    job, sql = PAIRS[name]
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (len(got), len(want), only_spark[:3], only_sql[:3])
