"""Audit rules on made-up broken rows, and the rank bound of approximate quantiles."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tickwise.operators import audits
from tickwise.sources.tables import read_table, table_path

T = dt.datetime(2025, 3, 4, 14, 30)
M = dt.timedelta(minutes=1)


def test_each_rule_is_reported(spark):
    d = Decimal
    # Made-up stored rows, each breaking one rule (id 1 breaks none).
    revisions = spark.createDataFrame([
        (1, "A", T, T + M, d("10"), d("9"), d("11"), 5, 2),
        (2, "A", T + dt.timedelta(seconds=5), T + dt.timedelta(seconds=65), d("10"), d("9"), d("11"), 5, 2),
        (3, "A", T, T + 2 * M, d("10"), d("9"), d("11"), 5, 2),
        (4, "A", T, T + M, d("12"), d("9"), d("11"), 5, 2),
        (5, "A", T, T + M, d("10"), d("9"), d("11"), 5, 0),
        (6, "A", T, T + M, d("10"), d("9"), d("11"), -5, 2),
    ], "id long, symbol string, window_start timestamp, window_end timestamp, avg_price decimal(12,4), "
       "min_price decimal(12,4), max_price decimal(12,4), total_volume long, tick_count long")
    anomalies = spark.createDataFrame([
        (1, "A", d("106"), d("102"), d("0.0392"), T),
        (2, "A", d("103"), d("102"), d("0.0098"), T),
        (3, "A", d("110"), d("100"), d("0.0500"), T),
        (4, "A", d("110"), d("0"), d("0.0500"), T),
    ], "id long, symbol string, price decimal(12,4), avg_price decimal(12,4), pct_deviation decimal(8,4), "
       "event_time timestamp")
    got = {(r.table_name, r.id, r.rule) for r in audits.table_audit(revisions, anomalies).collect()}
    assert got == {
        ("metric_revisions", 2, "window_misaligned"), ("metric_revisions", 3, "window_length"),
        ("metric_revisions", 4, "price_order"), ("metric_revisions", 5, "empty_window"),
        ("metric_revisions", 6, "negative_volume"),
        ("anomaly_log", 2, "below_threshold"),
        ("anomaly_log", 3, "deviation_mismatch"), ("anomaly_log", 4, "deviation_mismatch"),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantiles_are_within_the_rank_bound(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {r.symbol: r for r in audits.deviation_quantiles(read_table(spark, folder, "tick_log")).collect()}
    scores = duckdb.sql(f"""
        SELECT symbol, abs(CAST(max(price) AS DOUBLE) - CAST(sum(price) AS DOUBLE) / count(*))
                       / (CAST(sum(price) AS DOUBLE) / count(*)) AS s
        FROM '{table_path(folder, 'tick_log')}'
        GROUP BY symbol, epoch_us(event_time) // 60000000
        HAVING count(*) >= 2 AND sum(price) <> 0""").fetchall()
    by_symbol = {}
    for sym, s in scores:
        by_symbol.setdefault(sym, []).append(s)
    assert set(got) == set(by_symbol)
    for sym, values in by_symbol.items():
        values.sort()
        n = len(values)
        assert got[sym].windows == n
        for q, v in ((0.5, got[sym].p50), (0.9, got[sym].p90), (0.99, got[sym].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-12 * max(1.0, abs(x))]
            assert ranks, (sym, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (sym, q, n, ranks[:3])


def test_sweep_agrees_with_retractions_at_the_default_threshold(spark, data_dir):
    revisions = read_table(spark, f"{data_dir}/sf0.01", "metric_revisions")
    row = audits.threshold_sweep(revisions).where(F.col("threshold") == 0.03).first()
    assert row.retracted_windows == audits.retractions(revisions).count()
    assert row.alerting_windows >= row.final_alerting_windows
