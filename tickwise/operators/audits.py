"""Checks and reconciliations over the stored tables: repeated rows, arrival lag, broken
table rules, late ticks, retracted alerts, daily counts, rankings and score quantiles.

Each is one or two grouped aggregates (partial aggregation before the shuffle) and, where
two tables meet, a join of two already-aggregated sides keyed the same way.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.functions.numeric import DEFAULT_THRESHOLD, exact_deviation, float_deviation, float_mean
from tickwise.functions.timeutil import MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_date
from tickwise.operators.compaction import final_revisions, pick_greatest, pick_least
from tickwise.operators.metrics import window_metrics
from tickwise.schemas import METRIC_COLUMNS

TICK_VALUE = ["symbol", "price", "volume", "event_time"]


def duplicate_ticks(tick_log: DataFrame) -> DataFrame:
    """Groups of stored ticks equal in symbol, price, volume and event_time with more than
    one row: copies, first/last id and first/last created_at."""
    return (tick_log.groupBy(*TICK_VALUE).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"),
    ).where(F.col("copies") > 1))


def dedupe_ticks(tick_log: DataFrame) -> DataFrame:
    """One row per tick: the stored copy with the smallest id, columns unchanged."""
    first = pick_least(tick_log, TICK_VALUE, ["id"], ["id", "created_at"])
    return first.select("id", "symbol", "price", "volume", "event_time", "created_at")


def last_price(tick_log: DataFrame) -> DataFrame:
    """Each symbol's row with the greatest event_time, ties to the greatest id."""
    best = pick_greatest(tick_log, ["symbol"], ["event_time", "id"], ["price", "volume", "event_time", "id"])
    return best.select("symbol", "price", "volume", "event_time", "id")


def arrival_lag(tick_log: DataFrame, late_after_seconds: int = 120) -> DataFrame:
    """Per symbol and UTC day of event_time: ticks, late_ticks (stored more than
    `late_after_seconds` after their event) and max_lag_seconds."""
    lag_us = F.unix_micros("created_at") - F.unix_micros("event_time")
    return tick_log.groupBy("symbol", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(lag_us > late_after_seconds * MICROS_PER_SECOND, 1)).alias("late_ticks"),
        (F.max(lag_us) / F.lit(float(MICROS_PER_SECOND))).alias("max_lag_seconds"),
    )


def daily_metrics(tick_log: DataFrame) -> DataFrame:
    """Per-symbol metrics over UTC days (epoch-aligned one-day windows)."""
    return window_metrics(tick_log, "1 day").select(*METRIC_COLUMNS)


def volume_leaders(tick_log: DataFrame, top: int = 10) -> DataFrame:
    """The `top` symbols of each UTC day by summed volume (ties by symbol): day, rank,
    symbol, total_volume, ticks. Ranking runs over one row per (day, symbol)."""
    daily = tick_log.groupBy(utc_date("event_time").alias("day"), "symbol").agg(
        F.sum(F.col("volume").cast("long")).alias("total_volume"), F.count(F.lit(1)).alias("ticks"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("total_volume"), F.asc("symbol")))
    return (daily.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("day", "rank", "symbol", "total_volume", "ticks"))


def deviation_quantiles(tick_log: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per symbol, approximate quantiles of one-minute deviation scores over windows with at
    least two ticks and a non-zero mean. Uses Spark's mergeable quantile sketch, whose rank
    error is at most 1/accuracy of the window count."""
    windows = window_metrics(tick_log, "1 minute").where(F.col("tick_count") >= 2)
    mean = float_mean("price_sum", "tick_count")
    scored = windows.where(mean != 0).select("symbol", float_deviation("max_price", mean).alias("score"))
    q = F.percentile_approx("score", list(quantiles), accuracy)
    out = scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("windows"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("symbol", "windows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def duplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Groups of revisions equal in their eight value columns with two or more rows."""
    return (revisions.groupBy(*METRIC_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("copies") >= 2))


def _rules(df: DataFrame, table: str, rules: list[tuple[str, object]]) -> DataFrame:
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), "id", F.explode(broken).alias("rule"))


def table_audit(revisions: DataFrame, anomalies: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                tolerance: str = "0.0002") -> DataFrame:
    """One row per (table_name, id, rule) broken by a stored metric or anomaly row."""
    start_us = F.unix_micros("window_start")
    metric_rules = [
        ("window_misaligned", F.pmod(start_us, F.lit(MICROS_PER_MINUTE)) != 0),
        ("window_length", F.unix_micros("window_end") != start_us + MICROS_PER_MINUTE),
        ("price_order", ~((F.col("min_price") <= F.col("avg_price")) & (F.col("avg_price") <= F.col("max_price")))),
        ("empty_window", F.col("tick_count") < 1),
        ("negative_volume", F.col("total_volume") < 0),
    ]
    score = F.abs(F.col("price") - F.col("avg_price")) / F.col("avg_price")
    anomaly_rules = [
        ("below_threshold", F.col("pct_deviation") < F.lit(Decimal(str(threshold)))),
        ("deviation_mismatch", (F.col("avg_price") == 0) |
         (F.abs(F.col("pct_deviation") - F.when(F.col("avg_price") != 0, score)) > F.lit(Decimal(tolerance)))),
    ]
    return _rules(revisions, "metric_revisions", metric_rules).unionByName(_rules(anomalies, "anomaly_log", anomaly_rules))


def late_reconciliation(tick_log: DataFrame, revisions: DataFrame) -> DataFrame:
    """Minutes where the stored tick count differs from the final revision's tick_count;
    a side without the minute counts 0. difference = stored_ticks - metric_ticks."""
    stored = (tick_log.groupBy("symbol", F.window("event_time", "1 minute").start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("stored_ticks")))
    final = final_revisions(revisions, ["tick_count"]).withColumnRenamed("tick_count", "metric_ticks")
    both = stored.join(final, ["symbol", "window_start"], "full_outer").select(
        "symbol", "window_start",
        F.coalesce("stored_ticks", F.lit(0)).cast("long").alias("stored_ticks"),
        F.coalesce("metric_ticks", F.lit(0)).cast("long").alias("metric_ticks"),
    )
    return both.withColumn("difference", F.col("stored_ticks") - F.col("metric_ticks")).where(F.col("difference") != 0)


def retractions(revisions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Windows that alerted on some revision but whose final revision does not alert:
    symbol, window_start, alerting_revisions, max_score, final_score."""
    t = F.lit(Decimal(str(threshold)))
    scored = revisions.withColumn("_score", exact_deviation("max_price", "avg_price"))
    per_window = scored.groupBy("symbol", "window_start").agg(
        F.count(F.when(F.col("_score") >= t, 1)).alias("alerting_revisions"),
        F.max("_score").alias("max_score"),
        F.max(F.struct("tick_count", "created_at", "id", "_score")).alias("_final"),
    )
    final_score = F.col("_final._score")
    return per_window.where((F.col("alerting_revisions") > 0) & ~F.coalesce(final_score >= t, F.lit(False))).select(
        "symbol", "window_start", "alerting_revisions",
        F.col("max_score").cast("double").alias("max_score"),
        final_score.cast("double").alias("final_score"),
    )


def current_anomalies(anomaly_log: DataFrame) -> DataFrame:
    """One row per (symbol, event_time): its latest stored revision, and how many it has."""
    per = anomaly_log.groupBy("symbol", "event_time").agg(
        F.max(F.struct("created_at", "id", "price", "avg_price", "pct_deviation")).alias("_l"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return per.select("symbol", "event_time", "_l.price", "_l.avg_price", "_l.pct_deviation", "revisions")


def anomaly_counts_daily(anomaly_log: DataFrame) -> DataFrame:
    """Per symbol and UTC day of event_time: distinct windows, alert rows, greatest deviation."""
    return anomaly_log.groupBy("symbol", utc_date("event_time").alias("day")).agg(
        F.count_distinct("event_time").alias("windows"),
        F.count(F.lit(1)).alias("alerts"),
        F.max("pct_deviation").alias("max_pct_deviation"),
    )


def severity_top(anomaly_log: DataFrame, limit: int = 25) -> DataFrame:
    """Anomaly windows ranked by their greatest deviation, then newest, then symbol."""
    per = anomaly_log.groupBy("symbol", "event_time").agg(
        F.max(F.struct("pct_deviation", "price")).alias("_top"), F.count(F.lit(1)).alias("revisions"))
    windows = per.select("symbol", "event_time", F.col("_top.pct_deviation").alias("pct_deviation"),
                         F.col("_top.price").alias("price"), "revisions")
    order = [F.desc("pct_deviation"), F.desc("event_time"), F.asc("symbol")]
    top = windows.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "symbol", "event_time", "pct_deviation", "price", "revisions")


DEFAULT_SWEEP = (0.01, 0.02, 0.03, 0.04, 0.05, 0.075, 0.1)


def threshold_sweep(revisions: DataFrame, thresholds=DEFAULT_SWEEP) -> DataFrame:
    """For each candidate threshold: windows alerting on some revision, windows whose final
    revision alerts, and windows retracted (alerted, then ended below), scored exactly on
    the stored decimals. Windows are reduced to two scores first; each is then paired with
    the handful of thresholds, so the work is one aggregate over the revisions."""
    score = exact_deviation("max_price", "avg_price")
    per_window = revisions.withColumn("_score", score).groupBy("symbol", "window_start").agg(
        F.max("_score").alias("max_score"),
        F.max(F.struct("tick_count", "created_at", "id", "_score"))["_score"].alias("final_score"),
    )
    grid = per_window.select("max_score", "final_score",
                             F.explode(F.array(*[F.lit(Decimal(str(t))) for t in thresholds])).alias("threshold"))
    hit = F.coalesce(F.col("max_score") >= F.col("threshold"), F.lit(False))
    final_hit = F.coalesce(F.col("final_score") >= F.col("threshold"), F.lit(False))
    out = grid.groupBy("threshold").agg(
        F.count(F.when(hit, 1)).alias("alerting_windows"),
        F.count(F.when(final_hit, 1)).alias("final_alerting_windows"),
        F.count(F.when(hit & ~final_hit, 1)).alias("retracted_windows"),
    )
    return out.select(F.col("threshold").cast("double").alias("threshold"), "alerting_windows",
                      "final_alerting_windows", "retracted_windows",
                      F.when(F.col("alerting_windows") > 0,
                             F.col("retracted_windows") / F.col("alerting_windows")).alias("retracted_share"))
