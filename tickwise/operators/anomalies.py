"""Deviation scores and anomaly records.

The score of a window is |max - mean| / mean. Only the maximum counts: a fall lowers the
mean but is never scored itself, and a one-tick window scores 0. A zero mean gives a null
score, which never flags. The threshold is inclusive and compared before any rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import (
    DEFAULT_THRESHOLD,
    DEVIATION,
    exact_deviation,
    float_deviation,
    float_mean,
    round_half_up,
)


def deviation_scores(metrics: DataFrame) -> DataFrame:
    """Score every window of `window_metrics` output in doubles.

    symbol, window_start, window_end, mean_price DOUBLE, max_price, pct_deviation DOUBLE.
    """
    mean = float_mean("price_sum", "tick_count")
    return metrics.select(
        "symbol", "window_start", "window_end",
        mean.alias("mean_price"),
        "max_price",
        float_deviation("max_price", mean).alias("pct_deviation"),
    )


def detect(metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Anomaly rows of the windows scoring at least `threshold`.

    symbol, price (the window maximum), avg_price (rounded mean), pct_deviation (the score
    rounded half away from zero to four places), event_time (the window end); then the columns
    named by `keep`.
    """
    score = float_deviation("max_price", float_mean("price_sum", "tick_count"))
    return metrics.where(score >= F.lit(threshold)).select(
        "symbol",
        F.col("max_price").alias("price"),
        "avg_price",
        round_half_up(score, 4, DEVIATION).alias("pct_deviation"),
        F.col("window_end").alias("event_time"),
        *keep,
    )


def score_revisions(revisions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score stored metric revisions exactly on their decimals and keep those at or above
    `threshold`, as the streaming anomaly branch does: every revision counts, nothing is
    retracted. id, symbol, price, avg_price, pct_deviation, event_time."""
    score = exact_deviation("max_price", "avg_price")
    return revisions.where(score >= F.lit(Decimal(str(threshold)))).select(
        "id", "symbol",
        F.col("max_price").alias("price"),
        "avg_price",
        round_half_up(score, 4, DEVIATION).alias("pct_deviation"),
        F.col("window_end").alias("event_time"),
    )
