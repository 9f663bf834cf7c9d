"""Per-symbol price and volume metrics over tumbling event-time windows.

One grouped aggregate over (symbol, window): partial aggregation in each task, one shuffle on
the key, final aggregation. A minute with no ticks has no row. Windows are epoch-aligned,
start included and end excluded. The exact decimal sum of prices is kept as `price_sum` so
that scores are taken from it rather than from the rounded mean; `metric_columns` drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import exact_mean
from tickwise.schemas import METRIC_COLUMNS


def window_metrics(ticks: DataFrame, duration: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """symbol, window_start, window_end, avg_price, min_price, max_price, total_volume,
    tick_count, price_sum. avg_price is the exact mean rounded half away from zero."""
    grouped = ticks.groupBy("symbol", F.window(time_col, duration).alias("w")).agg(
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(F.col("volume").cast("long")).alias("total_volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    return grouped.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        exact_mean("price_sum", "tick_count").alias("avg_price"),
        "min_price",
        "max_price",
        "total_volume",
        "tick_count",
        "price_sum",
    )


def metric_columns(metrics: DataFrame) -> DataFrame:
    """The eight stored metric columns."""
    return metrics.select(*METRIC_COLUMNS)
