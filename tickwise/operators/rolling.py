"""Alerts on ticks that stray from their symbol's rolling mean.

A tick counts in a rolling window from its own instant until the window's length has passed. So each tick
adds its price at its time and takes it away again when it expires, and the rolling sum at any instant is a
running total: the work per tick stays the same however many ticks a window holds.

Running totals are taken per symbol and block of time. Ticks that are still in the window when a block
begins take part in both blocks, so a busy symbol is spread over its blocks and no total crosses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.functions.numeric import DEFAULT_THRESHOLD, exact_mean, float_mean
from tickwise.functions.timeutil import MICROS_PER_SECOND

#: Length of a block in windows.
WINDOWS_PER_BLOCK = 10


def rolling_alerts(ticks: DataFrame, seconds: int = 60, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Ticks at least `threshold` above or below the mean price of their symbol's last `seconds`, the
    tick itself and others of its instant included: id, symbol, event_time, price, rolling_avg,
    rolling_ticks, pct_deviation."""
    length = seconds * MICROS_PER_SECOND
    block = lambda at: F.floor(at / F.lit(length * WINDOWS_PER_BLOCK))
    at = F.unix_micros("event_time")
    timed = ticks.select("id", "symbol", "event_time", "price", at.alias("at"),
                         F.explode(F.array_distinct(F.array(block(at), block(at + length)))).alias("block"))
    own = F.col("block") == block(F.col("at"))
    events = timed.select("id", "symbol", "event_time", "price", "block", F.inline(F.array(
        F.struct(F.col("at"), F.lit(1).alias("sign"), own.alias("own")),
        F.struct((F.col("at") + length).alias("at"), F.lit(-1).alias("sign"), F.lit(False).alias("own")))))
    so_far = Window.partitionBy("symbol", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    signed = F.when(F.col("sign") > 0, F.col("price")).otherwise(-F.col("price"))
    rolled = events.withColumn("total", F.sum(signed).over(so_far)).withColumn("rolling_ticks", F.sum("sign").over(so_far))
    mean = float_mean("total", "rolling_ticks")
    scored = rolled.where("own").withColumn("pct_deviation", F.when(mean != 0, (F.col("price").cast("double") - mean) / mean))
    return scored.where(F.abs("pct_deviation") >= F.lit(threshold)).select(
        "id", "symbol", "event_time", "price", exact_mean("total", "rolling_ticks").alias("rolling_avg"), "rolling_ticks",
        "pct_deviation")
