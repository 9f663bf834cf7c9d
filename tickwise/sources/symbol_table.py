"""Current metrics in a bucketed table of the session's catalog, for reads by symbol without a shuffle.

The table has one row per symbol and window, so that time bounds the rows of a symbol, and so of a bucket,
however often it is traded. Ticks have no such bound: one busy symbol would fill a bucket that one task reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.compaction import final_revisions
from tickwise.schemas import METRIC_COLUMNS

BUCKETS = 64


def write_by_symbol(revisions: DataFrame, name: str, path: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Store each window's final revision in table `name`, in `buckets` by symbol, and return the table. Its
    files go to `path`, or to the warehouse. A table of that name is replaced."""
    current = final_revisions(revisions).select(*METRIC_COLUMNS)
    # Tasks are split as the buckets are, so that each bucket is one file.
    writer = current.repartition(buckets, "symbol").write.bucketBy(buckets, "symbol").sortBy("symbol", "window_start")
    (writer.option("path", path) if path else writer).mode("overwrite").saveAsTable(name)
    return revisions.sparkSession.table(name)


def symbol_overview(current: DataFrame) -> DataFrame:
    """Per symbol its newest mean price, and its price range, volume and ticks over all windows."""
    return current.groupBy("symbol").agg(
        F.max(F.struct("window_end", "avg_price")).alias("newest"), F.min("window_start").alias("first_window"),
        F.min("min_price").alias("lowest_price"), F.max("max_price").alias("highest_price"),
        F.sum("total_volume").alias("total_volume"), F.sum("tick_count").alias("tick_count"), F.count("*").alias("windows"),
    ).select("symbol", "first_window", F.col("newest.window_end").alias("last_window_end"), F.col("newest.avg_price").alias("last_price"),
             "lowest_price", "highest_price", "total_volume", "tick_count", "windows")
