"""Ticks as keyed topic records, and row stamping for the tick store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.functions.timeutil import utc_iso_text


def encode_ticks(ticks: DataFrame, id_col: str | None = "id") -> DataFrame:
    """One record per tick: key is the symbol as UTF-8, value UTF-8 JSON with symbol, price
    (a number with the stored four places), volume and event_time (ISO 8601 UTC, microseconds,
    +00:00). Decoding the value with the topic's rules gives the tick back exactly."""
    body = F.to_json(F.struct(
        F.col("symbol").alias("symbol"),
        F.col("price").alias("price"),
        F.col("volume").alias("volume"),
        utc_iso_text("event_time").alias("event_time"),
    ))
    cols = [F.col(id_col)] if id_col else []
    return ticks.select(*cols, F.encode("symbol", "UTF-8").alias("key"), F.encode(body, "UTF-8").alias("value"))


def stamp_rows(rows: DataFrame, first_id: int, loaded_at: dt.datetime) -> DataFrame:
    """Give rows dense 64-bit ids from `first_id` upward and one load time.

    Ids are numbered without a sort: a small aggregate counts the rows of each input
    partition, a running sum over those counts (one row per partition) gives each partition's
    first id, and a row's id is that plus its position within the partition. The counts
    are joined back by broadcast; their size is the number of partitions.
    """
    tagged = rows.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn("_start", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    out = tagged.join(F.broadcast(starts.select("_part", "_start")), "_part")
    stamp = F.lit(loaded_at).cast("timestamp")
    return out.withColumn("id", F.lit(int(first_id)) + F.col("_start") + within).withColumn(
        "created_at", stamp).drop("_part", "_mono", "_start")


def stamp_batch(rows: DataFrame, first_id: int, loaded_at: dt.datetime) -> DataFrame:
    """Give rows unique 64-bit ids from `first_id` upward and one load time, without counting them first.

    Partitions take turns: the first row of each comes before the second row of any. So ids have gaps only
    where partitions differ in size. For small batches that come often; `stamp_rows` leaves no gaps.
    """
    part = F.spark_partition_id().cast("long")
    within = F.monotonically_increasing_id() - F.shiftleft(part, 33)
    return rows.select("*", (F.lit(int(first_id)) + within * F.lit(rows.rdd.getNumPartitions()) + part).alias("id"),
                       F.lit(loaded_at).cast("timestamp").alias("created_at"))
