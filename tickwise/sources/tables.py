"""Reading the input tables of a table folder.

A table folder holds one Parquet dataset per table, named `<table>.parquet`. Schemas are
given, never inferred, so a scan reads only the columns a query selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwise import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "tick_messages": schemas.TOPIC_RECORD,
    "vendor_responses": schemas.VENDOR_RESPONSE,
    "listings": schemas.LISTINGS,
    "watchlists": schemas.WATCHLISTS,
    "tick_returns": schemas.TICK_RETURNS,
    "tick_log": schemas.TICK_LOG,
    "metric_revisions": schemas.METRIC_REVISIONS,
    "anomaly_log": schemas.ANOMALY_LOG,
    "job_runs": schemas.JOB_RUNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's parallelism when the scan yields fewer partitions.

    A table stored as one large row group is scanned by one task; parsing its JSON there
    would leave the other cores idle. A wide input already has more splits than cores and
    is returned unchanged, so no shuffle is added at scale. Streams are never repartitioned.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def scan_tasks(df: DataFrame) -> int:
    """Tasks for work on a scanned table: at least one for each split, and as many for every core, so that
    no core waits while others do the last few."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return -(-df.rdd.getNumPartitions() // cores) * cores or cores


def read_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """`read_table`, spread over the session's cores when the files split too coarsely."""
    return spread(read_table(spark, folder, name))
