"""The tick topic: records with a binary key and a UTF-8 JSON value.

Batch jobs read a landed copy of the topic (Parquet with the Kafka source's columns);
streaming jobs read a Kafka topic or a folder of landed record files. Writers publish
keyed records to Kafka, or land them as Parquet when no broker is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators.wire import stamp_rows

OFFSETS_PER_BATCH = 1 << 40


def with_text(records: DataFrame) -> DataFrame:
    """Topic records with key and value decoded as UTF-8 text; nulls stay null."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                      **options: str) -> DataFrame:
    """A Kafka topic as a stream of records (needs Spark's Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_landed_stream(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed topic record files as a stream; files are taken oldest first."""
    reader = spark.readStream.schema(schemas.TOPIC_RECORD).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def as_landed(records: DataFrame, topic: str, batch_id: int, partitions: int = 12) -> DataFrame:
    """Keyed records as a landed copy of the topic would hold them: a key always goes to the same partition,
    offsets are unique and rise from batch to batch, and a batch has one broker time."""
    stamped = stamp_rows(records.select("key", "value"), batch_id * OFFSETS_PER_BATCH, dt.datetime.now(dt.timezone.utc))
    return stamped.select(
        "key", "value", F.lit(topic).alias("topic"), F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("id").alias("offset"), F.col("created_at").alias("timestamp"), F.lit(0).alias("timestamp_type"))


def write_topic(records: DataFrame, target: str, kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Publish keyed records to a Kafka topic, or land them as Parquet under `target`."""
    if kafka_servers:
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic or target).save())
    else:
        records.write.mode("append").parquet(target)
