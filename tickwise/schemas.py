"""Fixed schemas of the inputs and stored tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_TYPE = DecimalType(12, 4)
DEVIATION_TYPE = DecimalType(8, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A record of the tick topic as a Kafka source (or a landed copy of one) delivers it.
TOPIC_RECORD = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestamp_type", IntegerType()),
)

TICK = _schema(("symbol", StringType()), ("price", PRICE_TYPE), ("volume", IntegerType()), ("event_time", TimestampType()))
DECODED_TICK = _schema(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("symbol", StringType()),
    ("price", PRICE_TYPE),
    ("volume", IntegerType()),
    ("event_time", TimestampType()),
    ("source", StringType()),
)
REJECT = _schema(("partition", IntegerType()), ("offset", LongType()), ("reason", StringType()), ("value_text", StringType()))

METRICS = _schema(
    ("symbol", StringType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("avg_price", PRICE_TYPE),
    ("min_price", PRICE_TYPE),
    ("max_price", PRICE_TYPE),
    ("total_volume", LongType()),
    ("tick_count", LongType()),
)
METRIC_COLUMNS = [f.name for f in METRICS.fields]

ANOMALY = _schema(
    ("symbol", StringType()),
    ("price", PRICE_TYPE),
    ("avg_price", PRICE_TYPE),
    ("pct_deviation", DEVIATION_TYPE),
    ("event_time", TimestampType()),
)
ANOMALY_COLUMNS = [f.name for f in ANOMALY.fields]

# Stored tables carry a row id and a load time besides their business columns.
TICK_LOG = _schema(("id", LongType()), *[(f.name, f.dataType) for f in TICK.fields], ("created_at", TimestampType()))
# Ticks loaded from the topic also say which record they came from.
LOADED_TICK = _schema(*[(f.name, f.dataType) for f in TICK_LOG.fields], ("partition", IntegerType()), ("offset", LongType()))
METRIC_REVISIONS = _schema(("id", LongType()), *[(f.name, f.dataType) for f in METRICS.fields], ("created_at", TimestampType()))
ANOMALY_LOG = _schema(("id", LongType()), *[(f.name, f.dataType) for f in ANOMALY.fields], ("created_at", TimestampType()))

VENDOR_RESPONSE = _schema(
    ("response_id", LongType()),
    ("symbol", StringType()),
    ("requested_at", TimestampType()),
    ("http_status", IntegerType()),
    ("payload", StringType()),
)

LISTINGS = _schema(("symbol", StringType()), ("start_price", DoubleType()))
WATCHLISTS = _schema(("watchlist_id", LongType()), ("symbols", StringType()), ("updated_at", TimestampType()))
TICK_RETURNS = _schema(("symbol", StringType()), ("seq", LongType()), ("ret", DoubleType()))
JOB_RUNS = _schema(("run_id", LongType()), ("started_at", TimestampType()), ("finished_at", TimestampType()))
