"""Landed vendor candle responses: status, newest candle, ticks and candle recovery.

A response body is parsed once. Its notice keys and its one-minute series are kept as
VARIANT values, so a key that is present with a null value still counts as present, and a
series of the wrong shape is told apart from a body that is not JSON at all. The newest
candle is the greatest series key in text order; older candles never change the outcome.
Repeated polls are not de-duplicated: each usable response gives its own tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.functions.decode import object_in, parse_object
from tickwise.functions.numeric import DEFAULT_THRESHOLD
from tickwise.functions.timeutil import MICROS_PER_SECOND, utc_date, utc_iso_text, wall_time_instant
from tickwise.operators.compaction import pick_greatest
from tickwise.operators.ticks import decode_records

SERIES = "Time Series (1min)"
BODY = f"`{SERIES}`: VARIANT, Note: VARIANT, `Error Message`: VARIANT"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

OK = "ok"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
RATE_LIMITED = "rate_limited"
VENDOR_ERROR = "vendor_error"
NO_DATA = "no_data"
VENDOR_SOURCE = "vendor_feed"


def _field(candle: Column, name: str) -> Column:
    return F.try_variant_get(candle, f"$['{name}']", "string")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body's parts: is_object, has_note, has_error, series
    (map of candle key to candle), newest_key, newest (the candle), close_text, volume_text."""
    parsed = responses.withColumn("_p", parse_object(F.col("payload"), BODY))
    b = F.get("_p", F.lit(0))
    series = F.try_variant_get(b.getField(SERIES), "$", "map<string,variant>")
    out = parsed.select(
        *responses.columns,
        object_in(F.col("_p"), F.col("payload")).alias("is_object"),
        b.getField("Note").isNotNull().alias("has_note"),
        b.getField("Error Message").isNotNull().alias("has_error"),
        series.alias("series"),
    )
    # A one-row generator keeps later filters and projections above the parse; pushed below it,
    # each of their references would parse the body again.
    row = F.struct(*[F.col(c) for c in out.columns])
    out = out.select(F.explode(F.array(row)).alias("_r")).select("_r.*")
    out = out.withColumn("newest_key", F.array_max(F.map_keys("series")))
    out = out.withColumn("newest", F.try_element_at("series", F.col("newest_key")))
    return out.withColumn("close_text", _field(F.col("newest"), "4. close")).withColumn(
        "volume_text", _field(F.col("newest"), "5. volume"))


def status_of(parsed: DataFrame) -> Column:
    """The first status that applies, in the order the vendor's answers are triaged."""
    usable_candle = F.col("close_text").rlike(DECIMAL_TEXT) & F.col("volume_text").rlike(DECIMAL_TEXT)
    return (
        F.when(F.col("http_status") != 200, F.lit(HTTP_ERROR))
        .when(~F.coalesce(F.col("is_object"), F.lit(False)), F.lit(MALFORMED))
        .when(F.col("has_note"), F.lit(RATE_LIMITED))
        .when(F.col("has_error"), F.lit(VENDOR_ERROR))
        .when(F.coalesce(F.size("series"), F.lit(0)) <= 0, F.lit(NO_DATA))
        .when(~F.coalesce(usable_candle, F.lit(False)), F.lit(MALFORMED))
        .otherwise(F.lit(OK))
    )


def classify(responses: DataFrame) -> DataFrame:
    """Parsed responses with a `status` column."""
    parsed = parse_responses(responses)
    return parsed.withColumn("status", status_of(parsed))


def to_ticks(classified: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """One tick per usable response: the requested symbol, close rounded half away from
    zero to four places, volume truncated toward zero, and the newest candle key read as
    wall-clock time in `source_tz`, as a UTC instant."""
    ok = classified.where(F.col("status") == OK)
    return ok.select(
        "response_id", "symbol",
        F.round(F.col("close_text").try_cast("decimal(38,18)"), 4).cast("double").alias("price"),
        F.col("volume_text").try_cast("decimal(38,18)").try_cast("int").alias("volume"),
        wall_time_instant("newest_key", source_tz).alias("event_time"),
    )


def failures(classified: DataFrame) -> DataFrame:
    """Responses that gave no tick, with their status."""
    return classified.where(F.col("status") != OK).select("response_id", "symbol", "requested_at", "http_status",
                                                           "status", "payload")


def newest_candles(responses: DataFrame) -> DataFrame:
    """The newest candle of every response whose body is an object with a non-empty
    one-minute series, whatever else it holds."""
    parsed = parse_responses(responses).where(F.col("is_object") & (F.size("series") > 0))
    return parsed.select(
        "response_id", "symbol",
        F.col("newest_key").alias("candle_key"),
        wall_time_instant("newest_key", "UTC").alias("candle_time"),
        "close_text", "volume_text",
        F.size("series").cast("int").alias("candles"),
    )


def _number(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def candle_backfill(classified: DataFrame) -> DataFrame:
    """Every candle of usable responses whose close and volume are decimal text, one row per
    (symbol, candle_time): the candle from the latest poll (latest requested_at, then the
    greatest response_id)."""
    ok = classified.where(F.col("status") == OK)
    candles = ok.select("response_id", "symbol", "requested_at", F.explode("series").alias("key", "c"))
    fields = candles.select(
        "response_id", "symbol", "requested_at",
        wall_time_instant("key", "UTC").alias("candle_time"),
        _field(F.col("c"), "1. open").alias("o"), _field(F.col("c"), "2. high").alias("h"),
        _field(F.col("c"), "3. low").alias("l"), _field(F.col("c"), "4. close").alias("cl"),
        _field(F.col("c"), "5. volume").alias("v"),
    ).where(F.col("cl").rlike(DECIMAL_TEXT) & F.col("v").rlike(DECIMAL_TEXT))
    rows = fields.select(
        "symbol", "candle_time", "requested_at", "response_id",
        _number(F.col("o")).alias("open"), _number(F.col("h")).alias("high"), _number(F.col("l")).alias("low"),
        _number(F.col("cl")).alias("close"),
        F.col("v").try_cast("decimal(38,18)").try_cast("long").alias("volume"),
    )
    best = pick_greatest(rows, ["symbol", "candle_time"], ["requested_at", "response_id"],
                         ["open", "high", "low", "close", "volume", "response_id"])
    return best.select("symbol", "candle_time", "open", "high", "low", "close", "volume", "response_id")


def confirm_anomalies(anomalies: DataFrame, candles: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each stored anomaly window, in its latest revision, with the high of the vendor's candle of the
    same minute and whether that high strays from the stored mean as well.

    symbol, event_time, price, avg_price, candle_high, vendor_deviation, confirmed. The last two are null
    where the vendor has no candle or no numeric high, or the mean is zero: unknown, not refuted.
    """
    latest = pick_greatest(anomalies, ["symbol", "event_time"], ["created_at", "id"], ["price", "avg_price"])
    # An anomaly carries its window's end, a candle its start.
    highs = candles.select("symbol", (F.col("candle_time") + F.expr("INTERVAL 1 minute")).alias("event_time"),
                           F.col("high").alias("candle_high"))
    mean = F.col("avg_price").cast("double")
    joined = latest.join(highs, ["symbol", "event_time"], "left")
    scored = joined.withColumn("vendor_deviation", F.when(mean != 0, (F.col("candle_high") - mean) / mean))
    return scored.withColumn("confirmed", F.col("vendor_deviation") >= F.lit(threshold))


def duplicate_candles(classified: DataFrame) -> DataFrame:
    """Newest candles given by more than one usable response, per (symbol, event_time)."""
    ok = classified.where(F.col("status") == OK).withColumn("event_time", wall_time_instant("newest_key", "UTC"))
    return (ok.groupBy("symbol", "event_time").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("requested_at").alias("first_requested_at"), F.max("requested_at").alias("last_requested_at"),
        F.count_distinct("close_text").alias("closes"),
    ).where(F.col("responses") > 1))


def freshness(classified: DataFrame) -> DataFrame:
    """Per symbol, how old the newest candle was when polled: count, min, avg, max seconds."""
    ok = classified.where(F.col("status") == OK)
    lag = (F.unix_micros("requested_at") - F.unix_micros(wall_time_instant("newest_key", "UTC"))) / F.lit(float(MICROS_PER_SECOND))
    return ok.withColumn("_lag", lag).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("_lag").alias("min_lag_seconds"), F.avg("_lag").alias("avg_lag_seconds"), F.max("_lag").alias("max_lag_seconds"),
    )


def status_summary(classified: DataFrame) -> DataFrame:
    """Responses per (symbol, status)."""
    return classified.groupBy("symbol", "status").agg(F.count(F.lit(1)).alias("responses"))


def tick_records(vendor_ticks: DataFrame, source: str = VENDOR_SOURCE) -> DataFrame:
    """Vendor ticks as topic records keyed by symbol, with the tick as a JSON value."""
    body = F.to_json(F.struct("symbol", "price", "volume", utc_iso_text("event_time").alias("event_time"),
                              F.lit(source).alias("source")))
    return vendor_ticks.select("response_id", F.encode("symbol", "UTF-8").alias("key"),
                               F.encode(body, "UTF-8").alias("value"))


def checked_records(vendor_ticks: DataFrame) -> DataFrame:
    """`tick_records` with the `reason` for which a reader of the topic would reject them, or null."""
    checked = decode_records(tick_records(vendor_ticks), ("response_id", "key", "value"), with_text=False)
    return checked.select("response_id", "key", "value", "reason")


def poll_gaps(classified: DataFrame) -> DataFrame:
    """Per symbol, the time between consecutive usable polls and how many polls brought no
    newer candle than the poll before: symbol, polls, gaps, min/avg/max_gap_seconds,
    stale_polls.

    Consecutive pairs are found within (symbol, UTC day) partitions; the first poll of a day
    is paired with the last poll of the symbol's previous day through a table of one row per
    (symbol, day). A symbol with most of the polls is thus spread over its days instead of
    being ordered in one task.
    """
    ok = classified.where(F.col("status") == OK).select(
        "symbol", "response_id", "requested_at", F.col("newest_key").alias("candle"),
        utc_date("requested_at").alias("day"))
    in_day = Window.partitionBy("symbol", "day").orderBy("requested_at", "response_id")
    paired = ok.withColumn("_prev", F.lag(F.struct("requested_at", "candle")).over(in_day))
    last_of_day = ok.groupBy("symbol", "day").agg(
        F.max(F.struct("requested_at", "response_id", "candle")).alias("_last"))
    before = Window.partitionBy("symbol").orderBy("day")
    carried = last_of_day.select("symbol", "day", F.lag(F.struct(
        F.col("_last.requested_at").alias("requested_at"), F.col("_last.candle").alias("candle"))).over(before)
        .alias("_carry"))
    rows = paired.join(carried, ["symbol", "day"]).withColumn("_p", F.coalesce("_prev", "_carry"))
    gap = (F.unix_micros("requested_at") - F.unix_micros(F.col("_p.requested_at"))) / F.lit(float(MICROS_PER_SECOND))
    stale = F.col("_p").isNotNull() & (F.col("candle") <= F.col("_p.candle"))
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(gap).alias("gaps"),
        F.min(gap).alias("min_gap_seconds"), F.avg(gap).alias("avg_gap_seconds"), F.max(gap).alias("max_gap_seconds"),
        F.count(F.when(stale, 1)).alias("stale_polls"),
    )
