"""Decoding topic records into validated ticks.

Every record either becomes one tick or one reject with the first failing check, so the
two outputs partition the input exactly. Decoding is a projection: it runs inside the scan
stage with no shuffle, in batch and streaming jobs alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import decode as D


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), with_text: bool = True,
                   with_source: bool = True) -> DataFrame:
    """Topic records with their decoded tick fields and a `reason` (null when valid).

    Returns the `keep` columns of each record with value_text, symbol, price DECIMAL(12,4),
    volume INT, event_time TIMESTAMP (UTC), source and reason. Only `value` and the kept
    columns are read from the source. Without `with_text` the value text, which can be long,
    is left out of the result, and without `with_source` the tick's source, which no check needs.
    """
    records = records.select(*dict.fromkeys([*keep, "value"]))
    keep_cols = list(keep)
    text = F.col("value").cast("string")
    # The strict parse handles nearly every record; the lenient one runs only where it
    # failed, to tell NaN literals and repeated keys apart from text that is not JSON.
    strict = records.select(*keep_cols, text.alias("value_text")).withColumn(
        "_strict", D.strict_parse(F.col("value_text")))
    parsed = strict.withColumn(
        "_lenient", F.when(F.col("_strict").isNull(), D.parse_object(F.col("value_text"), D.TICK_TOKENS)))
    names = D.FIELDS
    tokens = parsed.select(
        *keep_cols, "value_text",
        D.object_check(F.col("_strict"), F.col("_lenient"), F.col("value_text")).alias("_object"),
        *[D.field_token(F.col("_strict"), F.col("_lenient"), n).alias(f"_{n}") for n in names],
    )
    # What the checks below read more than once is computed here, once: each token's type, the price's
    # number and the event time's text. Within the checks, Spark would read these again at every mention.
    typed = tokens.select(
        *keep_cols, "value_text", "_object", *[f"_{n}" for n in names],
        *[D.token_type(F.col(f"_{n}")).alias(f"_{n}_type") for n in names],
        D.rounded_number(F.col("_price")).alias("_price_number"),
        D.token_text(F.col("_event_time")).alias("_event_time_text"),
    )

    def tk(n):
        return F.col(f"_{n}"), F.col(f"_{n}_type")

    fields = typed.select(
        *keep_cols, "value_text", "_object",
        D.symbol_text(*tk("symbol"), F.col("value_text")).alias("symbol"),
        D.price_value(F.col("_price_number"), F.col("_price_type")).alias("price"),
        D.volume_value(*tk("volume")).alias("volume"),
        D.event_time_value(F.col("_event_time_text"), F.col("_event_time_type")).alias("event_time"),
        D.string_value(*tk("source")).alias("source"),
    )
    reason = D.first_failure(F.col("_object"), F.col("symbol"), F.col("price"), F.col("volume"), F.col("event_time"))
    left_out = [name for name, wanted in (("value_text", with_text), ("source", with_source)) if not wanted]
    decoded = fields.withColumn("reason", reason).drop("_object", *left_out)
    # Emit each decoded record through a one-row generator. Filters on the decoded columns
    # (valid or rejected) then stay above it; without it the optimizer pushes them down
    # past the parse, where each reference to a field would parse the JSON value again.
    row = F.struct(*[F.col(c) for c in decoded.columns])
    return decoded.select(F.explode(F.array(row)).alias("_d")).select("_d.*")


def valid_ticks(decoded: DataFrame) -> DataFrame:
    """Valid records as ticks: partition, offset, symbol, price, volume, event_time, source."""
    return decoded.where(F.col("reason").isNull()).select(
        "partition", "offset", "symbol", "price", "volume", "event_time", "source"
    )


def rejects(decoded: DataFrame) -> DataFrame:
    """Invalid records: partition, offset, reason, value_text."""
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value_text")


def decode_ticks(records: DataFrame) -> DataFrame:
    """Shorthand: the valid ticks of topic records."""
    return valid_ticks(decode_records(records, with_text=False))
