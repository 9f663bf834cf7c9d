"""Time expressions that do not depend on the session time zone.

Spark renders and truncates TIMESTAMP values in the session zone. The tables keep UTC
instants, so days, time-of-day labels and ISO text are computed from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# ISO 8601 date-time: date, 'T', time with seconds, optional fraction, optional offset.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
# Vendor candle keys: a zoneless wall-clock time.
CANDLE_KEY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_start(ts: Column | str, span: str) -> Column:
    """Start of the epoch-aligned span ('1 hour', say) that holds a timestamp."""
    micros = F.unix_micros(_col(ts))
    length = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {span}"))
    return F.timestamp_micros(micros - F.pmod(micros, length))


def utc_time_label(ts: Column | str) -> Column:
    """'HH:mm:ss' of the timestamp in UTC, 24-hour and zero-padded."""
    secs = F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_SECOND)), F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def utc_iso_text(ts: Column | str) -> Column:
    """ISO 8601 text in UTC with microseconds and a +00:00 offset."""
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    secs = F.floor(of_day / MICROS_PER_SECOND)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_date(ts).cast("string"),
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
        F.pmod(of_day, F.lit(MICROS_PER_SECOND)).cast("int"),
    )


def parse_iso_instant(text: Column | str) -> Column:
    """UTC instant of ISO 8601 date-time text; null when the text is not one.

    Text without an offset means UTC, whatever the session zone is, so a 'Z' is appended
    before Spark's parser sees it. Impossible dates such as 30 February give null.
    """
    t = _col(text)
    # Once the grammar has matched, an offset is present exactly when the text ends in Z
    # or a sign stands where one of the offset forms (+HH, +HHMM, +HH:MM) would begin.
    signs = [F.substring(t, -n, 1).isin("+", "-") for n in (3, 5, 6)]
    has_zone = t.endswith("Z") | signs[0] | signs[1] | signs[2]
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def wall_time_instant(text: Column | str, zone: str = "UTC") -> Column:
    """Instant of 'yyyy-MM-dd HH:mm:ss' wall-clock text read in the given zone.

    The zone's daylight-saving rules apply; a wall time skipped by a clock change moves
    forward, and a repeated one takes the earlier offset. Bad text or dates give null.
    """
    t = _col(text)
    parts = [F.regexp_extract(t, CANDLE_KEY, i).cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp(*parts[:5], parts[5].cast("decimal(16,6)"), F.lit(zone))
    return F.when(t.rlike(CANDLE_KEY), ts)
