"""Exact rounding and the deviation score.

Prices carry four decimal places, so sums are kept as decimals and lose nothing. Means are
rounded once, half away from zero (Spark's decimal rounding is HALF_UP), straight from the
exact quotient; Spark's own avg() would round twice. Scores of topic windows are taken in
64-bit floating point from the exact sum, and stored revisions are scored exactly on their
decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(12,4)"
DEVIATION = "decimal(8,4)"
PRICE_LIMIT = 100_000_000  # prices must stay below 10^8 in magnitude, as DECIMAL(12,4) holds
DEFAULT_THRESHOLD = 0.03


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value: Column | str, places: int, type_name: str) -> Column:
    """Round half away from zero and cast; a value the type cannot hold becomes null."""
    return F.round(_col(value), places).try_cast(type_name)


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Mean of four-place prices from their exact decimal sum, rounded once to four places."""
    return round_half_up(_col(total) / _col(count), 4, PRICE)


def float_mean(total: Column | str, count: Column | str) -> Column:
    """Mean in 64-bit floating point: the exact sum as a double over the count."""
    return _col(total).cast("double") / _col(count)


def float_deviation(peak: Column | str, mean: Column | str) -> Column:
    """|peak - mean| / mean in doubles; null for a zero mean. Only the maximum is scored."""
    m = _col(mean)
    return F.when(m != 0, F.abs(_col(peak).cast("double") - m) / m)


def exact_deviation(peak: Column | str, mean: Column | str) -> Column:
    """|peak - mean| / mean on decimals; null for a zero mean."""
    m = _col(mean)
    return F.when(m != 0, F.abs(_col(peak) - m) / m)
