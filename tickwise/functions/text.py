"""Display text for dashboard tables and cards, and watchlist item cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(value: Column | str) -> Column:
    """'$' and the value rounded half away from zero to exactly two decimals, no separators.

    Goes through a decimal so that the rounding is exact; null stays null.
    """
    return F.concat(F.lit("$"), F.round(_col(value).cast("decimal(38,4)"), 2).cast("decimal(38,2)").cast("string"))


def money_or_dash(value: Column | str) -> Column:
    """money_text, or '-' for a missing value."""
    return F.coalesce(money_text(value), F.lit("-"))


def percent_text(fraction: Column | str) -> Column:
    """A fraction as a percentage with exactly two decimals and a '%' (0.0392 gives 3.92%)."""
    pct = F.round(_col(fraction).cast("decimal(38,6)") * 100, 2).cast("decimal(38,2)")
    return F.concat(pct.cast("string"), F.lit("%"))


def thousands_text(value: Column | str) -> Column:
    """Whole number with comma thousands separators; a missing value shows as 0."""
    return F.format_number(F.coalesce(_col(value).cast("long"), F.lit(0)), 0)


def clean_symbol_items(text: Column | str) -> Column:
    """Array of watchlist items in text order: split on commas, strip spaces and tabs,
    upper-case, and drop items left empty. Repeats are kept; null text gives null."""
    items = F.split(_col(text), ",")
    cleaned = F.transform(items, lambda x: F.upper(F.regexp_replace(x, r"^[ \t]+|[ \t]+$", "")))
    return F.filter(cleaned, lambda x: x != F.lit(""))
