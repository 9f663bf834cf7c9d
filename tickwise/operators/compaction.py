"""Choosing one row per key.

`pick_greatest` keeps, per key, the row that is greatest by a list of order columns, as a
grouped `max` over a struct of the order columns followed by the payload. That is a plain
aggregate: each task reduces its rows to one per key before the shuffle, so a hot key costs
one row per task on the wire and never gathers its whole history in one task, unlike a
window sort partitioned by the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], payload: Sequence[str],
          agg) -> DataFrame:
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(p).alias(p) for p in payload]
    best = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def pick_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], payload: Sequence[str]) -> DataFrame:
    """Per key, the row greatest by `order` (compared left to right); `payload` columns kept."""
    return _pick(df, keys, order, payload, F.max)


def pick_least(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], payload: Sequence[str]) -> DataFrame:
    """Per key, the row least by `order`; `payload` columns kept."""
    return _pick(df, keys, order, payload, F.min)


# Order of a window's metric revisions: later revisions have more ticks; then storage order.
REVISION_ORDER = ("tick_count", "created_at", "id")
# Order of a symbol's revisions by recency.
RECENT_REVISION_ORDER = ("window_end", "tick_count", "created_at", "id")


def final_revisions(revisions: DataFrame, payload: Sequence[str] | None = None) -> DataFrame:
    """One row per (symbol, window_start): the revision with the most ticks, then the latest
    created_at, then the greatest id."""
    keep = list(payload) if payload is not None else [c for c in revisions.columns if c not in ("symbol", "window_start")]
    return pick_greatest(revisions, ["symbol", "window_start"], REVISION_ORDER, keep)

