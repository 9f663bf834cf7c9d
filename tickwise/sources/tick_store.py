"""Stored ticks, kept through any number of loads.

Ticks lie in one table, split by UTC event day. A load only adds files. Tidying rewrites the days that loads
touched: copies of a tick go, except the one stored first, and the rest is sorted by symbol into few files, so
that a filter on a symbol skips most of a day. Spark swaps a day's files only once the new ones are complete, so
loads and tidying can be repeated, or stopped, in any order.

Ids tell in which load a tick came: each load has a block of them. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickwise.functions.timeutil import utc_date
from tickwise.operators.compaction import pick_least
from tickwise.operators.wire import stamp_rows
from tickwise.schemas import TICK, TICK_LOG
from tickwise.sources.store import TableStore

TABLE = "ticks_by_event_day"
IDS_PER_LOAD = 1 << 40
BY_DAY = StructType([*TICK_LOG.fields, StructField("day", DateType())])


class TickStore:
    def __init__(self, store: TableStore):
        self.store = store

    def _rows(self) -> DataFrame:
        return self.store.read(TABLE, BY_DAY)

    def ticks(self) -> DataFrame:
        """All stored ticks: id, symbol, price, volume, event_time, created_at."""
        return self._rows().select(*TICK_LOG.names)

    def load(self, ticks: DataFrame, number: int, loaded_at: dt.datetime) -> None:
        """Add ticks as load `number`, counted from 1. Of a load that is tried again, only ticks that are not
        stored yet are added."""
        first, rows = number * IDS_PER_LOAD, ticks.select(*TICK.names, utc_date("event_time").alias("day"))
        highest = self._rows().where(F.col("id").between(first, first + IDS_PER_LOAD - 1)).agg(F.max("id")).first()[0]
        if highest is not None:
            rows = rows.join(self._rows().select(*TICK.names, "day"), [*TICK.names, "day"], "left_anti")
            first = highest + 1
        stamped = stamp_rows(rows, first, loaded_at).select(*BY_DAY.names)
        stamped.write.mode("append").partitionBy("day").parquet(self.store.path(TABLE))

    def tidy(self, since_load: int = 1, before: dt.date | None = None) -> None:
        """Rewrite the days that loads from `since_load` on touched, or those of them before a day."""
        touched = self._rows().where(F.col("id") >= since_load * IDS_PER_LOAD).select("day").distinct()
        if before:
            touched = touched.where(F.col("day") < F.lit(before))
        kept = pick_least(self._rows().join(touched, "day", "left_semi"), [*TICK.names, "day"], ["id"], ["id", "created_at"])
        # All new files are written before Spark removes the ones they replace, which are read here.
        clustered = kept.select(*BY_DAY.names).repartitionByRange("day", "symbol").sortWithinPartitions("day", "symbol", "event_time")
        (clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(self.store.path(TABLE)))

    def newest(self, limit: int = 50) -> DataFrame:
        """The newest ticks by event time, then id. Days are read from the last one back, until they hold enough."""
        days = [r.day for r in self._rows().select("day").distinct().orderBy(F.desc("day")).collect()]
        enough, held = 0, 0
        while enough < len(days) and held < limit:
            held += self._rows().where(F.col("day") == F.lit(days[enough])).count()
            enough += 1
        rows = self._rows().where(F.col("day").isin(days[:enough])).select(*TICK_LOG.names)
        return rows.orderBy(F.desc("event_time"), F.desc("id")).limit(limit)

    def of_symbol(self, symbol: str) -> DataFrame:
        """One symbol's stored ticks."""
        return self.ticks().where(F.col("symbol") == symbol)
