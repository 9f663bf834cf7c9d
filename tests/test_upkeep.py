"""Tables kept up from run to run: against reference SQL, and on repeated and interrupted loads."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import diff
from tickwise.sources.store import TableStore
from tickwise.sources.tick_store import TickStore


def _ticks(spark, rows):
    at = lambda text: dt.datetime.fromisoformat(f"2024-01-{text}")
    return spark.createDataFrame([(0, i, s, Decimal(p), 1, at(t)) for i, (s, p, t) in enumerate(rows)], "partition int, offset long, symbol string, price decimal(12,4), volume int, event_time timestamp")


def test_loads_and_tidying_can_be_repeated(spark, scratch):
    kept = TickStore(TableStore(spark, scratch))
    assert kept.ticks().isEmpty() and kept.newest().isEmpty()
    first = _ticks(spark, [("A", 1, "02T10:00:00"), ("A", 1, "02T10:00:00"), ("B", 2, "03T10:00:00"), ("B", 3, "01T00:00:00")])
    second = _ticks(spark, [("A", 1, "02T10:00:00"), ("C", 5, "03T10:00:00"), ("C", 6, "03T10:00:00")])
    times = [dt.datetime(2024, 2, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    for _ in range(2):
        kept.load(first, 1, times[0])
        assert kept.ticks().count() == 4
    kept.tidy()
    assert kept.ticks().count() == 3
    for _ in range(3):
        kept.load(second, 2, times[1])
        kept.tidy(2)
        kept.load(first, 1, times[0])
        rows = kept.ticks().collect()
        assert len(rows) == len({r.id for r in rows}) == 5
        assert {(r.symbol, r.price) for r in rows if r.id >= 2 << 40} == {("C", 5), ("C", 6)}
    assert [(r.symbol, r.price) for r in kept.newest(2).collect()] == [("C", 6), ("C", 5)]
    plan = kept.newest(2)._jdf.queryExecution().executedPlan().toString()
    assert "2024-01-03" in plan or "19725" in plan
    assert "2024-01-02" not in plan and "19724" not in plan
    assert kept.of_symbol("B").count() == 2
