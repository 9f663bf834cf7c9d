"""Price paths against sequential compounding, and starting-price lookup."""

import math

import duckdb
import pytest

from tests import bruteforce
from tickwise.operators import prices
from tickwise.sources.tables import read_table, table_path


def _sequential(folder):
    rows = duckdb.sql(f"select distinct symbol, seq, ret from '{table_path(folder, 'tick_returns')}'").fetchall()
    starts = dict(duckdb.sql(f"select symbol, start_price from '{table_path(folder, 'listings')}'").fetchall())
    by_symbol = {}
    for sym, seq, ret in rows:
        by_symbol.setdefault(sym, []).append((seq, ret))
    want = {}
    for sym, steps in by_symbol.items():
        steps.sort()
        p0 = starts.get(sym)
        path = bruteforce.compound([r for _, r in steps], 100.0 if p0 is None else p0)
        for (seq, _), p in zip(steps, path):
            want[(sym, seq)] = p
    return want


@pytest.mark.parametrize("scale,chunk", [("sf0.01", 1 << 16), ("sf0.01", 7), ("odd", 5), ("sf0.1", 64)])
def test_compound_matches_sequential_loop(spark, data_dir, scale, chunk):
    folder = f"{data_dir}/{scale}"
    got = {(r.symbol, r.seq): r.price for r in prices.compound(
        read_table(spark, folder, "tick_returns"), read_table(spark, folder, "listings"), chunk_size=chunk).collect()}
    want = _sequential(folder)
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if not math.isclose(got[k], want[k], rel_tol=1e-9)]
    assert not bad, bad[:5]


def test_floor_case(spark):
    # Made-up returns: start 2, floor 1, returns -0.6, 0.5, 0.1 give 1, 1.5, 1.65.
    returns = spark.createDataFrame([("A", 1, -0.6), ("A", 2, 0.5), ("A", 3, 0.1), ("A", 3, 0.1), ("A", 4, None)],
                                    "symbol string, seq bigint, ret double")
    listings = spark.createDataFrame([("A", 2.0)], "symbol string, start_price double")
    got = [r.price for r in prices.compound(returns, listings, chunk_size=2).orderBy("seq").collect()]
    assert [round(p, 12) for p in got] == [1.0, 1.5, 1.65, 1.65]


def test_start_price_defaults(spark):
    returns = spark.createDataFrame([("A", 1, 0.1), ("B", 1, 0.1), ("C", 1, 0.1)], "symbol string, seq bigint, ret double")
    listings = spark.createDataFrame([("A", 5.0), ("B", None)], "symbol string, start_price double")
    got = {r.symbol: (r.start_price, r.defaulted) for r in prices.start_prices(returns, listings, 100.0).collect()}
    assert got == {"A": (5.0, False), "B": (100.0, True), "C": (100.0, True)}
