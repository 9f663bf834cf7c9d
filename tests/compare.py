"""Running reference SQL in DuckDB and comparing its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from tickwise.sources.tables import TABLE_SCHEMAS, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", "nan") if math.isnan(v) else ("f", v)
    if isinstance(v, Decimal):
        return ("f", float(v)) if v == v else ("f", "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (bytes, bytearray)):
        return ("s", bytes(v).decode("utf-8", "replace"))
    return ("s", v) if v is not None else ("n", None)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row: tuple) -> tuple:
    return tuple((k, f"{v:.6g}") if k == "f" and isinstance(v, float) else (k, str(v)) for k, v in row)


def _same(x: tuple, y: tuple) -> bool:
    for (kx, vx), (ky, vy) in zip(x, y):
        if kx == ky == "f" and isinstance(vx, float) and isinstance(vy, float):
            if not math.isclose(vx, vy, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif (kx, vx) != (ky, vy):
            return False
    return len(x) == len(y)


def diff(a: list[tuple], b: list[tuple]) -> tuple[list, list]:
    """Rows of a and of b that have no match in the other; floats match within 1e-9."""
    sa, sb = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    if len(sa) == len(sb) and all(_same(x, y) for x, y in zip(sa, sb)):
        return [], []
    from collections import Counter

    ka, kb = Counter(map(_sort_key, sa)), Counter(map(_sort_key, sb))
    only_a = [r for r in sa if (ka - kb)[_sort_key(r)]]
    only_b = [r for r in sb if (kb - ka)[_sort_key(r)]]
    return only_a or sa[:1], only_b or sb[:1]
