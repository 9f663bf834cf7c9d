from datetime import timezone
from decimal import Decimal

import duckdb
import pytest

from tests import bruteforce
from tickwise.operators import ticks
from tickwise.sources.tables import read_table, table_path


def _spark_decoded(spark, folder):
    decoded = ticks.decode_records(read_table(spark, folder, "tick_messages"))
    rows = decoded.select("partition", "offset", "reason", "symbol", "price", "volume", "event_time", "source").collect()
    return {(r.partition, r.offset): r for r in rows}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decode_matches_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = _spark_decoded(spark, folder)
    raw = duckdb.sql(f"select partition, \"offset\", value from '{table_path(folder, 'tick_messages')}'").fetchall()
    assert len(got) == len(raw)
    mismatches = []
    for partition, offset, value in raw:
        want = bruteforce.decode(value)
        r = got[(partition, offset)]
        have = (r.reason, r.symbol, r.price, r.volume,
                r.event_time.replace(tzinfo=timezone.utc) if r.event_time else None, r.source)
        if r.reason is not None:
            have = (r.reason, None, None, None, None, None)
        if have != want:
            mismatches.append((partition, offset, value, have, want))
    assert not mismatches, mismatches[:5]


CASES = [
    # Made-up tick values for the test, one per rule.
    ('{"symbol": "AAA", "price": 190.12345, "volume": 500, "event_time": "2025-03-04T14:30:10.123456+00:00"}', None),
    ('{"symbol": 23587, "price": 1.00005, "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', None),
    ('{"symbol": true, "price": 1, "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', "bad_symbol"),
    ('{"symbol": {"a": 1}, "price": 1, "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', "bad_symbol"),
    ('{"price": 1, "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', "bad_symbol"),
    ('{"symbol": "A", "price": "1.5", "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', "bad_price"),
    ('{"symbol": "A", "price": NaN, "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', "bad_price"),
    ('{"symbol": "A", "price": -Infinity, "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', "bad_price"),
    ('{"symbol": "A", "price": 99999999.99995, "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', "bad_price"),
    ('{"symbol": "A", "price": 99999999.99994, "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', None),
    ('{"symbol": "A", "price": 1e12, "volume": 1, "event_time": "2025-03-04T14:30:10Z"}', "bad_price"),
    ('{"symbol": "A", "price": 1, "volume": 3000000000, "event_time": "2025-03-04T14:30:10Z"}', "bad_volume"),
    ('{"symbol": "A", "price": 1, "volume": 3.5, "event_time": "2025-03-04T14:30:10Z"}', "bad_volume"),
    ('{"symbol": "A", "price": 1, "volume": "5", "event_time": "2025-03-04T14:30:10Z"}', "bad_volume"),
    ('{"symbol": "A", "price": 1, "volume": 1, "event_time": "2025-02-30T14:30:10Z"}', "bad_event_time"),
    ('{"symbol": "A", "price": 1, "volume": 1, "event_time": "2025-03-04"}', "bad_event_time"),
    ('{"symbol": "A", "price": 1, "volume": 1, "event_time": "03/04/2025 10:00"}', "bad_event_time"),
    ('{"symbol": "A", "price": 1, "volume": 1, "event_time": 5}', "bad_event_time"),
    ('{"symbol": "A", "price": 1, "volume": 1, "event_time": "2025-03-04T09:30:00-05:00"}', None),
    ('{"symbol": 1.50, "price": 1, "volume": 1, "event_time": "2025-03-04T09:30:00Z"}', None),
    ('\n\t {"symbol": "A", "price": 1, "volume": 1, "event_time": "2025-03-04T09:30:00Z"}', None),
    ('{"symbol": "WDSJ", "price": 15.1156, "volume": 6046', "not_json"),
    # Text after the object, made to look like the end of the parsed text.
    ('{"symbol": "A", "price": 1, "volume": 1, "event_time": "2025-03-04T09:30:00Z"},{"_end":1}', "not_json"),
    ('{"symbol": "A", "price": 1, "volume": 1, "event_time": "2025-03-04T09:30:00Z"},{"_end":1}] junk', "not_json"),
    ('{"symbol": "A", "price": NaN, "volume": 1, "event_time": "2025-03-04T09:30:00Z"},{"_end":1}] junk', "not_json"),
    ("[1, 2]", "not_json"),
    ("", "not_json"),
    (None, "not_json"),
]


def test_rule_cases(spark):
    df = spark.createDataFrame([(None if v is None else bytearray(v.encode()), i) for i, (v, _) in enumerate(CASES)],
                               "value binary, offset bigint")
    df = df.selectExpr("cast(null as binary) key", "value", "'t' topic", "0 partition", "offset",
                       "timestamp'2025-03-04 00:00:00' timestamp", "0 timestamp_type")
    got = {r.offset: r for r in ticks.decode_records(df).collect()}
    for i, (value, reason) in enumerate(CASES):
        assert got[i].reason == reason, (value, got[i].reason)
        assert bruteforce.decode(None if value is None else value.encode())[0] == reason, value
    assert got[0].price == Decimal("190.1235")
    assert got[1].price == Decimal("1.0001") and got[1].symbol == "23587"
    assert got[9].price == Decimal("99999999.9999")
    assert got[18].event_time.replace(tzinfo=timezone.utc).hour == 14
    assert got[19].symbol == "1.50"
