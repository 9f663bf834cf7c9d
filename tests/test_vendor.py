"""Vendor response jobs against a plain-Python reading of the same responses."""

import datetime as dt

import duckdb
import pytest

from tests import bruteforce
from tickwise.plans import vendor
from tickwise.sources.tables import table_path


def _responses(folder):
    return duckdb.sql(
        f"select response_id, symbol, requested_at, http_status, payload from '{table_path(folder, 'vendor_responses')}'"
    ).fetchall()


def _utc(ts):
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_status_matches_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {r.response_id: r.status for r in vendor.vendor_response_status(spark, folder).collect()}
    want = {rid: bruteforce.vendor_status(code, payload)[0] for rid, _, _, code, payload in _responses(folder)}
    assert got == want


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_ticks_match_plain_python(spark, data_dir, zone):
    folder = f"{data_dir}/sf0.01"
    got = {r.response_id: (r.symbol, r.price, r.volume, _utc(r.event_time))
           for r in vendor.vendor_ticks_in_zone(spark, folder, zone).collect()}
    want = {}
    for rid, sym, _, code, payload in _responses(folder):
        status, key, close, vol = bruteforce.vendor_status(code, payload)
        if status == "ok":
            want[rid] = (sym, *bruteforce.vendor_tick(close, vol, key, zone))
    assert got == want


def test_candle_ingest_equals_ticks_in_utc(spark, data_dir):
    folder = f"{data_dir}/odd"
    a = sorted(vendor.vendor_candle_ingest(spark, folder).collect())
    b = sorted(vendor.vendor_ticks_in_zone(spark, folder, "UTC").collect())
    assert a == b


def test_newest_candle_and_backfill(spark, data_dir):
    import json

    folder = f"{data_dir}/sf0.01"
    rows = _responses(folder)
    newest = {r.response_id: r for r in vendor.vendor_newest_candle(spark, folder).collect()}
    best = {}
    for rid, sym, req, code, payload in rows:
        try:
            body = json.loads(payload) if payload else None
        except ValueError:
            body = None
        series = body.get(bruteforce.SERIES) if isinstance(body, dict) else None
        if isinstance(series, dict) and series:
            key = max(series)
            assert newest[rid].candle_key == key and newest[rid].candles == len(series)
        else:
            assert rid not in newest
        status = bruteforce.vendor_status(code, payload)[0]
        if status != "ok":
            continue
        for key, candle in series.items():
            close = bruteforce._text(candle.get("4. close")) if isinstance(candle, dict) else None
            vol = bruteforce._text(candle.get("5. volume")) if isinstance(candle, dict) else None
            if close and vol and bruteforce.DECIMAL_TEXT.match(close) and bruteforce.DECIMAL_TEXT.match(vol):
                k = (sym, key)
                if k not in best or (req, rid) > best[k][0]:
                    best[k] = ((req, rid), float(close), int(float(vol)))
    got = {}
    for r in vendor.vendor_candle_backfill(spark, folder).collect():
        got[(r.symbol, r.candle_time.strftime("%Y-%m-%d %H:%M:%S"))] = (r.response_id, r.close, r.volume)
    assert got == {k: (v[0][1], v[1], v[2]) for k, v in best.items()}


def test_text_after_the_body_is_malformed(spark):
    from tickwise import schemas
    from tickwise.operators import vendor as operators

    body = '{"Time Series (1min)": {"2025-03-04 15:12:00": {"4. close": "1", "5. volume": "5"}}}'
    texts = [body, body + ',{"_end":1}', body + ',{"_end":1}] junk']
    rows = [(i, "A", dt.datetime(2025, 3, 4), 200, text) for i, text in enumerate(texts)]
    found = operators.classify(spark.createDataFrame(rows, schemas.VENDOR_RESPONSE)).orderBy("response_id").collect()
    assert [r.status for r in found] == ["ok", "malformed", "malformed"]
