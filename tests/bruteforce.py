"""Plain-Python restatements of the tick rules, used as test oracles over small tables."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")


class _Special:
    pass


def _const(_name):
    return _Special()


def _iso(text: str):
    if not ISO.match(text):
        return None
    t = text
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        dt = datetime.fromisoformat(t)
    except ValueError:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def decode(value: bytes | None):
    """(reason, symbol, price, volume, event_time, source) of one topic value."""
    if value is None:
        return ("not_json", None, None, None, None, None)
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_float=Decimal, parse_constant=_const)
    except ValueError:
        return ("not_json", None, None, None, None, None)
    if not isinstance(obj, dict):
        return ("not_json", None, None, None, None, None)
    sym = obj.get("symbol")
    if isinstance(sym, bool) or not isinstance(sym, (str, int, Decimal)):
        return ("bad_symbol", None, None, None, None, None)
    if not isinstance(sym, str):
        m = re.search(r'"symbol"\s*:\s*(-?[0-9][0-9.eE+-]*)', text)
        sym = m.group(1) if m else str(sym)
    price = obj.get("price")
    if isinstance(price, bool) or not isinstance(price, (int, Decimal)):
        return ("bad_price", None, None, None, None, None)
    price = Decimal(price).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if abs(price) >= Decimal(10) ** 8:
        return ("bad_price", None, None, None, None, None)
    vol = obj.get("volume")
    if isinstance(vol, bool) or not isinstance(vol, int) or not (-(2**31) <= vol < 2**31):
        return ("bad_volume", None, None, None, None, None)
    et = obj.get("event_time")
    ts = _iso(et) if isinstance(et, str) else None
    if ts is None:
        return ("bad_event_time", None, None, None, None, None)
    src = obj.get("source")
    return (None, sym, price, vol, ts, src if isinstance(src, str) else None)


SERIES = "Time Series (1min)"
DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


def vendor_status(http_status, payload):
    """(status, newest_key, close_text, volume_text) of one landed vendor response."""
    if http_status != 200:
        return ("http_error", None, None, None)
    try:
        body = json.loads(payload, parse_float=Decimal) if payload is not None else None
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return ("malformed", None, None, None)
    if "Note" in body:
        return ("rate_limited", None, None, None)
    if "Error Message" in body:
        return ("vendor_error", None, None, None)
    series = body.get(SERIES)
    if not isinstance(series, dict) or not series:
        return ("no_data", None, None, None)
    key = max(series)
    candle = series[key]
    close = _text(candle.get("4. close")) if isinstance(candle, dict) else None
    vol = _text(candle.get("5. volume")) if isinstance(candle, dict) else None
    if close is None or vol is None or not DECIMAL_TEXT.match(close) or not DECIMAL_TEXT.match(vol):
        return ("malformed", key, close, vol)
    return ("ok", key, close, vol)


def vendor_tick(close: str, volume: str, key: str, zone: str = "UTC"):
    from zoneinfo import ZoneInfo

    price = float(Decimal(close).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
    vol = int(Decimal(volume))
    wall = datetime.strptime(key, "%Y-%m-%d %H:%M:%S").replace(tzinfo=ZoneInfo(zone))
    return price, vol, wall.astimezone(timezone.utc)


def compound(rets: list, start: float, floor: float = 1.0) -> list:
    """Sequential floored compounding; None leaves the price unchanged."""
    out, p = [], start
    for r in rets:
        if r is not None:
            p = max(floor, p * (1 + r))
        out.append(p)
    return out
