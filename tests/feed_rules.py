"""Plain-Python statements of the feed rules, used as test oracles.

They follow the documented rules record by record with the standard json
module, independently of the Spark expressions under test.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NUMBER_KEYS = ("c", "v", "h", "l", "o")
LIMIT = Decimal(10) ** 12


def _strict_loads(text):
    def no_constants(token):
        raise ValueError(token)
    return json.loads(text, parse_constant=no_constants)


def _as_float(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def frame_outcome(payload: str, received_ms: int):
    """('reject', reason) | ('skip',) | ('accept', message dict)."""
    try:
        obj = _strict_loads(payload)
    except ValueError:
        return ("reject", "invalid_json")
    if not isinstance(obj, dict):
        return ("reject", "invalid_json")
    if "data" in obj:
        obj = obj["data"]
        if not isinstance(obj, dict):
            return ("reject", "null_payload")
    s = obj.get("s")
    if s is None or s == "":
        return ("skip",)
    if any(k in obj and obj[k] is None for k in NUMBER_KEYS):
        return ("reject", "null_number")
    nums = {}
    for k in NUMBER_KEYS:
        if k in obj:
            f = _as_float(obj[k])
            if f is None or math.isnan(f) or math.isinf(f):
                return ("reject", "bad_number")
            nums[k] = f
        else:
            nums[k] = 0.0
    e = obj.get("E")
    if "E" in obj and e is not None and (isinstance(e, bool) or not isinstance(e, int)):
        return ("reject", "bad_time")
    ts = received_ms if not e else e
    when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
    text = when.strftime("%Y-%m-%dT%H:%M:%S") + (when.strftime(".%f") if ts % 1000 else "")
    n = obj["n"] if "n" in obj else 0
    return ("accept", {"symbol": s if isinstance(s, str) else json.dumps(s), "price": nums["c"], "timestamp": ts,
                       "event_time": text, "volume": nums["v"], "high": nums["h"], "low": nums["l"],
                       "open": nums["o"], "trades": n})


def round8(value) -> Decimal | None:
    """Half-up to 8 places; None when not finite or at or above 10^12."""
    try:
        d = Decimal(str(value))
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < LIMIT else None


def _parse_time(text):
    if not isinstance(text, str):
        return None
    try:
        day_of_year = re.match(r"(\d{4})-?(\d{3})(?!\d|-)", text)
        if day_of_year:  # which Python's parser doesn't know
            day = dt.datetime.strptime(" ".join(day_of_year.groups()), "%Y %j")
            if day.year != int(day_of_year[1]):
                return None
            text = day.strftime("%Y-%m-%d") + text[day_of_year.end():]
        v = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _is_number(v):
    return not isinstance(v, bool) and isinstance(v, (int, float, Decimal))


def message_outcome(value: bytes | None):
    """('reject', reason) | ('accept', (symbol, price, timestamp, event_time, volume))."""
    if value is None:
        return ("reject", "not_json")
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_float=Decimal)
    except (UnicodeDecodeError, ValueError):
        return ("reject", "not_json")
    if not isinstance(obj, dict):
        return ("reject", "not_json")
    if any(k not in obj for k in ("symbol", "price", "timestamp", "event_time", "volume")):
        return ("reject", "missing_field")
    if any(obj[k] is None for k in ("symbol", "price", "timestamp", "event_time")):
        return ("reject", "null_field")
    symbol = obj["symbol"] if isinstance(obj["symbol"], str) else json.dumps(obj["symbol"])
    if len(symbol) > 20:
        return ("reject", "symbol_too_long")
    ts = obj["timestamp"]
    ts_ok = isinstance(ts, int) and not isinstance(ts, bool)
    price = round8(obj["price"]) if _is_number(obj["price"]) else None
    volume = None
    if obj["volume"] is not None:
        volume = round8(obj["volume"]) if _is_number(obj["volume"]) else None
        if volume is None:
            return ("reject", "bad_number")
    if not ts_ok or price is None:
        return ("reject", "bad_number")
    when = _parse_time(obj["event_time"])
    if when is None:
        return ("reject", "bad_time")
    return ("accept", (symbol, price, int(ts), when, volume))
