"""Plain-Python statements of the message rules, used as oracles on small data."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?"
                 r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
REQUIRED = ["transaction_id", "type", "amount", "sender_id", "sender_balance_before",
            "sender_balance_after", "receiver_id", "receiver_balance_before", "receiver_balance_after"]
MONEY = ["amount", "sender_balance_before", "sender_balance_after",
         "receiver_balance_before", "receiver_balance_after"]
CODES = {"transfer": 0, "payment": 1, "cash_out": 2, "cash_in": 3, "debit": 4}


def parse(value: bytes | None):
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except Exception:
        return None
    return obj if isinstance(obj, dict) else None


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and PLAIN.match(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def reject_reason(obj):
    if obj is None:
        return "malformed"
    for f in REQUIRED:
        if obj.get(f) is None:
            return f"missing:{f}"
    if any(number(obj[f]) is None for f in MONEY):
        return "not_numeric"
    if number(obj["amount"]) < 0:
        return "negative_amount"
    if not isinstance(obj["type"], str) or obj["type"] not in CODES:
        return "unknown_type"
    return None


def event_time(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)) or (isinstance(v, str) and PLAIN.match(v.strip())):
        x = float(v)
        return datetime.fromtimestamp(x, tz=timezone.utc) if math.isfinite(x) else None
    if isinstance(v, str) and ISO.match(v.strip()):
        try:
            dt = datetime.fromisoformat(v.strip().replace("z", "Z"))
        except ValueError:
            return None
        return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return None


def history_features(rows, n=10):
    """rows: (key, order tuple, amount, epoch) -> {order: (count, mean, max, freq)}."""
    by_key = {}
    for key, order, amount, epoch in rows:
        by_key.setdefault(key, []).append((order, amount, epoch))
    out = {}
    for items in by_key.values():
        items.sort()
        for i, (order, _amount, now) in enumerate(items):
            hist = items[max(0, i - n):i]
            c = len(hist)
            mean = sum(a for _, a, _ in hist) / c if c else 0.0
            mx = max(a for _, a, _ in hist) if c else 0.0
            t0 = hist[0][2] if c else 0.0
            freq = min(c / max((now - t0) / 60.0, 1e-6), 1000.0) if c >= 2 and now > t0 else 0.0
            out[order] = (c, mean / 1e6, mx / 1e6, freq)
    return out
