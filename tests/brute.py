"""Plain-Python versions of the reading rules, row by row, to check the Spark jobs against."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

MEASURES = ("voltage", "current", "temperature", "state_of_charge", "power_output", "frequency")
RANGES = {
    "voltage": (360.0, 400.0),
    "current": (10.0, 20.0),
    "temperature": (20.0, 45.0),
    "state_of_charge": (10.0, 100.0),
    "power_output": (4500.0, 6000.0),
    "frequency": (59.9, 60.2),
}
DECIMALS = {"voltage": 2, "current": 2, "temperature": 1, "state_of_charge": 1, "power_output": 2, "frequency": 1}
STATUSES = {"operational", "maintenance", "fault"}
ALERTS = {"temperature_high", "low_voltage", "over_current", "battery_depleted"}
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})")
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
MISSING = object()


def canonical_id(raw):
    if not isinstance(raw, str):
        return None
    s = raw.strip(" \t\n\r\f\v").lower()
    if s.startswith("bess-"):
        s = "bess" + s[5:]
    return s or None


def instant(raw):
    if not isinstance(raw, str) or not ISO.fullmatch(raw):
        return None
    text = raw[:-1] + "+00:00" if raw.endswith("Z") else raw
    head, _, rest = text.partition(".")
    if rest:
        frac = re.match(r"\d+", rest).group(0)
        text = head + "." + (frac + "000000")[:6] + rest[len(frac):]
    try:
        return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def measure(raw):
    """(value, bad) of one measure field."""
    if raw is MISSING or raw is None:
        return None, False
    if isinstance(raw, bool):
        return None, True
    if isinstance(raw, (int, float)):
        v = float(raw)
        return v, not math.isfinite(v)
    if isinstance(raw, str):
        t = raw.strip(" \t\n\r\f\v")
        if NUMBER.fullmatch(t):
            v = float(t)
            return v, not math.isfinite(v)
        if t == "NaN":
            return float("nan"), True
        return None, True
    return None, True


def reading(obj, with_time=True):
    """Canonical reading dict plus its failure names (not counting ``corrupt``)."""
    out = {"device_id": canonical_id(obj.get("device_id"))}
    out["event_time"] = instant(obj.get("timestamp")) if with_time else None
    bad = out_of_range = False
    for m in MEASURES:
        v, b = measure(obj.get(m, MISSING))
        out[m] = v
        bad |= b
        if v is not None and math.isfinite(v) and not (RANGES[m][0] <= v <= RANGES[m][1]):
            out_of_range = True
    status = obj.get("status")
    out["status"] = status if isinstance(status, str) else None
    alerts = obj.get("alerts", MISSING)
    if isinstance(alerts, list):
        out["alerts"] = [a for a in alerts if isinstance(a, str)]
    elif isinstance(obj.get("alert"), str):
        out["alerts"] = [obj["alert"]]
    else:
        out["alerts"] = []
    reasons = set()
    if bad:
        reasons.add("bad_measure")
    if out["device_id"] is None:
        reasons.add("no_device")
    if out["event_time"] is None:
        reasons.add("no_time")
    if out_of_range:
        reasons.add("out_of_range")
    if any(a not in ALERTS for a in out["alerts"]):
        reasons.add("unknown_alert")
    if out["status"] not in STATUSES:
        reasons.add("unknown_status")
    return out, sorted(reasons)


def parse_object(text):
    if text is None or text == "":
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def conform_message(value: bytes | None):
    """(reading or None, reasons) of one message value."""
    text = None if value is None else bytes(value).decode("utf-8")
    obj = parse_object(text)
    if obj is None:
        return None, ["corrupt"]
    return reading(obj)


def round_half_away(v, digits):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(v)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def float32_text(v):
    import numpy as np

    return repr(float(np.float32(v))) if v is not None else None


def clean_history_row(row):
    """Clean reading tuple of a stored history row dict, or None when dropped."""
    dev = canonical_id(row["device_id"])
    t = instant(row["timestamp"])
    if dev is None or t is None:
        return None
    vals = []
    import numpy as np

    for m in MEASURES:
        raw = row[m]
        if raw is None or math.isnan(raw):
            return None
        text = np.format_float_positional(np.float32(raw), unique=True, trim="-")
        v = round_half_away(float(text), DECIMALS[m])
        if not (RANGES[m][0] <= v <= RANGES[m][1]):
            return None
        vals.append(v)
    if row["status"] not in STATUSES:
        return None
    try:
        alerts = json.loads(row["alerts"]) if row["alerts"] is not None else None
    except ValueError:
        return None
    if not isinstance(alerts, list) or any(not isinstance(a, str) or a not in ALERTS for a in alerts):
        return None
    return (dev, t, *vals, row["status"], tuple(alerts))
