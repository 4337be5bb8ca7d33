"""Builders of made-up topic messages for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from gridpulse.schema import MESSAGE_ENVELOPE


def reading_json(device="bess1", ts="2024-03-01T00:00:00.000Z", temperature=30.0, status="operational", alerts=(), **kw):
    obj = {"device_id": device, "timestamp": ts, "voltage": kw.get("voltage", 380.0), "current": 15.0,
           "temperature": temperature, "state_of_charge": kw.get("state_of_charge", 50.0), "power_output": 5000.0,
           "frequency": 60.0, "status": status, "alerts": list(alerts)}
    return json.dumps(obj)


def envelope(spark, values, partition=0, first_offset=0, ingest=datetime(2024, 3, 1)):
    rows = [
        (None, None if v is None else v.encode(), "bess-telemetry", partition, first_offset + i, ingest + timedelta(seconds=i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_ENVELOPE)
