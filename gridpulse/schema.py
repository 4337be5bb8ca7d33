"""Field names, value ranges and vocabularies of a telemetry reading."""

from __future__ import annotations

from pyspark.sql import types as T

# The six numeric measures of a reading, in message order.
MEASURES = ("voltage", "current", "temperature", "state_of_charge", "power_output", "frequency")

# Nominal inclusive range of each measure (volts, amperes, degrees C, percent, watts, hertz).
RANGES = {
    "voltage": (360.0, 400.0),
    "current": (10.0, 20.0),
    "temperature": (20.0, 45.0),
    "state_of_charge": (10.0, 100.0),
    "power_output": (4500.0, 6000.0),
    "frequency": (59.9, 60.2),
}

# Decimals each measure is reported with.
DECIMALS = {
    "voltage": 2,
    "current": 2,
    "temperature": 1,
    "state_of_charge": 1,
    "power_output": 2,
    "frequency": 1,
}

# Device statuses, compared exactly (case and spaces count).
STATUSES = ("operational", "maintenance", "fault")

# Alert names a device may report.
ALERT_NAMES = ("temperature_high", "low_voltage", "over_current", "battery_depleted")

# Validation failure names, in sorted order.
REASONS = (
    "bad_measure",
    "corrupt",
    "no_device",
    "no_time",
    "out_of_range",
    "unknown_alert",
    "unknown_status",
)

# The fixed ten-field parse the streaming jobs apply to a message value.
FIXED_PARSE = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("voltage", T.FloatType()),
        T.StructField("current", T.FloatType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("state_of_charge", T.FloatType()),
        T.StructField("power_output", T.FloatType()),
        T.StructField("frequency", T.FloatType()),
        T.StructField("status", T.StringType()),
        T.StructField("alerts", T.StringType()),
    ]
)

# Columns of a stored history row (the fixed parse plus its date partitions).
HISTORY_STORED = T.StructType(
    FIXED_PARSE.fields
    + [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

# Envelope columns of a topic message as a stream source delivers it.
MESSAGE_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Canonical reading columns after normalisation (without envelope columns).
READING_COLUMNS = ("device_id", "event_time") + MEASURES + ("status", "alerts")
