"""SQL statements (DuckDB dialect) of topic reports, over a view named ``bess_messages``.

They state the same results as the Spark jobs in :mod:`gridpulse.plans.topic`
and serve as an independent check of them.
"""

# Payloads delivered more than once: copies, first position, first and last ingest time.
REPEATED_MESSAGES = """
SELECT decode(value) AS value, count(*) AS copies,
       arg_min(partition, (partition, "offset")) AS first_partition,
       arg_min("offset", (partition, "offset")) AS first_offset,
       min("timestamp") AT TIME ZONE 'UTC' AS first_ingest_time,
       max("timestamp") AT TIME ZONE 'UTC' AS last_ingest_time
FROM bess_messages WHERE value IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

# Raw device id spellings of JSON-object messages, their canonical id and use count.
DEVICE_ID_SPELLINGS = r"""
WITH parsed AS (
  SELECT CAST(decode(value) AS JSON) AS j FROM bess_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
)
SELECT json_extract_string(j, '$.device_id') AS raw_id,
       nullif(regexp_replace(lower(regexp_replace(json_extract_string(j, '$.device_id'), '^\s+|\s+$', '', 'g')), '^bess-', 'bess'), '') AS device_id,
       count(*) AS messages
FROM parsed WHERE json_type(j, '$.device_id') = 'VARCHAR'
GROUP BY 1
"""

def conform_sql(source: str, keep: str, with_time: bool = True) -> str:
    """Canonical reading of each row of ``source``, whose column ``j`` is a JSON object or NULL.

    ``keep`` lists the source columns to carry (comma-separated). Adds
    ``parseable`` and the canonical reading columns, plus ``p_<measure>``
    flags telling whether each measure field is present and not JSON null.
    """
    time_expr = (
        "CASE WHEN t_time = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), "
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') "
        "THEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
        if with_time
        else "CAST(NULL AS TIMESTAMP)"
    )
    measures = ",\n    ".join(_measure_sql(n, k) for n, k, _, _ in _MEASURES)
    present = ",\n    ".join(f"({k} IS NOT NULL AND {k} <> 'NULL') AS p_{n}" for n, k, _, _ in _MEASURES)
    return rf"""
WITH src AS ({source}),
typed AS (
  SELECT *,
    json_type(j, '$.device_id') AS t_device, json_type(j, '$.timestamp') AS t_time, json_type(j, '$.status') AS t_status,
    json_type(j, '$.alerts') AS t_alerts, json_type(j, '$.alert') AS t_alert,
    json_type(j, '$.voltage') AS t_voltage, json_type(j, '$.current') AS t_current, json_type(j, '$.temperature') AS t_temperature,
    json_type(j, '$.state_of_charge') AS t_soc, json_type(j, '$.power_output') AS t_power, json_type(j, '$.frequency') AS t_frequency
  FROM src
)
SELECT {keep}, j IS NOT NULL AS parseable,
    nullif(regexp_replace(lower(regexp_replace(CASE WHEN t_device = 'VARCHAR' THEN json_extract_string(j, '$.device_id') END, '^\s+|\s+$', '', 'g')), '^bess-', 'bess'), '') AS device_id,
    {time_expr} AS event_time,
    {measures},
    CASE WHEN t_status = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
    CASE WHEN t_alerts = 'ARRAY' THEN list_transform(list_filter(CAST(json_extract(j, '$.alerts[*]') AS JSON[]), lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$'))
         WHEN t_alert = 'VARCHAR' THEN [json_extract_string(j, '$.alert')]
         ELSE CAST([] AS VARCHAR[]) END AS alerts,
    {present}
FROM typed
"""


_MEASURES = [
    ("voltage", "t_voltage", 360, 400),
    ("current", "t_current", 10, 20),
    ("temperature", "t_temperature", 20, 45),
    ("state_of_charge", "t_soc", 10, 100),
    ("power_output", "t_power", 4500, 6000),
    ("frequency", "t_frequency", 59.9, 60.2),
]


def _measure_sql(name: str, kind: str) -> str:
    text = f"trim(json_extract_string(j, '$.{name}'), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.{name}') AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({text} AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' AND {text} = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS {name}"
    )


_MESSAGES = """
SELECT partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS ingest_time,
       CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
            THEN CAST(decode(value) AS JSON) END AS j
FROM bess_messages
"""

# Every message with its canonical reading (helper for the statements below).
_CONFORMED = conform_sql(_MESSAGES, 'partition, "offset", ingest_time')

_BAD = " OR ".join(f"(p_{n} AND ({n} IS NULL OR isnan({n}) OR isinf({n})))" for n, _, _, _ in _MEASURES)
_OUT = " OR ".join(f"({n} IS NOT NULL AND NOT isnan({n}) AND NOT isinf({n}) AND ({n} < {lo} OR {n} > {hi}))" for n, _, lo, hi in _MEASURES)

# Sorted failure names of a conformed reading, other than ``corrupt`` (helper).
_REASONS = f"""list_filter([
      CASE WHEN {_BAD} THEN 'bad_measure' END,
      CASE WHEN device_id IS NULL THEN 'no_device' END,
      CASE WHEN event_time IS NULL THEN 'no_time' END,
      CASE WHEN {_OUT} THEN 'out_of_range' END,
      CASE WHEN len(list_filter(alerts, lambda a: a NOT IN ('temperature_high', 'low_voltage', 'over_current', 'battery_depleted'))) > 0 THEN 'unknown_alert' END,
      CASE WHEN status IS NULL OR status NOT IN ('operational', 'maintenance', 'fault') THEN 'unknown_status' END
    ], lambda x: x IS NOT NULL)"""

# Every message with its canonical reading, sorted failure reasons and validity (helper).
_VERDICT = f"""
WITH c AS ({_CONFORMED}),
r AS (
  SELECT c.*, CASE WHEN NOT parseable THEN ['corrupt'] ELSE {_REASONS} END AS reasons
  FROM c
)
SELECT *, len(reasons) = 0 AS valid FROM r
"""

# Every message with its sorted failure reasons and whether it is valid.
VALIDATE_TELEMETRY = f"""
WITH v AS ({_VERDICT})
SELECT partition, "offset", valid, reasons FROM v
"""

_VALID = f"""
SELECT partition, "offset", ingest_time, device_id, event_time, voltage, current, temperature,
       state_of_charge, power_output, frequency, status, alerts
FROM ({_VERDICT}) WHERE valid
"""

# Messages failing validation with their raw text and reasons.
QUARANTINE_MESSAGES = f"""
WITH v AS ({_VERDICT})
SELECT v.partition, v."offset", v.ingest_time, decode(m.value) AS value, v.reasons
FROM v JOIN bess_messages m ON m.partition = v.partition AND m."offset" = v."offset"
WHERE NOT v.valid
"""

# One row per reported alert of each parsed message, with its position.
EXPLODE_ALERTS = f"""
WITH c AS ({_CONFORMED})
SELECT partition, "offset", CAST(generate_subscripts(alerts, 1) - 1 AS INTEGER) AS pos, device_id, event_time, unnest(alerts) AS alert
FROM c WHERE parseable
"""

# One valid reading per device and event time: the earliest delivery.
DEDUPE_READINGS = f"""
WITH v AS ({_VALID})
SELECT device_id, event_time,
       arg_min(partition, (partition, "offset")) AS partition, arg_min("offset", (partition, "offset")) AS "offset",
       arg_min(ingest_time, (partition, "offset")) AS ingest_time,
       arg_min(voltage, (partition, "offset")) AS voltage, arg_min(current, (partition, "offset")) AS current,
       arg_min(temperature, (partition, "offset")) AS temperature, arg_min(state_of_charge, (partition, "offset")) AS state_of_charge,
       arg_min(power_output, (partition, "offset")) AS power_output, arg_min(frequency, (partition, "offset")) AS frequency,
       arg_min(status, (partition, "offset")) AS status, arg_min(alerts, (partition, "offset")) AS alerts
FROM v GROUP BY device_id, event_time
"""

# The newest valid reading of every device (ties to the greatest partition and offset).
LATEST_STATE = f"""
WITH v AS ({_VALID}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, partition DESC, "offset" DESC) AS k FROM v)
SELECT device_id, event_time, partition, "offset", voltage, current, temperature, state_of_charge, power_output, frequency, status, alerts
FROM ranked WHERE k = 1
"""

# Devices whose newest valid reading is more than an hour older than the fleet's newest.
SILENT_DEVICES = f"""
WITH v AS ({_VALID}),
last AS (SELECT device_id, max(event_time) AS last_seen FROM v GROUP BY device_id)
SELECT device_id, last_seen, (epoch_us((SELECT max(last_seen) FROM last)) - epoch_us(last_seen)) / 3.6e9 AS silent_hours
FROM last WHERE (epoch_us((SELECT max(last_seen) FROM last)) - epoch_us(last_seen)) / 3.6e9 > 1
"""

# Messages per UTC ingest day and failure reason, plus valid and all.
DAILY_QUALITY_REPORT = f"""
WITH v AS ({_VERDICT}),
d AS (SELECT CAST(ingest_time AS DATE) AS day, valid, reasons FROM v)
SELECT day, 'valid' AS reason, count(*) FILTER (WHERE valid) AS messages FROM d GROUP BY day
UNION ALL SELECT day, 'all', count(*) FROM d GROUP BY day
UNION ALL SELECT day, reason, count(*) FROM (SELECT day, unnest(reasons) AS reason FROM d) GROUP BY day, reason
"""

# Per ingest hour: timed readings and their event-to-ingest delay in milliseconds.
INGEST_LAG = f"""
WITH c AS ({_CONFORMED}),
l AS (SELECT date_trunc('hour', ingest_time) AS bucket_start, date_diff('millisecond', event_time, ingest_time) AS lag_ms
      FROM c WHERE parseable AND event_time IS NOT NULL)
SELECT bucket_start, count(*) AS messages, avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 60000) AS late_messages
FROM l GROUP BY bucket_start
"""

# Per-second storage folder and file name of each message's ingest time.
PARTITION_PATHS = """
SELECT partition, "offset",
       strftime("timestamp" AT TIME ZONE 'UTC', 'year=%Y/month=%m/day=%d/hour=%H/minute=%M/second=%S') AS path,
       strftime("timestamp" AT TIME ZONE 'UTC', 'telemetry-%Y-%m-%d-%H-%M-%S.json') AS file_name
FROM bess_messages
"""

# Zero-padded UTC date and time parts of each parsed message's event time.
TIME_PARTS = f"""
WITH c AS ({_CONFORMED})
SELECT partition, "offset", event_time,
       strftime(event_time, '%Y') AS year, strftime(event_time, '%m') AS month, strftime(event_time, '%d') AS day,
       strftime(event_time, '%H') AS hour, strftime(event_time, '%M') AS minute, strftime(event_time, '%S') AS second
FROM c WHERE parseable
"""

# The canonical reading of every message whose value is a JSON object.
NORMALIZE_TELEMETRY = f"""
WITH c AS ({_CONFORMED})
SELECT partition, "offset", ingest_time, device_id, event_time, voltage, current, temperature,
       state_of_charge, power_output, frequency, status, alerts
FROM c WHERE parseable
"""

# Every message once, key and value as text (raw archive, per-row log).
RAW_ARCHIVE = """
SELECT decode("key") AS "key", decode(value) AS value FROM bess_messages
"""

# Every message with its position and ingest time, key and value as text.
TOPIC_BACKFILL = """
SELECT partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS ingest_time, decode("key") AS "key", decode(value) AS value
FROM bess_messages
"""

# The messages handed to the per-row logger.
FOREACH_ROW_LOG = """
SELECT partition, "offset", decode("key") AS "key", decode(value) AS value FROM bess_messages
"""

# Valid readings in canonical form (serving side of the tiered sinks).
TIERED_SINKS = _VALID

# Valid readings with their UTC event date (ingested history).
INGEST_TELEMETRY_HISTORY = f"""
SELECT *, CAST(event_time AS DATE) AS event_date FROM ({_VALID})
"""

# Valid readings with alerts joined by commas (serving database table).
JDBC_SERVING = f"""
SELECT partition, "offset", ingest_time, device_id, event_time, voltage, current, temperature,
       state_of_charge, power_output, frequency, status, array_to_string(alerts, ',') AS alerts
FROM ({_VALID})
"""

# Valid readings re-parsed from the raw archive (no envelope columns).
ARCHIVE_REPARSE = f"""
SELECT device_id, event_time, voltage, current, temperature, state_of_charge, power_output, frequency, status, alerts
FROM ({_VALID})
"""

# Event time of each parsed message as ISO-8601 UTC text with milliseconds.
ISO_TIMESTAMP = f"""
WITH c AS ({_CONFORMED})
SELECT partition, "offset", event_time, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS iso
FROM c WHERE parseable
"""

_DUMP_ELEMENTS = """
SELECT path, CAST(pos - 1 AS INTEGER) AS pos,
       CASE WHEN json_type(element) = 'OBJECT' THEN element END AS j
FROM (
  SELECT path, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS element,
         generate_subscripts(CAST(json_extract(body, '$[*]') AS JSON[]), 1) AS pos
  FROM history_dumps
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
)
"""

_DUMPS = conform_sql(_DUMP_ELEMENTS, "path, pos")

# Canonical readings of history dump files, one per array element.
NORMALIZE_HISTORY_DUMPS = f"""
SELECT path, pos, device_id, event_time, voltage, current, temperature, state_of_charge, power_output, frequency, status, alerts
FROM ({_DUMPS})
"""

_VALID_DUMPS = f"""
SELECT * FROM (SELECT d.*, {_REASONS} AS reasons FROM ({_DUMPS}) AS d) WHERE len(reasons) = 0
"""

# Canonical readings of all-string JSON-lines export files (no event time).
NORMALIZE_BULK_LINES = f"""
SELECT path, line_no, device_id, event_time, voltage, current, temperature, state_of_charge, power_output, frequency, status, alerts
FROM ({conform_sql("SELECT path, line_no, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS j FROM bulk_lines", "path, line_no", with_time=False)})
WHERE parseable
"""

# One row per valid message and threshold rule it breaches, with the tested value.
STREAM_THRESHOLD_ALERTS = f"""
WITH v AS ({_VALID})
SELECT partition, "offset", 'temperature_high' AS rule, device_id, event_time, temperature AS value FROM v WHERE temperature > 35
UNION ALL SELECT partition, "offset", 'low_voltage', device_id, event_time, voltage FROM v WHERE voltage < 365
UNION ALL SELECT partition, "offset", 'over_current', device_id, event_time, current FROM v WHERE current > 19
UNION ALL SELECT partition, "offset", 'battery_depleted', device_id, event_time, state_of_charge FROM v WHERE state_of_charge < 15
"""

# Activity sessions of each device's valid readings, split by silences over 30 minutes.
REPORTING_SESSIONS = f"""
WITH v AS ({_VALID}),
ordered AS (
  SELECT device_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > CAST(1800000000 AS BIGINT)
              THEN 1 ELSE 0 END AS starts
  FROM v WINDOW w AS (PARTITION BY device_id ORDER BY event_time)
),
numbered AS (
  SELECT device_id, event_time, sum(starts) OVER (PARTITION BY device_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered
)
SELECT device_id, min(event_time) AS first_reading, max(event_time) AS last_reading, count(*) AS readings
FROM numbered GROUP BY device_id, session
"""


def _short(col: str) -> str:
    return f"regexp_replace(CAST({col} AS VARCHAR), '\\.0$', '') AS {col}"


# Valid readings in the all-string export shape: measures as shortest text, one alert.
STRINGIFY_MEASURES = f"""
SELECT partition, "offset", device_id, {_short("voltage")}, {_short("current")}, {_short("temperature")},
       {_short("state_of_charge")}, {_short("power_output")}, {_short("frequency")}, status, alerts[1] AS alert
FROM ({_VALID})
"""


def _round(col: str, digits: int) -> str:
    return (
        f"CASE WHEN isnan({col}) THEN {col} "
        f"ELSE CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 12)), {digits}) AS DOUBLE) END AS {col}"
    )


# Measures of every parsed message rounded on their decimal text, halves away from zero.
ROUND_MEASURES = f"""
WITH c AS ({_CONFORMED})
SELECT partition, "offset", {_round("voltage", 2)}, {_round("current", 2)}, {_round("temperature", 1)},
       {_round("state_of_charge", 1)}, {_round("power_output", 2)}, {_round("frequency", 1)}
FROM c WHERE parseable
"""

# Each valid reading as a JSON object in the live message shape.
ENCODE_JSON = f"""
WITH v AS ({_VALID})
SELECT partition, "offset",
       CAST(json_object('device_id', device_id, 'timestamp', strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ'),
                        'voltage', voltage, 'current', current, 'temperature', temperature,
                        'state_of_charge', state_of_charge, 'power_output', power_output, 'frequency', frequency,
                        'status', status, 'alerts', alerts) AS VARCHAR) AS json
FROM v
"""

# Messages to publish: key the canonical device id, value the reading's JSON.
REPUBLISH_TOPIC = f"""
WITH e AS ({ENCODE_JSON}), v AS ({_VALID})
SELECT v.device_id AS "key", e.json AS value
FROM e JOIN v ON e.partition = v.partition AND e."offset" = v."offset"
"""
