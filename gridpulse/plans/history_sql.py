"""SQL statements (DuckDB dialect) of history reports, over a view named ``bess_history``.

They state the same results as the Spark jobs in :mod:`gridpulse.plans.history`
and serve as an independent check of them.
"""

# Clean history readings: canonical id and UTC event time, measures rounded
# on their decimal text (half away from zero), known status and alerts, and
# stored copies collapsed.
CLEAN_HISTORY = r"""
WITH stored AS (SELECT DISTINCT * FROM bess_history),
derived AS (
  SELECT
    nullif(regexp_replace(lower(regexp_replace(device_id, '^\s+|\s+$', '', 'g')), '^bess-', 'bess'), '') AS device_id,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
    CAST(round(try_cast(CAST(voltage AS VARCHAR) AS DECIMAL(18, 6)), 2) AS DOUBLE) AS voltage,
    CAST(round(try_cast(CAST(current AS VARCHAR) AS DECIMAL(18, 6)), 2) AS DOUBLE) AS current,
    CAST(round(try_cast(CAST(temperature AS VARCHAR) AS DECIMAL(18, 6)), 1) AS DOUBLE) AS temperature,
    CAST(round(try_cast(CAST(state_of_charge AS VARCHAR) AS DECIMAL(18, 6)), 1) AS DOUBLE) AS state_of_charge,
    CAST(round(try_cast(CAST(power_output AS VARCHAR) AS DECIMAL(18, 6)), 2) AS DOUBLE) AS power_output,
    CAST(round(try_cast(CAST(frequency AS VARCHAR) AS DECIMAL(18, 6)), 1) AS DOUBLE) AS frequency,
    status,
    CASE WHEN json_valid(alerts) AND json_type(alerts) = 'ARRAY' THEN from_json(alerts, '["VARCHAR"]') END AS alerts,
    CASE WHEN json_valid(alerts) AND json_type(alerts) = 'ARRAY'
         THEN len(list_filter(CAST(json_extract(alerts, '$[*]') AS JSON[]),
                  lambda x: json_type(x) <> 'VARCHAR'
                       OR json_extract_string(x, '$') NOT IN ('temperature_high', 'low_voltage', 'over_current', 'battery_depleted'))) = 0
         ELSE false END AS alerts_ok
  FROM stored
)
SELECT device_id, event_time, voltage, current, temperature, state_of_charge, power_output, frequency, status, alerts
FROM derived
WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND alerts_ok
  AND status IN ('operational', 'maintenance', 'fault')
  AND voltage BETWEEN 360 AND 400 AND current BETWEEN 10 AND 20 AND temperature BETWEEN 20 AND 45
  AND state_of_charge BETWEEN 10 AND 100 AND power_output BETWEEN 4500 AND 6000 AND frequency BETWEEN 59.9 AND 60.2
"""

# The ten devices with the highest peak temperature, with readings above 35 degrees.
HOTTEST_DEVICES = f"""
WITH clean AS ({CLEAN_HISTORY})
SELECT CAST(row_number() OVER (ORDER BY max(temperature) DESC, count(*) FILTER (WHERE temperature > 35) DESC, device_id) AS INTEGER) AS rank,
       device_id, max(temperature) AS max_temperature, count(*) FILTER (WHERE temperature > 35) AS readings_above_35
FROM clean GROUP BY device_id
ORDER BY rank LIMIT 10
"""

# Exact distinct devices and readings per UTC day.
DAILY_DISTINCT_DEVICES = f"""
WITH clean AS ({CLEAN_HISTORY})
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT device_id) AS devices, count(*) AS readings
FROM clean GROUP BY 1
"""

# Threshold rule breaches of clean readings, one row per reading and rule.
_BREACHES = """
SELECT device_id, event_time, 'temperature_high' AS rule FROM clean WHERE temperature > 35
UNION ALL SELECT device_id, event_time, 'low_voltage' FROM clean WHERE voltage < 365
UNION ALL SELECT device_id, event_time, 'over_current' FROM clean WHERE current > 19
UNION ALL SELECT device_id, event_time, 'battery_depleted' FROM clean WHERE state_of_charge < 15
"""

# Breaches and distinct devices per UTC day and rule.
DAILY_ALERT_COUNTS = f"""
WITH clean AS ({CLEAN_HISTORY}), breaches AS ({_BREACHES})
SELECT CAST(event_time AS DATE) AS day, rule, count(*) AS alerts, count(DISTINCT device_id) AS devices
FROM breaches GROUP BY 1, 2
"""

# Reported versus computed alerts per alert name.
ALERT_AGREEMENT = f"""
WITH clean AS ({CLEAN_HISTORY}),
flags AS (
  SELECT name,
         list_contains(alerts, name) AS reported,
         CASE name WHEN 'temperature_high' THEN temperature > 35 WHEN 'low_voltage' THEN voltage < 365
                   WHEN 'over_current' THEN current > 19 ELSE state_of_charge < 15 END AS breached
  FROM clean, (VALUES ('temperature_high'), ('low_voltage'), ('over_current'), ('battery_depleted')) AS names(name)
)
SELECT name AS alert,
       count(*) FILTER (WHERE reported) AS reported,
       count(*) FILTER (WHERE breached) AS breached,
       count(*) FILTER (WHERE reported AND breached) AS both,
       count(*) FILTER (WHERE reported AND NOT breached) AS reported_only,
       count(*) FILTER (WHERE breached AND NOT reported) AS breached_only
FROM flags GROUP BY name
"""

# Occurrences of each reported alert name and readings carrying it, per UTC day.
REPORTED_ALERT_COUNTS = f"""
WITH clean AS ({CLEAN_HISTORY}),
per_reading AS (
  SELECT CAST(event_time AS DATE) AS day, a.alert, len(list_filter(alerts, lambda x: x = a.alert)) AS n
  FROM clean, (SELECT DISTINCT unnest(alerts) AS alert FROM clean) AS a
  WHERE list_contains(alerts, a.alert)
)
SELECT day, alert, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS readings FROM per_reading GROUP BY 1, 2
"""

# One row per clean reading and threshold rule it breaches, with the tested value.
THRESHOLD_ALERTS = f"""
WITH clean AS ({CLEAN_HISTORY})
SELECT device_id, event_time, 'temperature_high' AS rule, temperature AS value FROM clean WHERE temperature > 35
UNION ALL SELECT device_id, event_time, 'low_voltage', voltage FROM clean WHERE voltage < 365
UNION ALL SELECT device_id, event_time, 'over_current', current FROM clean WHERE current > 19
UNION ALL SELECT device_id, event_time, 'battery_depleted', state_of_charge FROM clean WHERE state_of_charge < 15
"""

# Readings and the share in each status per device and UTC day.
STATUS_SHARE_BY_DEVICE_DAY = f"""
WITH clean AS ({CLEAN_HISTORY})
SELECT device_id, CAST(event_time AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE status = 'operational') / count(*) AS operational_share,
       count(*) FILTER (WHERE status = 'maintenance') / count(*) AS maintenance_share,
       count(*) FILTER (WHERE status = 'fault') / count(*) AS fault_share
FROM clean GROUP BY 1, 2
"""

# Silences longer than six hours between consecutive readings of a device.
REPORTING_GAPS = f"""
WITH clean AS ({CLEAN_HISTORY}),
ordered AS (
  SELECT device_id, event_time, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS prev_time FROM clean
)
SELECT device_id, prev_time AS gap_start, event_time AS gap_end,
       (epoch_us(event_time) - epoch_us(prev_time)) / 3.6e9 AS gap_hours
FROM ordered WHERE epoch_us(event_time) - epoch_us(prev_time) > CAST(21600000000 AS BIGINT)
"""

# Stored rows per day partition (null date parts form one partition).
CATALOG_PARTITIONS = """
SELECT year, month, day, count(*) AS rows FROM bess_history GROUP BY year, month, day
"""

# Voltage, temperature and status of bess7 and bess12 from 2024-02-10 to 2024-02-12 (half-open).
HISTORY_LOOKUP = f"""
WITH clean AS ({CLEAN_HISTORY})
SELECT device_id, event_time, voltage, temperature, status FROM clean
WHERE device_id IN ('bess7', 'bess12')
  AND event_time >= TIMESTAMP '2024-02-10 00:00:00' AND event_time < TIMESTAMP '2024-02-12 00:00:00'
"""


def _unified() -> str:
    from gridpulse.plans.topic_sql import _VALID, _VALID_DUMPS

    cols = "device_id, event_time, voltage, current, temperature, state_of_charge, power_output, frequency, status, alerts"
    return f"""
SELECT 'topic' AS source, {cols} FROM ({_VALID})
UNION ALL SELECT 'dump', {cols} FROM ({_VALID_DUMPS})
UNION ALL SELECT 'history', {cols} FROM ({CLEAN_HISTORY})
"""


# Valid timed readings of the topic, the dump files and clean history, tagged by source.
UNIFIED_READINGS = _unified()

# Every device seen anywhere: first and last time, readings per source, the sources.
DEVICE_INVENTORY = f"""
WITH u AS ({UNIFIED_READINGS})
SELECT device_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(*) FILTER (WHERE source = 'topic') AS topic_readings,
       count(*) FILTER (WHERE source = 'dump') AS dump_readings,
       count(*) FILTER (WHERE source = 'history') AS history_readings,
       list_sort(list_distinct(list(source))) AS sources
FROM u GROUP BY device_id
"""


def _backfill() -> str:
    from gridpulse.plans.topic_sql import _VALID_DUMPS

    return f"""
WITH d AS ({_VALID_DUMPS}), h AS ({CLEAN_HISTORY}),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, event_time ORDER BY path, pos) AS k FROM d
)
SELECT device_id, event_time, path, pos, voltage, current, temperature, state_of_charge, power_output, frequency, status, alerts
FROM firsts WHERE k = 1
  AND NOT EXISTS (SELECT 1 FROM h WHERE h.device_id = firsts.device_id AND h.event_time = firsts.event_time)
"""


# Dump readings whose device and time the clean history lacks, the first file position of each.
DUMP_BACKFILL = _backfill()


def _text(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN 'NaN' ELSE coalesce(CAST({col} AS VARCHAR), '') END AS {col}"


# Every stored history cell as text, null becoming the empty string.
STRINGIFY_RESULT = f"""
SELECT coalesce(device_id, '') AS device_id, coalesce(timestamp, '') AS timestamp,
       {_text("voltage")}, {_text("current")}, {_text("temperature")},
       {_text("state_of_charge")}, {_text("power_output")}, {_text("frequency")},
       coalesce(status, '') AS status, coalesce(alerts, '') AS alerts,
       coalesce(year, '') AS year, coalesce(month, '') AS month, coalesce(day, '') AS day
FROM bess_history
"""

# The statements below hold means, whose last digits depend on summation
# order; compare them with a tolerance.

_MEASURE_AGGS = ", ".join(
    f"min({m}) AS min_{m}, max({m}) AS max_{m}, avg({m}) AS avg_{m}"
    for m in ("voltage", "current", "temperature", "state_of_charge", "power_output", "frequency")
)

# Count, min, max and mean of every measure per device, plus a fleet row with a null device.
DEVICE_METRIC_ROLLUP = f"""
WITH clean AS ({CLEAN_HISTORY})
SELECT device_id, count(*) AS readings, {_MEASURE_AGGS} FROM clean GROUP BY ROLLUP (device_id)
"""

# Readings, share, mean temperature and power output per status.
STATUS_METRIC_ROLLUP = f"""
WITH clean AS ({CLEAN_HISTORY})
SELECT status, count(*) AS readings, count(*) / (SELECT count(*) FROM clean) AS share,
       avg(temperature) AS avg_temperature, avg(power_output) AS avg_power_output
FROM clean GROUP BY status
"""

# Per device and UTC hour: count, mean and peak temperature, mean power, lowest charge.
HOURLY_DEVICE_METRICS = f"""
WITH clean AS ({CLEAN_HISTORY})
SELECT device_id, date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       avg(power_output) AS avg_power_output, min(state_of_charge) AS min_state_of_charge
FROM clean GROUP BY 1, 2, 3
"""

# Per device: count and mean temperature over 15-minute windows starting every 5 minutes.
SLIDING_WINDOW_METRICS = f"""
WITH clean AS ({CLEAN_HISTORY}),
w AS (
  SELECT device_id, temperature,
         time_bucket(INTERVAL 5 MINUTE, event_time) - k * INTERVAL 5 MINUTE AS window_start
  FROM clean, (VALUES (0), (1), (2)) AS o(k)
)
SELECT device_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS readings, avg(temperature) AS avg_temperature
FROM w GROUP BY 1, 2, 3
"""

# Per UTC hour: reporting devices, readings, and the sum of per-device mean power in kW.
FLEET_POWER_TIMELINE = f"""
WITH clean AS ({CLEAN_HISTORY}),
per_device AS (
  SELECT date_trunc('hour', event_time) AS hour_start, device_id, count(*) AS n, avg(power_output) AS p FROM clean GROUP BY 1, 2
)
SELECT hour_start, count(*) AS devices, sum(n) AS readings, sum(p) / 1000 AS fleet_power_kw FROM per_device GROUP BY 1
"""

# Daily mean temperature per device, change from the previous day with data, trailing seven-day mean.
HISTORICAL_TREND = f"""
WITH clean AS ({CLEAN_HISTORY}),
daily AS (
  SELECT device_id, CAST(event_time AS DATE) AS day, count(*) AS readings, sum(temperature) AS s FROM clean GROUP BY 1, 2
)
SELECT device_id, day, readings, s / readings AS daily_mean,
       s / readings - lag(s / readings) OVER (PARTITION BY device_id ORDER BY day) AS change,
       sum(s) OVER w7 / sum(readings) OVER w7 AS mean_7d
FROM daily
WINDOW w7 AS (PARTITION BY device_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

# Readings more than three population standard deviations from their device's mean temperature.
MEASURE_OUTLIERS = f"""
WITH clean AS ({CLEAN_HISTORY}),
stats AS (SELECT device_id, avg(temperature) AS m, stddev_pop(temperature) AS sd FROM clean GROUP BY device_id)
SELECT c.device_id, c.event_time, c.temperature, s.m AS device_mean, (c.temperature - s.m) / s.sd AS z
FROM clean c JOIN stats s USING (device_id)
WHERE s.sd > 0 AND abs(c.temperature - s.m) > 3 * s.sd
"""

# Apparent power, frequency deviation and trapezoid energy since the previous reading
# (gaps over one day give null). Readings sharing a device and time have no set order.
DERIVED_METRICS = f"""
WITH clean AS ({CLEAN_HISTORY}),
ordered AS (
  SELECT *, lag(event_time) OVER w AS prev_time, lag(power_output) OVER w AS prev_power
  FROM clean WINDOW w AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id, event_time, voltage * current AS apparent_power, frequency - 60 AS freq_deviation,
       CASE WHEN prev_time IS NOT NULL AND epoch_us(event_time) - epoch_us(prev_time) <= CAST(86400000000 AS BIGINT)
            THEN (prev_power + power_output) / 2 * ((epoch_us(event_time) - epoch_us(prev_time)) / 1e6) / 3600 END AS energy_wh,
       prev_time
FROM ordered
"""

# Every change of a device's status between consecutive readings (tied times have no set order).
STATUS_TRANSITIONS = f"""
WITH clean AS ({CLEAN_HISTORY}),
ordered AS (
  SELECT device_id, event_time, status, lag(event_time) OVER w AS previous_time, lag(status) OVER w AS from_status
  FROM clean WINDOW w AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id, event_time, previous_time, from_status, status AS to_status
FROM ordered WHERE from_status IS NOT NULL AND from_status <> status
"""

# Maximal runs of consecutive fault readings per device (tied times have no set order).
FAULT_EPISODES = f"""
WITH clean AS ({CLEAN_HISTORY}),
ordered AS (
  SELECT device_id, event_time, status = 'fault' AS f, lag(status = 'fault') OVER w AS pf
  FROM clean WINDOW w AS (PARTITION BY device_id ORDER BY event_time)
),
numbered AS (
  SELECT *, sum(CASE WHEN f AND (pf IS NULL OR NOT pf) THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS run
  FROM ordered
)
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings
FROM numbered WHERE f GROUP BY device_id, run
"""
