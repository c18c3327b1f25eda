WITH
payloads AS (
    SELECT 'topic' AS origin, msg_partition, msg_offset, NULL::BIGINT AS post_id,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at, msg_key, msg_value,
           try(decode(msg_value)) AS text
    FROM sensor_messages
    UNION ALL BY NAME
    SELECT 'post' AS origin, post_id, body AS text FROM posted_readings
),
objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM payloads
),
decoded AS (
    SELECT * EXCLUDE (text, object),
           object ->> 'sensor' AS sensor,
           CASE WHEN json_type(object, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR (object ->> 'value') IN ('NaN', 'Infinity', '-Infinity')
                THEN try_cast(object ->> 'value' AS DOUBLE) END AS value,
           object ->> 'unit' AS unit,
           CASE WHEN json_type(object, 'timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(object ->> 'timestamp' AS BIGINT) END AS "timestamp",
           object ->> 'source' AS source,
           CASE WHEN json_type(object, 'anomaly') = 'BOOLEAN'
                THEN (object ->> 'anomaly') = 'true' END AS anomaly,
           object IS NULL AS malformed
    FROM objects
),
messages AS (SELECT * FROM decoded WHERE origin = 'topic'),
posts AS (SELECT * FROM decoded WHERE origin = 'post'),

-- Plausible readings. "named" is the sensor as sent, and "sensor" is null where that is empty.
plausible AS NOT MATERIALIZED (
    SELECT * REPLACE (nullif(sensor, '') AS sensor), sensor AS named,
           CASE WHEN "timestamp" // 1000 BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp("timestamp" // 1000 * 1000000) END AS event_time,
           event_time::DATE AS dt,
           date_trunc('hour', event_time) AS hour_start,
           time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end,
           CASE sensor WHEN 'temperature' THEN value > 35
                       WHEN 'humidity' THEN value > 90
                       WHEN 'pressure' THEN value < 990 OR value > 1030
                       ELSE false END AS is_anomaly
    FROM (SELECT 'history' AS origin, * FROM sensor_readings UNION ALL BY NAME FROM decoded)
    WHERE value > -100 AND value < 2000
),
history AS (SELECT * FROM plausible WHERE origin = 'history'),
streamed AS (SELECT * FROM plausible WHERE origin = 'topic'),
history_series AS (
    SELECT * REPLACE (named AS sensor) FROM history
    WHERE named IS NOT NULL AND source IS NOT NULL AND event_time IS NOT NULL
),
streamed_series AS (
    SELECT * REPLACE (named AS sensor), max(event_time) OVER () - INTERVAL 2 MINUTE AS watermark
    FROM streamed
    WHERE named IS NOT NULL AND source IS NOT NULL AND event_time IS NOT NULL
),
hourly AS (SELECT sensor, source, hour_start, avg(value) AS mean FROM history_series GROUP BY ALL),

-- Anomalies with the same number of normal readings before them form a run.
numbered AS (
    SELECT *, count(*) FILTER (NOT is_anomaly)
                  OVER (PARTITION BY sensor, source ORDER BY "timestamp", value) AS run
    FROM history_series
),
faults AS (
    SELECT sensor, source, run, min(event_time) AS fault_start, max(event_time) AS fault_end,
           count(*) AS n_readings
    FROM numbered WHERE is_anomaly
    GROUP BY ALL HAVING n_readings >= 3 AND fault_end >= fault_start + INTERVAL 2 HOUR
)
