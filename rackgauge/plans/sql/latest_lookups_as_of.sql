WITH requests AS (
    SELECT lookup_id, sensor, floor(epoch_us(requested_at) / 1000)::BIGINT AS asked,
           coalesce(sensor IN ('temperature', 'humidity', 'pressure'), false) AS known
    FROM lookup_requests WHERE route = 'latest'
),
best AS (
    SELECT sensor, source, "timestamp", value FROM history
    WHERE event_time IS NOT NULL AND sensor IN ('temperature', 'humidity', 'pressure')
    QUALIFY row_number() OVER (
        PARTITION BY sensor, "timestamp" ORDER BY source DESC, value DESC
    ) = 1
)
SELECT lookup_id,
       CASE WHEN NOT known THEN 'unknown_sensor' WHEN value IS NULL THEN 'no_data' ELSE 'ok' END
           AS status,
       source, "timestamp", value
FROM requests ASOF LEFT JOIN best ON requests.sensor = best.sensor AND asked >= "timestamp"
