SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, route,
       CASE WHEN route IN ('health', 'sensors') THEN 'ok'
            WHEN (route IN ('latest', 'stats', 'anomalies')) IS NOT TRUE THEN 'unknown_route'
            WHEN sensor NOT IN ('temperature', 'humidity', 'pressure') THEN 'unknown_sensor'
            WHEN sensor IS NULL AND route <> 'anomalies' THEN 'unknown_sensor'
            WHEN route = 'anomalies' AND range_start > range_end THEN 'reversed_range'
            ELSE 'ok' END AS outcome,
       count(*) AS n_requests
FROM lookup_requests GROUP BY ALL
