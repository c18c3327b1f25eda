SELECT sensor, source, "timestamp", event_time, value, unit, is_anomaly
FROM history WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor ORDER BY "timestamp" DESC, source DESC, value DESC, unit DESC
) = 1
