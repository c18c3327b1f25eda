SELECT named AS sensor, value, unit, "timestamp", source, anomaly, event_time, is_anomaly
FROM streamed
