SELECT sensor, value, unit, "timestamp", source, anomaly, event_time
FROM history
WHERE is_anomaly AND sensor = 'temperature'
  AND event_time >= '2024-12-30 06:00:00' AND event_time < '2025-01-02 18:00:00'
