SELECT unnest(['raw', 'curated']) AS zone, sensor, count(*) AS n_rows, count(*) AS n_readings,
       count(*) FILTER (is_anomaly) AS n_anomalies, max(value) AS max_value
FROM streamed GROUP BY sensor
UNION ALL
SELECT 'consumption', sensor, count(DISTINCT window_start), count(*),
       count(*) FILTER (is_anomaly), max(value)
FROM streamed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM streamed)
GROUP BY sensor
