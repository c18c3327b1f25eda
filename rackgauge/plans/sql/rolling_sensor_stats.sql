SELECT DISTINCT ON (sensor, event_time) sensor, event_time,
       avg(value) OVER recent AS mean, min(value) OVER recent AS min, max(value) OVER recent AS max,
       count(*) OVER recent AS obs_count, count(*) FILTER (is_anomaly) OVER recent AS anomaly_count
FROM history WHERE event_time IS NOT NULL
WINDOW recent AS (PARTITION BY sensor ORDER BY event_time RANGE INTERVAL 299 SECOND PRECEDING)
