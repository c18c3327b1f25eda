SELECT sensor, window_start, window_end, avg(value) AS mean, min(value) AS min, max(value) AS max,
       count(*) AS obs_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM history WHERE event_time IS NOT NULL GROUP BY ALL
