SELECT sensor, window_start, window_end, avg(value) AS mean, min(value) AS min, max(value) AS max,
       count(*) AS obs_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM streamed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM streamed)
GROUP BY ALL
