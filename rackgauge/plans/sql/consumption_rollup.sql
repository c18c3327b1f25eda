SELECT grain, sensor, date_trunc(grain, event_time) AS period_start,
       count(DISTINCT window_start) AS n_windows, count(*) AS obs_count,
       count(*) FILTER (is_anomaly) AS anomaly_count,
       avg(value) AS mean, min(value) AS min, max(value) AS max
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM history)
WHERE event_time IS NOT NULL GROUP BY ALL
