SELECT sensor, window_start, window_end, avg(value) AS mean, min(value) AS min, max(value) AS max,
       count(*) AS obs_count, count(*) FILTER (is_anomaly) AS anomaly_count,
       CASE count(*) FILTER (arrived_at > window_end + INTERVAL 2 MINUTE)
            WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM streamed WHERE event_time IS NOT NULL GROUP BY sensor, window_start, window_end
