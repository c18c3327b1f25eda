SELECT sensor, source,
       time_bucket(INTERVAL 30 MINUTE, event_time) - to_minutes(back) AS window_start,
       time_bucket(INTERVAL 30 MINUTE, event_time) + to_minutes(120 - back) AS window_end,
       count(*) AS obs_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM (SELECT * EXCLUDE (window_start, window_end), unnest([0, 30, 60, 90]) AS back
      FROM streamed_series)
WHERE window_end <= watermark
GROUP BY ALL
