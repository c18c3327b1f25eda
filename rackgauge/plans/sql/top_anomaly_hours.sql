SELECT hour(event_time)::INT AS h, count(*) AS count
FROM history WHERE is_anomaly
GROUP BY h ORDER BY count DESC, h NULLS LAST LIMIT 5
