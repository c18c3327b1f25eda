SELECT lookup_id, count(event_time) AS n_anomalies,
       min(event_time) AS first_anomaly, max(event_time) AS last_anomaly
FROM (SELECT * FROM lookup_requests WHERE route = 'anomalies') AS asked
LEFT JOIN (SELECT sensor, event_time FROM history WHERE is_anomaly) AS found
  ON epoch_us(event_time) >= coalesce(epoch_us(range_start), -(1::BIGINT << 62))
 AND epoch_us(event_time) < coalesce(epoch_us(range_end), 1::BIGINT << 62)
 AND (asked.sensor IS NULL OR asked.sensor = found.sensor)
GROUP BY lookup_id
