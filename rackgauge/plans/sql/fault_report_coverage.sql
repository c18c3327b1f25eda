SELECT report_id, cause, count(value) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies,
       min(epoch_us(event_time) - epoch_us(started_at)) FILTER (is_anomaly) // 1000000
           AS delay_seconds
FROM fault_reports AS report LEFT JOIN history_series AS reading
  ON report.sensor = reading.sensor AND report.source = reading.source
 AND epoch_us(event_time) >= epoch_us(started_at) AND epoch_us(event_time) < epoch_us(ended_at)
GROUP BY ALL
