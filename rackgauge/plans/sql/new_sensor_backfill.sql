SELECT sensor, dt, count(*) AS n_readings, count(*) FILTER (is_anomaly) AS anomalies_before,
       count(*) FILTER (flagged) AS anomalies_after,
       count(*) FILTER (flagged <> is_anomaly) AS n_changed, n_changed > 0 AS rewritten
FROM (SELECT *, coalesce(value < alert_low OR value > alert_high, false) AS flagged
      FROM history LEFT JOIN sensor_types USING (sensor))
GROUP BY sensor, dt
