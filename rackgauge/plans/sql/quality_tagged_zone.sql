SELECT CASE WHEN is_anomaly THEN 'anomaly' ELSE 'ok' END AS quality, sensor, dt,
       count(*) AS n_readings, avg(value) AS mean_val, min(value) AS min_val, max(value) AS max_val
FROM history GROUP BY ALL
