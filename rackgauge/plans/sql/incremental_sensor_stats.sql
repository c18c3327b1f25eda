SELECT load_date, sensor, count(*) AS n_readings, avg(value) AS mean_val, min(value) AS min_val,
       max(value) AS max_val, stddev_samp(value) AS std_dev,
       100 * avg(is_anomaly::INT) AS anomaly_rate_pct
FROM streamed
JOIN (SELECT DISTINCT arrived_at::DATE AS load_date FROM streamed) ON arrived_at::DATE <= load_date
GROUP BY ALL
