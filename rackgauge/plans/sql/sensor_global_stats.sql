SELECT sensor, avg(value) AS mean_val, min(value) AS min_val, max(value) AS max_val,
       stddev_samp(value) AS std_dev, 100 * avg(is_anomaly::INT) AS anomaly_rate_pct
FROM history GROUP BY sensor
