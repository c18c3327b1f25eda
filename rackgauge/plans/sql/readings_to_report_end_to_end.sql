WITH stored AS (
    SELECT * FROM streamed
    UNION ALL
    SELECT * FROM plausible
    WHERE origin = 'post' AND "timestamp" IS NOT NULL AND named IN (SELECT sensor FROM sensor_types)
)
SELECT sensor, count(*) AS n_readings, avg(value) AS mean_val, min(value) AS min_val,
       max(value) AS max_val, stddev_samp(value) AS std_dev,
       100 * avg(is_anomaly::INT) AS anomaly_rate_pct
FROM stored GROUP BY sensor
