SELECT sensor, 100 * count(*) FILTER (is_anomaly) / count(*) AS anomaly_rate_pct,
       (rank() OVER (ORDER BY anomaly_rate_pct DESC))::INT AS rate_rank
FROM history GROUP BY sensor
