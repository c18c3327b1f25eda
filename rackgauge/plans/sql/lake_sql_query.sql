SELECT source, year(dt)::INT AS event_year, month(dt)::INT AS event_month, count(*) AS n_readings,
       count(*) FILTER (is_anomaly) AS n_anomalies, avg(value) AS mean_val,
       100 * n_anomalies / nullif(sum(n_anomalies) OVER (PARTITION BY event_year, event_month), 0)
           AS share_pct
FROM history WHERE sensor = 'pressure' AND dt IS NOT NULL
GROUP BY source, event_year, event_month
