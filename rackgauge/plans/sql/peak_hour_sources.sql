WITH anomalies AS (
    SELECT *, hour(event_time)::INT AS h FROM history WHERE is_anomaly AND event_time IS NOT NULL
),
peaks AS (SELECT h, count(*) AS n FROM anomalies GROUP BY h ORDER BY n DESC, h LIMIT 5)
SELECT h,
       (row_number() OVER (PARTITION BY h ORDER BY count(*) DESC, sensor, source))::INT AS place,
       sensor, source, count(*) AS n_anomalies, count(DISTINCT dt) AS n_days,
       100 * count(*) / n AS share_pct
FROM anomalies JOIN peaks USING (h)
GROUP BY h, n, sensor, source QUALIFY place <= 10
