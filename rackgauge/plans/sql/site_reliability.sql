WITH credible AS (FROM numbered WHERE event_time BETWEEN '2020-01-01' AND '2040-01-01'),
racks AS (SELECT sensor, source, count(DISTINCT dt) AS n_days FROM credible GROUP BY ALL),
outages AS (
    SELECT sensor, source, run, min(event_time) AS began FROM credible WHERE is_anomaly
    GROUP BY ALL HAVING count(*) >= 3 AND max(event_time) >= began + INTERVAL 2 HOUR
),
failed AS (
    SELECT sensor, source, count(*) AS n, count(event_time) AS n_over,
           sum(epoch(event_time) - epoch(began)) / 3600 AS hours
    FROM outages o, LATERAL (
        SELECT min(event_time) AS event_time FROM credible c
        WHERE NOT is_anomaly AND c.sensor = o.sensor AND c.source = o.source AND c.run > o.run
    )
    GROUP BY ALL
)
SELECT CASE WHEN contains(source, '-rack-') THEN split_part(source, '-rack-', 1) END AS site, sensor,
       count(*) AS n_racks, count(n) AS n_faulty_racks, sum(n_days)::BIGINT AS rack_days,
       coalesce(sum(n), 0)::BIGINT AS n_faults, coalesce(sum(n - n_over), 0)::BIGINT AS n_open_faults,
       sum(n_days) / sum(n) AS days_between_faults,
       sum(hours) / nullif(sum(n_over), 0) AS hours_to_recover
FROM racks LEFT JOIN failed USING (sensor, source) GROUP BY ALL
