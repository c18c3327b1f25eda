WITH holds AS (
    SELECT sensor, source, is_anomaly, "timestamp" AS since,
           least(since + 7200000, coalesce(lead("timestamp") OVER series, since)) AS until
    FROM history_series
    WINDOW series AS (PARTITION BY sensor, source ORDER BY "timestamp", value)
),
days AS (
    SELECT *, unnest(generate_series(floor(since / 86400000)::BIGINT,
                                     floor(until / 86400000)::BIGINT)) AS d
    FROM holds
),
parts AS (SELECT *, least(until, (d + 1) * 86400000) - greatest(since, d * 86400000) AS ms FROM days)
SELECT sensor, source, DATE '1970-01-01' + d::INT AS dt, sum(ms)::BIGINT AS covered_ms,
       sum(ms * is_anomaly::INT)::BIGINT AS alarm_ms, 100 * alarm_ms / covered_ms AS alarm_pct
FROM parts GROUP BY sensor, source, d HAVING covered_ms > 0
