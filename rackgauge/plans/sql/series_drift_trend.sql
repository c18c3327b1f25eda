WITH days AS (SELECT sensor, source, dt, median(value) AS level FROM history_series GROUP BY ALL),
slopes AS (
    SELECT sensor, source, count(DISTINCT earlier.dt) + 1 AS n_days,
           min(earlier.dt) AS first_day, max(later.dt) AS last_day,
           median((later.level - earlier.level) / (later.dt - earlier.dt)) AS slope
    FROM days AS earlier JOIN days AS later USING (sensor, source)
    WHERE earlier.dt < later.dt GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) > 1e-9, slope, 0) AS drift_per_day
FROM slopes WHERE n_days >= 5
