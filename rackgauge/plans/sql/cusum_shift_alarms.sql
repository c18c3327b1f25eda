WITH RECURSIVE residuals AS (
    SELECT *, mean - avg(mean) OVER (PARTITION BY sensor, source, hour(hour_start)) AS residual
    FROM hourly
),
steps AS MATERIALIZED (
    SELECT sensor, source, hour_start, residual / stddev_samp(residual) OVER series AS z,
           row_number() OVER (series ORDER BY hour_start) AS step
    FROM residuals WINDOW series AS (PARTITION BY sensor, source)
    QUALIFY count(*) OVER series >= 48 AND stddev_samp(residual) OVER series >= 1e-6
),
chart AS (
    SELECT sensor, source, hour_start, step, greatest(0, z - 1) AS up, greatest(0, -z - 1) AS down
    FROM steps WHERE step = 1
    UNION ALL
    SELECT sensor, source, steps.hour_start, steps.step,
           greatest(0, if(greatest(up, down) > 4, 0, up) + z - 1),
           greatest(0, if(greatest(up, down) > 4, 0, down) - z - 1)
    FROM chart JOIN steps USING (sensor, source) WHERE steps.step = chart.step + 1
)
SELECT sensor, source, hour_start, if(up > 4, 'up', 'down') AS direction,
       greatest(up, down) AS score
FROM chart WHERE score > 4
