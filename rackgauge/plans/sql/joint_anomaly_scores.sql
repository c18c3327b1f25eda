-- The distance is the sum of squared standardised residuals when each coordinate is regressed on
-- those before it, and the determinant is the product of the variance shares that remain.
WITH points AS (
    SELECT source, hour_start,
           max(mean) FILTER (sensor = 'temperature') AS x,
           max(mean) FILTER (sensor = 'humidity') AS y,
           max(mean) FILTER (sensor = 'pressure') AS z
    FROM hourly GROUP BY ALL HAVING x + y + z IS NOT NULL
),
without_x AS (
    SELECT *, x - avg(x) OVER rack AS dx,
           y - avg(y) OVER rack - regr_slope(y, x) OVER rack * dx AS dy,
           z - avg(z) OVER rack - regr_slope(z, x) OVER rack * dx AS partial_z
    FROM points WINDOW rack AS (PARTITION BY source)
    QUALIFY count(*) OVER rack >= 48 AND stddev_samp(x) OVER rack >= 1e-6
        AND stddev_samp(y) OVER rack >= 1e-6 AND stddev_samp(z) OVER rack >= 1e-6
),
without_y AS (
    SELECT *, partial_z - regr_slope(partial_z, dy) OVER rack * dy AS dz
    FROM without_x WINDOW rack AS (PARTITION BY source) QUALIFY var_samp(dy) OVER rack > 0
)
SELECT source, hour_start,
       dx * dx / var_samp(dx) OVER rack + dy * dy / var_samp(dy) OVER rack
           + dz * dz / var_samp(dz) OVER rack AS score,
       score > 16.27 AS is_outlier
FROM without_y WINDOW rack AS (PARTITION BY source)
QUALIFY var_samp(dy) OVER rack / var_samp(y) OVER rack
      * var_samp(dz) OVER rack / var_samp(z) OVER rack >= 1e-6
