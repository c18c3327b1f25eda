WITH RECURSIVE passes AS (
    SELECT named AS sensor, source, count(*) AS n_readings, 0 AS n_rounds, list(value) AS kept,
           avg(value) AS mean_val, stddev_samp(value) AS std_dev
    FROM history WHERE named IS NOT NULL AND source IS NOT NULL GROUP BY named, source
    UNION ALL
    SELECT sensor, source, n_readings, n_rounds + 1, inside,
           list_avg(inside), list_stddev_samp(inside)
    FROM (SELECT *, [v FOR v IN kept IF abs(v - mean_val) <= 3 * std_dev] AS inside FROM passes)
    WHERE n_rounds < 20 AND list_min(kept) < list_max(kept) AND len(inside) < len(kept)
)
SELECT sensor, source, n_readings, len(kept) AS n_kept, n_rounds, mean_val, std_dev
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY sensor, source)
