WITH staged AS (
    SELECT *, arrived_at < '2025-01-07' AS early,
           window_end + INTERVAL 2 MINUTE AS closes_at,
           coalesce(closes_at <= max(event_time) FILTER (early) OVER (), false) AS closed_early,
           closes_at <= max(event_time) OVER () AS closed_at_all
    FROM streamed
),
runs AS (
    SELECT *, CASE run WHEN 1 THEN closed_early
                       ELSE closed_at_all AND (early OR NOT closed_early) END AS in_window
    FROM (SELECT unnest([1, 2, 3]) AS run) LEFT JOIN staged ON early OR run > 1
)
SELECT run, unnest(['raw', 'curated']) AS zone, count(value) AS n_rows, count(value) AS n_readings
FROM runs GROUP BY run
UNION ALL
SELECT run, 'consumption', count(DISTINCT (sensor, window_start)) FILTER (in_window),
       count(*) FILTER (in_window)
FROM runs GROUP BY run
