WITH seen AS (
    SELECT window_end,
           max(event_time) OVER (
               ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS horizon
    FROM streamed WHERE event_time IS NOT NULL
),
tried AS (
    SELECT *, window_end <= horizon - to_minutes(delay_minutes) AS lost
    FROM (SELECT unnest([0, 1, 2, 5, 15, 60, 360, 1440]) AS delay_minutes) LEFT JOIN seen ON true
)
SELECT delay_minutes, count(window_end) AS n_readings, count(*) FILTER (lost) AS n_lost,
       100 * n_lost / nullif(n_readings, 0) AS lost_pct,
       count(DISTINCT window_end) FILTER (lost) AS n_windows_hit
FROM tried GROUP BY delay_minutes
