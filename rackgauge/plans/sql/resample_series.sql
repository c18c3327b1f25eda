WITH filled AS (
    SELECT sensor, source, window_start, count(*) AS n, avg(value) AS level,
           date_diff('minute', window_start, lead(window_start) OVER series) AS gap,
           lead(avg(value)) OVER series AS next_level
    FROM history_series GROUP BY sensor, source, window_start
    WINDOW series AS (PARTITION BY sensor, source ORDER BY window_start)
)
SELECT sensor, source, window_start, n AS obs_count, level AS mean FROM filled
UNION ALL
SELECT sensor, source, window_start + to_minutes(step), 0, level + (next_level - level) * step / gap
FROM (SELECT *, unnest(range(5, gap, 5)) AS step FROM filled WHERE gap <= 120)
