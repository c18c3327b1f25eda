WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY sensor, source ORDER BY "timestamp", value)
            - row_number() OVER (PARTITION BY sensor, source, value ORDER BY "timestamp") AS run
    FROM (SELECT DISTINCT sensor, source, "timestamp", event_time, value FROM history_series)
)
SELECT sensor, source, min(event_time) AS run_start, max(event_time) AS run_end, value,
       count(*) AS n_readings
FROM placed GROUP BY sensor, source, value, run
HAVING n_readings >= 3 AND run_end >= run_start + INTERVAL 2 HOUR
