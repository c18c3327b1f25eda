WITH settled AS (
    SELECT *, count(*) FILTER (NOT is_anomaly)
                  OVER (PARTITION BY sensor, source ORDER BY "timestamp", value) AS run
    FROM streamed_series WHERE event_time < watermark
),
placed AS (
    SELECT *, min(event_time) OVER in_run AS fault_start, row_number() OVER in_run AS place
    FROM settled WHERE is_anomaly
    WINDOW in_run AS (PARTITION BY sensor, source, run ORDER BY "timestamp", value)
)
SELECT sensor, source, fault_start, min(event_time) AS alert_time, min(place) AS n_readings
FROM placed WHERE place >= 3 AND event_time >= fault_start + INTERVAL 2 HOUR
GROUP BY sensor, source, run, fault_start
