SELECT sensor, source, event_time AS last_seen, event_time + INTERVAL 2 HOUR AS alert_time
FROM (SELECT DISTINCT sensor, source, event_time, watermark FROM streamed_series)
WINDOW series AS (PARTITION BY sensor, source ORDER BY event_time)
QUALIFY coalesce(lead(event_time) OVER series > alert_time, true) AND alert_time < watermark
