SELECT sensor, source, "timestamp", value, is_anomaly, count(*) OVER series AS n_readings
FROM streamed_series
WINDOW series AS (PARTITION BY sensor, source)
QUALIFY row_number() OVER (series ORDER BY "timestamp" DESC, value DESC) = 1
