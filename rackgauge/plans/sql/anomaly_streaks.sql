SELECT sensor, source, "timestamp", value,
       is_anomaly::INT * row_number() OVER (
           PARTITION BY sensor, source, run, is_anomaly ORDER BY "timestamp", value
       ) AS streak
FROM numbered
