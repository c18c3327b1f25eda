WITH checked AS (
    SELECT *, CASE WHEN malformed THEN 'malformed'
                   WHEN sensor IS NULL OR value IS NULL OR "timestamp" IS NULL THEN 'missing_field'
                   WHEN sensor NOT IN (SELECT sensor FROM sensor_types) THEN 'unknown_sensor'
                   WHEN NOT (value > -100 AND value < 2000) THEN 'implausible_value'
              END AS reject_reason
    FROM posts
)
SELECT post_id, sensor, value, "timestamp", source, reject_reason IS NULL AS accepted, reject_reason
FROM checked
