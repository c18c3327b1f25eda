SELECT msg_partition, msg_offset, arrived_at,
       CASE WHEN malformed THEN 'malformed'
            WHEN sensor IS NULL OR value IS NULL OR "timestamp" IS NULL THEN 'missing_field'
            WHEN listed IS NULL THEN 'unknown_sensor'
            WHEN NOT (value > -100 AND value < 2000) THEN 'implausible_value'
            WHEN "timestamp" // 1000 NOT BETWEEN -62135596800 AND 253402300799 THEN 'bad_time'
       END AS reason,
       octet_length(msg_value) AS n_bytes
FROM messages LEFT JOIN (SELECT sensor, true AS listed FROM sensor_types) USING (sensor)
WHERE reason IS NOT NULL
