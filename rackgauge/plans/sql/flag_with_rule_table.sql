SELECT named AS sensor, source, "timestamp", value, rules.sensor IS NOT NULL AS listed,
       coalesce(value < alert_low OR value > alert_high, false) AS is_anomaly
FROM history LEFT JOIN sensor_types AS rules ON named = rules.sensor
