SELECT msg_partition, msg_offset, named AS sensor, source, value, event_time,
       CASE WHEN value > alert_high THEN 'high' ELSE 'low' END AS side,
       CASE WHEN value > alert_high THEN alert_high ELSE alert_low END AS bound
FROM streamed JOIN sensor_types ON named = sensor_types.sensor
WHERE value > alert_high OR value < alert_low
