SELECT msg_partition, msg_offset, sensor, value, unit, "timestamp", source, anomaly, malformed
FROM messages
