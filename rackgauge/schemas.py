"""Schema definitions and key columns."""

READING_SCHEMA = "sensor string, value double, unit string, timestamp bigint, source string, anomaly boolean"
READING_FIELDS = ("sensor", "value", "unit", "timestamp", "source", "anomaly")
ENRICHED_READING_SCHEMA = f"{READING_SCHEMA}, event_time timestamp, is_anomaly boolean"

MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, arrived_at timestamp, "
    "msg_key binary, msg_value binary"
)
WINDOW_STATS_SCHEMA = (
    "sensor string, window_start timestamp, window_end timestamp, "
    "mean double, min double, max double, obs_count bigint, anomaly_count bigint"
)
SENSOR_TYPE_SCHEMA = (
    "sensor string, unit string, nominal_low double, nominal_high double, "
    "alert_low double, alert_high double"
)
UNIT_CONVERSION_SCHEMA = (
    "sensor string, unit string, unit_offset double, unit_factor double"
)
POST_SCHEMA = "post_id bigint, received_at timestamp, body string"
LOOKUP_REQUEST_SCHEMA = (
    "lookup_id bigint, requested_at timestamp, route string, sensor string, "
    "range_start timestamp, range_end timestamp"
)
FAULT_REPORT_SCHEMA = (
    "report_id bigint, sensor string, source string, "
    "started_at timestamp, ended_at timestamp, cause string"
)

# Identifies a time series: one sensor type on one rack.
SERIES_KEYS = ("sensor", "source")
# Readings have no unique ID, so rows that match on these columns are treated as duplicates.
DEDUP_KEYS = ("sensor", "source", "timestamp", "value")
# Identifies a message's position within its topic.
POSITION_KEYS = ("msg_partition", "msg_offset")
