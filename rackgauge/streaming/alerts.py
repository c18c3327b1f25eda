"""Streaming jobs that detect alert conditions and append the results to tables under ``alerts/``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rackgauge.models.baselines import (
    LIMITS_SCHEMA,
    apply_limits,
    fit_percentile_limits,
)
from rackgauge.operators.cleaning import filter_with_series_key, flag_with_rules
from rackgauge.schemas import POSITION_KEYS, SERIES_KEYS
from rackgauge.sources.lake import Lake
from rackgauge.sources.scratch import materialize, temporary_scratch
from rackgauge.sources.table import AppendOnlyTable, MaintainedTable
from rackgauge.streaming import windows
from rackgauge.streaming.runner import Stream

_ALERT_READING_SCHEMA = "msg_partition bigint, msg_offset bigint, sensor string, source string, value double"
ALERT_SCHEMAS = {
    "rules": f"{_ALERT_READING_SCHEMA}, event_time timestamp, side string, bound double",
    "silences": "sensor string, source string, last_seen timestamp, alert_time timestamp",
    "hot_humid": (
        "source string, window_start timestamp, n_hot bigint, n_humid bigint, "
        "max_temperature double, max_humidity double"
    ),
    "density": (
        "sensor string, source string, window_start timestamp, window_end timestamp, "
        "obs_count bigint, anomaly_count bigint"
    ),
}


def alert_table(lake: Lake, alert_type: str) -> AppendOnlyTable:
    """Return the table for an alert type defined in ``ALERT_SCHEMAS``."""
    return AppendOnlyTable(
        lake.spark, lake.path(f"alerts/{alert_type}"), ALERT_SCHEMAS[alert_type]
    )


def verdict_table(lake: Lake) -> MaintainedTable:
    """Return the table of streamed readings with their series limits and limit check results."""
    schema = (
        f"{_ALERT_READING_SCHEMA}, low_limit double, high_limit double, verdict string"
    )
    return MaintainedTable(lake.spark, lake.path("alerts/limit_verdicts"), schema)


def limits_table(lake: Lake) -> MaintainedTable:
    """Return the table of baseline limits for each series."""
    return MaintainedTable(lake.spark, lake.path("models/limits"), LIMITS_SCHEMA)


def learn_limits(lake: Lake, history: DataFrame) -> None:
    """Fit per-series percentile limits on valid historical readings and overwrite the stored limits."""
    limits_table(lake).overwrite(fit_percentile_limits(filter_with_series_key(history)))


def start_rule_alerts(stream: Stream, sensor_types: DataFrame) -> StreamingQuery:
    """Start the 'rules' job, which records each threshold violation with its bound and side."""
    is_high = F.col("value") > F.col("alert_high")
    violations = flag_with_rules(stream.readings("alerts_rules"), sensor_types).filter(
        "is_anomaly"
    )
    detail_columns = {
        "side": F.when(is_high, "high").otherwise("low"),
        "bound": F.when(is_high, F.col("alert_high")).otherwise(F.col("alert_low")),
    }
    return _start_alert_query(stream, "rules", violations.withColumns(detail_columns))


def start_limit_verdicts(stream: Stream) -> StreamingQuery:
    """Start a job that checks each reading against the stored limits for its series.

    Hot keys are detected per batch, so a rack with a sudden volume spike is spread across many
    tasks even if it is absent from the history. Refitted limits take effect in the next batch.
    """
    limits = limits_table(stream.lake)
    verdicts = verdict_table(stream.lake)
    verdicts.create()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            classified = apply_limits(materialize(batch, "batch"), limits.read())
            verdicts.append_batch(classified, batch_id)

    readings = filter_with_series_key(stream.readings("alerts_verdicts")).select(
        *POSITION_KEYS, *SERIES_KEYS, "value"
    )
    return stream.start(
        "alerts_verdicts", readings.writeStream.foreachBatch(process_batch)
    )


def start_silence_alerts(
    stream: Stream, limit: timedelta = timedelta(hours=2)
) -> StreamingQuery:
    """Start the 'silences' job, which alerts whenever a series is inactive for longer than ``limit``."""
    readings = filter_with_series_key(stream.credible_readings("alerts_silences"))
    alerts = windows.silences(readings, limit, stream.lateness)
    return _start_alert_query(stream, "silences", alerts, large_state=True)


def start_hot_humid_alerts(stream: Stream) -> StreamingQuery:
    """Start the 'hot_humid' job, which alerts on windows where a rack is both too hot and too humid."""
    readings = filter_with_series_key(stream.credible_readings("alerts_hot_humid"))
    alerts = windows.hot_and_humid_windows(
        readings, stream.window_size, stream.lateness
    )
    return _start_alert_query(stream, "hot_humid", alerts, large_state=True)


def start_anomaly_density(
    stream: Stream,
    size: timedelta = timedelta(hours=2),
    slide: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Start the 'density' job, which counts readings and anomalies per series and sliding window."""
    readings = filter_with_series_key(stream.credible_readings("alerts_density"))
    counts = windows.sliding_anomalies(readings, size, slide, stream.lateness)
    return _start_alert_query(stream, "density", counts, large_state=True)


def _start_alert_query(
    stream: Stream, alert_type: str, df: DataFrame, large_state: bool = False
) -> StreamingQuery:
    writer = alert_table(stream.lake, alert_type).stream_writer(df)
    return stream.start(f"alerts_{alert_type}", writer, large_state)
