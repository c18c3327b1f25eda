"""Alerts and serving tables, produced by streaming the recorded topic."""

from pyspark.sql import DataFrame, SparkSession

from rackgauge.operators.cleaning import filter_plausible
from rackgauge.operators.summaries import top_sources
from rackgauge.plans.inputs import lake_after_daily_runs, create_recorded_stream
from rackgauge.sources.dataset import Dataset
from rackgauge.streaming import alerts, faults, serving
from rackgauge.streaming.runner import await_all


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every reading outside its sensor's bounds in the rule table."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(alerts.start_rule_alerts(stream, Dataset(spark, data_dir).sensor_types()))
    return alerts.alert_table(stream.lake, "rules").read()


def stream_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert as soon as a rack sensor has sent only anomalies for two hours."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(faults.start_fault_alerts(stream))
    return faults.fault_alert_table(stream.lake).read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert whenever a rack sensor has sent no readings for two hours."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(alerts.start_silence_alerts(stream))
    return alerts.alert_table(stream.lake, "silences").read()


def stream_hot_humid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a rack is too hot and too humid in the same five minutes."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(alerts.start_hot_humid_alerts(stream))
    return alerts.alert_table(stream.lake, "hot_humid").read()


def stream_sliding_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rack sensor's anomaly density over two-hour windows sliding by 30 minutes."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(alerts.start_anomaly_density(stream))
    return alerts.alert_table(stream.lake, "density").read()


def stream_learned_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each rack sensor's normal range from history and check the stream against it."""
    stream = create_recorded_stream(spark, data_dir)
    alerts.learn_limits(
        stream.lake, filter_plausible(Dataset(spark, data_dir).readings())
    )
    await_all(alerts.start_limit_verdicts(stream))
    return alerts.verdict_table(stream.lake).read()


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of each rack sensor's latest reading, upserted in daily runs."""
    lake = lake_after_daily_runs(spark, data_dir, serving.start_latest_readings)
    return serving.latest_readings_table(lake).read()


def approx_top_anomaly_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 racks by anomaly count, with state bounded regardless of fleet size."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(serving.start_anomaly_counters(stream))
    counters = serving.anomaly_counters_table(stream.lake).read()
    return top_sources(counters).withColumnRenamed("n_seen", "est_anomalies")
